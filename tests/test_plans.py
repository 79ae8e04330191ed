"""Physical plans: no row-at-a-time Python, filters and column pruning reach
the scan, lookups are broadcast."""

import os

from slotcast.plans import audit, encoding


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_encoding_joins_are_broadcast(spark, data_root):
    df = encoding.run_target_encode_expanding(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_lookups_are_fitted_once(spark, data_root):
    """Joining a lookup for several keys does not read its source again for each."""
    plan = _plan(encoding.run_frequency_encode(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("demand_train.parquet") == 1


def test_duplicate_audit_splits_distinct_rows_between_tasks(spark):
    rows = spark.range(100).selectExpr("id % 60 AS a", "CAST(NULL AS STRING) AS b")
    out = audit.duplicate_audit(rows, "t", rows_per_task=10)
    assert "hashpartitioning(a" in _plan(out) and ", 10), REPARTITION_BY_NUM" in _plan(out)
    assert [tuple(r) for r in out.collect()] == [("t", 100, 2, 40)]
