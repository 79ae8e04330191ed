"""Laws the jobs promise, and the error bounds of the approximate jobs."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fixture_tables import write_tables
from slotcast.plans import audit, encoding, explore


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(data_dir, table):
    return duckdb.connect().execute(f"SELECT count(*) FROM '{data_dir}/{table}.parquet'").fetchone()[0]


def test_frequencies_sum_to_one(spark, odd):
    sums = encoding.run_frequency_lookup(spark, odd).groupBy("column").agg(F.sum("freq").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_label_codes_are_dense(spark, odd):
    v = encoding.run_label_vocabulary_lookup(spark, odd)
    for r in v.groupBy("column").agg(F.min("code").alias("lo"), F.max("code").alias("hi"),
                                     F.count(F.lit(1)).alias("n")).collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1


def test_random_folds_are_balanced(spark, sf):
    folds = encoding.run_random_fold_assign(spark, sf)
    n = folds.count()
    for r in folds.groupBy("fold").count().collect():
        assert abs(r["count"] / n - 0.2) <= 0.01
    again = {r["Index"]: r["fold"] for r in encoding.run_random_fold_assign(spark, sf).repartition(3).collect()}
    assert all(again[r["Index"]] == r["fold"] for r in folds.collect())


def _shift_later_demand(spark, src, dst, day):
    # Made-up label changes: demand of days >= `day` replaced by 0.
    train = spark.read.parquet(f"{src}/demand_train.parquet")
    changed = train.withColumn("demand", F.when(F.col("day") >= day, F.lit(0.0)).otherwise(F.col("demand")))
    rows = [tuple(r) for r in changed.collect()]
    test = [tuple(r) for r in spark.read.parquet(f"{src}/demand_test.parquet").collect()]
    return write_tables(spark, dst, train=rows, test=test)


def test_strict_expanding_ignores_later_labels(spark, data_root, tmp_tables):
    src = os.path.join(data_root, "sf0.001")
    dst = _shift_later_demand(spark, src, str(tmp_tables / "shifted"), 45)
    cols = ["Index", "day", "geohash_target_mean", "RoadType_target_mean"]
    before = encoding.run_target_encode_expanding_strict_prior(spark, src).filter("day <= 45").select(*cols)
    after = encoding.run_target_encode_expanding_strict_prior(spark, dst).filter("day <= 45").select(*cols)
    assert sorted(map(tuple, before.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_demand_quantiles_within_rank_error(spark, sf):
    r = audit.run_demand_quantiles_approx(spark, sf).first()
    vals = sorted(x["demand"] for x in spark.read.parquet(f"{sf}/demand_train.parquet")
                  .filter("demand IS NOT NULL").collect())
    n = len(vals)
    assert r["count"] == n
    import bisect
    for q, name in zip([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99], ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]):
        p = r[name]
        below = bisect.bisect_left(vals, p)
        at_or_below = bisect.bisect_right(vals, p)
        assert below / n <= q + 0.001 and at_or_below / n >= q - 0.001, name


def test_column_profile_approx_within_bound(spark, odd):
    exact = {(r["table"], r["column"]): r for r in audit.run_column_profile(spark, odd).collect()}
    for r in audit.run_column_profile_approx(spark, odd).collect():
        e = exact[(r["table"], r["column"])]
        assert (r["dtype"], r["missing_count"], r["missing_pct"]) == (e["dtype"], e["missing_count"], e["missing_pct"])
        if e["unique_count"] <= 1000:
            assert r["unique_count"] == e["unique_count"]
        else:
            assert abs(r["unique_count"] - e["unique_count"]) <= 0.05 * e["unique_count"]


def test_bootstrap_interval(spark, sf):
    ci = explore.run_bootstrap_mean_ci(spark, sf)
    effects = {(r["column"], r["level"]): r for r in explore.run_category_effects(spark, sf).collect()}
    for r in ci.collect():
        e = effects[(r["column"], r["level"])]
        assert r["mean_demand"] == pytest.approx(e["mean_demand"])
        if r["mean_demand"] is not None:
            assert r["ci_lo"] <= r["mean_demand"] <= r["ci_hi"]
    big = {k: v for k, v in effects.items() if v["rows"] >= 30 and k[0] == "Weather"}
    sd = (explore._effect_wide(spark, sf).filter("demand IS NOT NULL").groupBy("Weather")
          .agg(F.stddev_samp("demand").alias("sd"), F.count("demand").alias("n")).collect())
    by_level = {r["Weather"]: r for r in sd}
    cis = {(r["column"], r["level"]): r for r in ci.collect()}
    for (col, level), e in big.items():
        se = by_level[level]["sd"] / by_level[level]["n"] ** 0.5
        c = cis[(col, level)]
        assert abs(c["ci_lo"] - (e["mean_demand"] - 1.96 * se)) <= 0.5 * se
        assert abs(c["ci_hi"] - (e["mean_demand"] + 1.96 * se)) <= 0.5 * se


def test_correlation_is_symmetric(spark, odd):
    r = {(x["col_a"], x["col_b"]): x["r"] for x in explore.run_correlation_matrix(spark, odd).collect()}
    for (a, b), v in r.items():
        w = r[(b, a)]
        assert (v is None and w is None) or v == pytest.approx(w)
