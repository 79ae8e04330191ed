"""Reports and matrices do their work in few passes over the observations, and
the results stay those of the plain definitions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.config import shared_dir
from slotcast.plans import explore, features
from slotcast.schema import OOF_FEATURES


def stored(spark) -> set[str]:
    folder = f"{shared_dir(spark)}/slotcast".removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def of_kind(names: set[str], kind: str) -> list[str]:
    return [n for n in names if n.rsplit("-", 1)[0] == kind]


def test_reports_share_one_cleaned_table(spark, data_root, tmp_path):
    before = stored(spark)
    index = explore.audit_and_explore_report(spark, f"{data_root}/sf0.001", str(tmp_path / "reports")).collect()
    assert len(index) == 19
    new = stored(spark) - before
    assert len(of_kind(new, "clean-observations")) == 1
    assert len(of_kind(new, "cleaning-parameters")) == 1


def test_correlation_reads_the_rows_once(spark, tmp_path):
    i = F.col("id")
    rows = spark.range(0, 1000, 1, 4).select(
        (1e9 + i % 7).alias("a"), F.when(i % 3 > 0, (i * i) % 11 + i / 100).alias("b"), F.lit(5.0).alias("c"))
    rows.write.parquet(str(tmp_path / "rows"))
    found = explore.correlation_matrix(spark.read.parquet(str(tmp_path / "rows")), ["a", "b", "c"])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    r = {(x["col_a"], x["col_b"]): (x["r"], x["n"]) for x in found.collect()}
    pairs = np.array([(x["a"], x["b"]) for x in rows.filter("b IS NOT NULL").collect()])
    assert r["a", "b"] == (pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-12), len(pairs))
    assert r["a", "a"] == (pytest.approx(1.0), 1000)
    assert r["a", "c"] == (None, 1000)


def test_temperature_medians_are_fitted_once(spark, data_root):
    before = stored(spark)
    features.clean_base(spark, f"{data_root}/sf0.001")
    assert len(of_kind(stored(spark) - before, "temperature-groups")) == 1


def test_matrix_is_not_stored_for_its_gaps(spark, data_root):
    clean = features.clean_base(spark, f"{data_root}/sf0.001")
    before = stored(spark)
    matrix = features.oof_matrix(clean)
    wide = [n for n in stored(spark) - before if n.startswith("oof-matrix")]
    assert wide == []
    middle = clean.filter("is_train").agg(F.median("geo_lat")).first()[0]
    gaps = clean.filter("geo_lat IS NULL").select("is_train", "Index").distinct()
    assert {r[0] for r in matrix.join(gaps, ["is_train", "Index"]).select("geo_lat").distinct().collect()} <= {middle}


def test_training_matrices_leave_nothing_in_memory(spark, data_root, tmp_path):
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    manifest = features.prepare_training_matrices(spark, f"{data_root}/sf0.001", str(tmp_path / "matrices"))
    assert [r["feature"] for r in manifest.orderBy("position").collect()] == OOF_FEATURES
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
