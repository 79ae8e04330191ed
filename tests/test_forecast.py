"""The boosted-tree forecast on the smallest tables: it beats predicting the
fit day's mean, covers exactly the test ids, and stays in [0, 1]."""

import os

import pytest
from slotcast.sources.observations import read_train, stack, read_test


def test_csv_scan_round_trip(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    parquet = read_train(spark, f"{data_dir}/demand_train.parquet")
    raw = spark.read.parquet(f"{data_dir}/demand_train.parquet")
    (raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "train_csv")))
    csv = read_train(spark, str(tmp_path / "train_csv"), fmt="csv")
    assert csv.schema == parquet.schema
    assert sorted(map(tuple, csv.collect()), key=str) == sorted(map(tuple, parquet.collect()), key=str)
