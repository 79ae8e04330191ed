"""A feed that lands in pieces and out of order, processed over several starts, ends in the
same tables as one run over the whole feed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.streaming import feed


def _land(spark, src, dst, parts):
    rows = spark.read.parquet(src).orderBy(F.xxhash64("obs_id", "received_at", "demand")).collect()
    size = (len(rows) + parts - 1) // parts
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    folder = str(dst)
    os.makedirs(folder, exist_ok=True)
    return folder, chunks


def _write_chunk(spark, schema, rows, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


@pytest.mark.parametrize("job", ["ingest", "latest"])
def test_restart_gives_same_tables(spark, data_root, tmp_path, job):
    src = os.path.join(data_root, "odd", "demand_feed.parquet")
    schema = spark.read.parquet(src).schema
    landing, chunks = _land(spark, src, tmp_path / "landing", 3)
    out = new_run_dir(spark, "restart-test")
    for i, chunk in enumerate(chunks):
        _write_chunk(spark, schema, chunk, f"{landing}/part-{i}")
        stream = feed.read_feed_stream(spark, f"{landing}/part-*")
        if job == "ingest":
            valid, quarantine = feed.ingest_feed(stream, out)
        else:
            log = feed.latest_revisions(stream, out)
    whole = new_run_dir(spark, "restart-test-whole")
    stream = feed.read_feed_stream(spark, src.replace("demand_feed.parquet", "demand_feed*.parquet"))
    if job == "ingest":
        valid_all, quarantine_all = feed.ingest_feed(stream, whole)
        pairs = [(valid, valid_all), (quarantine, quarantine_all)]
        for a, b in pairs:
            left = sorted(map(tuple, spark.read.parquet(a).collect()), key=str)
            right = sorted(map(tuple, spark.read.parquet(b).collect()), key=str)
            assert left == right
    else:
        log_all = feed.latest_revisions(stream, whole)
        a = feed.read_changelog(spark, log, ["obs_id"])
        b = feed.read_changelog(spark, log_all, ["obs_id"])
        cols = ["obs_id", "geohash", "day", "timestamp", "demand", "received_at", "revisions"]
        assert sorted(map(tuple, a.select(*cols).collect()), key=str) == \
            sorted(map(tuple, b.select(*cols).collect()), key=str)
