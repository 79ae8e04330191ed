"""Uniform shuffle of a table into shards of exact sizes.

A hypergeometric communication matrix says how many rows each partition sends
to each block of each shard; drawn with the block sizes as fixed totals, it has
the law of a uniform shuffle.  Each partition permutes its rows and deals them
out by its line of the matrix; each block permutes what it received.  Shard
sizes differ by one row at most, and only one exchange moves rows."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.config import new_run_dir

BLOCK_ROWS = 200_000


def communication_matrix(rows: list[int], sizes: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each block; line sums are `rows`,
    column sums are `sizes`."""
    rng, left = np.random.default_rng(seed), np.array(sizes, np.int64)
    out = np.zeros((len(rows), len(sizes)), np.int64)
    for i, n in enumerate(rows):
        out[i] = rng.multivariate_hypergeometric(left, n, method="marginals")
        left -= out[i]
    return out


def shuffle_into_shards(rows: DataFrame, shards: int = 24, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """rows plus shard (0 to shards - 1) and slot (place in the shard, from 0).

    Values in the rows, NULLs and repeats included, play no part.  The
    partitions are written once below the shared folder, so a lost executor
    changes no draw.  Matrix entries: partitions times blocks."""
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "shuffle")
    names = rows.columns
    held = rows.toDF(*[f"c{i}" for i in range(len(names))])
    held.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    held = spark.read.parquet(folder)
    counts = {r.part: r["count"] for r in held.groupBy("part").count().collect()}
    total = sum(counts.values())
    blocks = max(1, -(-total // (shards * block_rows)))
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = [n // blocks + (b < n % blocks) for n in shard_sizes for b in range(blocks)]
    offsets = [sum(sizes[i - i % blocks:i]) for i in range(len(sizes))]
    parts = sorted(counts)
    matrix = communication_matrix([counts[p] for p in parts], sizes, seed)
    ends = np.cumsum(matrix, axis=1)
    lines = spark.createDataFrame([(p, ends[i].tolist()) for i, p in enumerate(parts)], "part int, ends array<long>")
    local = Window.partitionBy("part").orderBy(F.xxhash64("row", F.lit(seed)), "row")
    dealt = held.withColumn("n", F.row_number().over(local)).join(F.broadcast(lines), "part")
    # The first block whose running total reaches the row's number.
    dealt = dealt.withColumn("block", F.size(F.filter("ends", lambda e: e < F.col("n"))))
    inner = Window.partitionBy("block").orderBy(F.xxhash64("row", F.lit(seed + 1)), "row")
    start = F.array(*[F.lit(o).cast("long") for o in offsets])
    out = dealt.withColumn("slot", F.row_number().over(inner) - 1 + start[F.col("block")])
    return out.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names)],
                      F.floor(F.col("block") / blocks).cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
