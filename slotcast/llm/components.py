"""Connected components of a graph given by its links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.config import new_run_dir


def _written(df: DataFrame, folder: str, step: str) -> DataFrame:
    df.write.parquet(f"{folder}/{step}")
    return df.sparkSession.read.parquet(f"{folder}/{step}")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (least node reachable) of every node of `links` (a, b).

    Alternates the large-star and small-star steps: each links the neighbours
    of a node to the least of them, until every component is one star.  No
    step holds more links than there were, and each is written to the shared
    folder, so lineage stays short."""
    folder = new_run_dir(links.sparkSession, "components")
    star = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    star, mark, step = _written(star, folder, "0"), None, 0
    while True:
        step += 1
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        star = _written(small, folder, str(step))
        now = tuple(star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
