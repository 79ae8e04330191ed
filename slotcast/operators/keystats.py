"""Per-key statistics of stacked observations in long form.

Every single-column encoding (frequencies, target encodings, vocabularies)
is derived from one aggregation: the key columns are unpivoted to
(column, value) pairs and aggregated per (column, value, day, is_train) with
map-side partial aggregation, so fact rows are shuffled once for all keys and
the result grows with distinct values, not with rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.config import broadcast_row_limit
from slotcast.operators.lookup import checkpointed


def unpivot_keys(df: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Rows of (carry..., column, value) with every key cast to text."""
    cast = df.select(*carry, *[F.col(k).cast("string").alias(k) for k in keys])
    return cast.unpivot(carry, keys, "column", "value")


def key_day_stats(clean: DataFrame, keys: list[str]) -> DataFrame:
    """column, value, day, is_train, rows, n (non-null demand), s (its sum)."""
    long = unpivot_keys(clean, keys, ["is_train", "day", "demand"])
    return (long.groupBy("column", "value", "day", "is_train")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("demand").alias("n"),
                 F.sum("demand").alias("s")))


def attach_long_lookup(facts: DataFrame, lookup: DataFrame, keys: list[str],
                       values: dict[str, str], extra_on: list[str] | None = None) -> DataFrame:
    """Join a long lookup (column, value, extra_on..., measures) once per key.

    `values` maps a measure column to an output name pattern with `{k}` for
    the key.  The lookup is stored as a table and its per-column sizes are counted in
    one job; each key's slice is broadcast only when within the row limit.
    """
    extra_on = extra_on or []
    lookup = checkpointed(lookup, "lookup")
    sizes = {r["column"]: r["count"] for r in lookup.groupBy("column").count().collect()}
    limit = broadcast_row_limit(facts.sparkSession)
    types = dict(facts.dtypes)
    for k in keys:
        part = lookup.filter(F.col("column") == k).select(
            F.col("value").cast(types[k]).alias(k), *extra_on,
            *[F.col(m).alias(p.format(k=k)) for m, p in values.items()])
        if sizes.get(k, 0) <= limit:
            part = F.broadcast(part)
        facts = facts.join(part, on=[k, *extra_on], how="left")
    return facts


def running_before(partition: list[str], order: str):
    """Frame of all earlier rows of a partition (strictly before the current one)."""
    return (Window.partitionBy(*partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
