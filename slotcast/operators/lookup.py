"""Attaching a fitted lookup to fact rows.

A lookup is aggregated from the facts, so its size is only known once it
exists.  `join_lookup` stores it as a table, counts it, and broadcasts it only
when that count is within the session's limit; otherwise the join shuffles both
sides and AQE splits skewed key partitions (a hot cell can hold a third of
all rows).  The fact row count never changes: every lookup is unique on its
join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.config import broadcast_row_limit, new_run_dir


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage: write a Parquet table below the session's shared
    folder and read it back (columnar and compressed, and it survives the
    loss of any executor).

    A cached lookup would not do: Spark misses the cache once the lookup is
    joined to rows of the table it was fitted on more than once, and fits it anew."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_for_broadcast(lookup: DataFrame) -> tuple[DataFrame, bool]:
    lookup = checkpointed(lookup, "lookup")
    small = lookup.count() <= broadcast_row_limit(lookup.sparkSession)
    return (F.broadcast(lookup) if small else lookup), small


def join_lookup(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    lookup, _ = sized_for_broadcast(lookup)
    return facts.join(lookup, on=on, how=how)


def attach_scalars(facts: DataFrame, one_row: DataFrame) -> DataFrame:
    """Cross join a one-row aggregate (a proven size bound) onto every row."""
    return facts.crossJoin(F.broadcast(one_row))
