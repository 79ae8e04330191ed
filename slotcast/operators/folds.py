"""Fold assignment for out-of-fold encodings."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.schema import FOLD_SEED, MAX_FOLDS

DAY_FOLD_SCHEMA = "day int, fold int, rows long"


def _greedy_folds(max_folds: int):
    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        k = min(max_folds, len(pdf))
        if k < 2:
            return pd.DataFrame({"day": [], "fold": [], "rows": []}).astype(
                {"day": "int32", "fold": "int32", "rows": "int64"})
        pdf = pdf[["day", "rows"]].sort_values(["rows", "day"], ascending=[False, True])
        loads = [0] * k
        folds = []
        for rows in pdf["rows"]:
            f = min(range(k), key=lambda i: (loads[i], i))
            loads[f] += int(rows)
            folds.append(f)
        return pd.DataFrame({"day": pdf["day"].astype("int32").values,
                             "fold": pd.Series(folds, dtype="int32").values,
                             "rows": pdf["rows"].astype("int64").values})
    return assign


def day_fold_assign(train: DataFrame, max_folds: int = MAX_FOLDS) -> DataFrame:
    """day, fold, rows: whole days to k = min(max_folds, days) folds.

    Days go, largest first (ties: smaller day), to the fold with the fewest
    rows so far (ties: lowest fold).  Empty when k < 2.  The greedy pass is
    sequential, so it runs in one task over the per-day counts: one row per
    distinct day, a small fixed range, never fact rows."""
    sizes = train.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    assign = _greedy_folds(max_folds)
    return (sizes.withColumn("__one", F.lit(0)).groupBy("__one")
            .applyInPandas(assign, DAY_FOLD_SCHEMA))


def random_fold(index_col="Index", folds: int = MAX_FOLDS, seed: int = FOLD_SEED) -> F.Column:
    """A pseudo-random fold in 0..folds-1, a hash of the row id and the seed:
    equal ids get equal folds whatever the row order or partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(index_col)), F.lit(folds)).cast("int")


def attach_folds(train: DataFrame, day_folds: DataFrame) -> DataFrame:
    """Adds `fold`: the day's fold, or the random fold when there are no day
    folds.  Day folds cover every labelled day or none, so the fallback only
    applies when the table spans a single day.  The day table has one row per
    distinct day and is broadcast."""
    day_fold = day_folds.select("day", F.col("fold").alias("__day_fold"))
    joined = train.join(F.broadcast(day_fold), "day", "left")
    return joined.withColumn("fold", F.coalesce(F.col("__day_fold"), random_fold())).drop("__day_fold")
