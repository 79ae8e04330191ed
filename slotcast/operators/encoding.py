"""Frequency and target encodings, fitted as long lookups and joined back.

Notation: g = mean non-null demand over all labelled rows, m = smoothing,
and for a key value S, n = sum and count of its non-null labelled demand;
the smoothed encoding is (S + m*g) / (n + m).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.keystats import attach_long_lookup, key_day_stats, running_before
from slotcast.operators.lookup import attach_scalars
from slotcast.schema import SMOOTHING


def prior(clean: DataFrame) -> DataFrame:
    """One row: g, the mean non-null demand over labelled rows."""
    return clean.filter("is_train").agg(F.avg("demand").alias("__g"))


def smooth(s, n, g, m: float) -> F.Column:
    return (F.coalesce(s, F.lit(0.0)) + F.lit(float(m)) * g) / (F.coalesce(n, F.lit(0)) + F.lit(float(m)))


# ---- frequencies ---------------------------------------------------------

def frequency_lookup(stats: DataFrame, include_test: bool = True) -> DataFrame:
    """column, value, rows, freq = rows / N, over the counted split(s)."""
    counted = stats if include_test else stats.filter("is_train")
    per_value = counted.groupBy("column", "value").agg(F.sum("rows").alias("rows"))
    total = per_value.groupBy("column").agg(F.sum("rows").alias("__N"))
    return (per_value.join(F.broadcast(total), "column")
            .select("column", "value", "rows", (F.col("rows") / F.col("__N")).alias("freq")))


def frequency_encode(clean: DataFrame, keys: list[str], include_test: bool = True,
                     stats: DataFrame | None = None) -> DataFrame:
    stats = stats if stats is not None else key_day_stats(clean, keys)
    lookup = frequency_lookup(stats, include_test)
    out = attach_long_lookup(clean, lookup, keys, {"freq": "{k}_freq"})
    # A value absent from the counted rows has share 0.
    return out.fillna(0.0, subset=[f"{k}_freq" for k in keys])


# ---- target encodings -----------------------------------------------------

def target_encoding_lookup(stats: DataFrame, g: DataFrame, any_key: str,
                           m: float = SMOOTHING) -> DataFrame:
    """column, value, rows, n, s, encoding over labelled rows, plus a
    '__prior__' row holding g."""
    train = stats.filter("is_train")
    per_value = train.groupBy("column", "value").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    enc = attach_scalars(per_value, g).select(
        "column", "value", "rows", "n", "s", smooth(F.col("s"), F.col("n"), F.col("__g"), m).alias("encoding"))
    # Every column's values partition the same rows, so one key gives the totals.
    one_key = train.filter(F.col("column") == any_key)
    totals = attach_scalars(one_key.agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"),
                                        F.sum("s").alias("s")), g)
    prior_row = totals.select(F.lit("__prior__").alias("column"), F.lit(None).cast("string").alias("value"),
                              "rows", "n", "s", F.col("__g").alias("encoding"))
    return enc.unionByName(prior_row)


def target_encode_full(clean: DataFrame, keys: list[str], m: float = SMOOTHING,
                       suffix: str = "_target_mean", stats: DataFrame | None = None,
                       g: DataFrame | None = None) -> DataFrame:
    """Encode every row from all labelled rows; unseen values get g."""
    stats = stats if stats is not None else key_day_stats(clean, keys)
    g = g if g is not None else prior(clean)
    lookup = target_encoding_lookup(stats, g, keys[0], m).filter(F.col("column") != "__prior__")
    out = attach_long_lookup(clean, lookup, keys, {"encoding": "{k}" + suffix})
    out = attach_scalars(out, g)
    for k in keys:
        out = out.withColumn(f"{k}{suffix}", F.coalesce(F.col(f"{k}{suffix}"), F.col("__g")))
    return out.drop("__g")


def expanding_lookup(stats: DataFrame, g: DataFrame | None, any_key: str,
                     m: float = SMOOTHING) -> DataFrame:
    """column, value, day, encoding from labelled rows of strictly earlier days.

    With `g` None, the prior is itself expanding: the mean demand of all
    labelled rows of earlier days (NULL where there is none)."""
    train = stats.filter("is_train").groupBy("column", "value", "day").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    w = running_before(["column", "value"], "day")
    earlier = train.select("column", "value", "day",
                           F.sum("s").over(w).alias("__s"), F.sum("n").over(w).alias("__n"))
    if g is not None:
        return attach_scalars(earlier, g).select(
            "column", "value", "day", smooth(F.col("__s"), F.col("__n"), F.col("__g"), m).alias("encoding"))
    days = _day_prior(stats, any_key)
    return earlier.join(F.broadcast(days), "day").select(
        "column", "value", "day",
        F.when(F.col("__gd").isNotNull(), smooth(F.col("__s"), F.col("__n"), F.col("__gd"), m)).alias("encoding"))


def _day_prior(stats: DataFrame, any_key: str) -> DataFrame:
    """day, __gd: mean labelled demand over all earlier days (one row per day)."""
    one_key = stats.filter("is_train").filter(F.col("column") == any_key)
    per_day = one_key.groupBy("day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    # The day table has one row per distinct day, a fixed small range.
    from pyspark.sql import Window
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("day", (F.sum("s").over(w) / F.sum("n").over(w)).alias("__gd"))


def target_encode_expanding(clean: DataFrame, keys: list[str], m: float = SMOOTHING,
                            strict_prior: bool = False, stats: DataFrame | None = None,
                            g: DataFrame | None = None) -> DataFrame:
    """Encode labelled rows from the same key on strictly earlier days."""
    stats = stats if stats is not None else key_day_stats(clean, keys)
    if strict_prior:
        lookup = expanding_lookup(stats, None, keys[0], m)
    else:
        lookup = expanding_lookup(stats, g if g is not None else prior(clean), keys[0], m)
    return attach_long_lookup(clean, lookup, keys, {"encoding": "{k}_target_mean"}, extra_on=["day"])


def oof_lookup(stats_by_fold: DataFrame, g: DataFrame, m: float = SMOOTHING) -> DataFrame:
    """column, value, fold, encoding from labelled rows of all other folds."""
    from pyspark.sql import Window
    w = Window.partitionBy("column", "value")
    s0 = F.coalesce(F.col("s"), F.lit(0.0))  # a fold whose demand is all NULL has s NULL
    own = stats_by_fold.select(
        "column", "value", "fold",
        (F.sum(s0).over(w) - s0).alias("__s"),
        (F.sum("n").over(w) - F.col("n")).alias("__n"))
    return attach_scalars(own, g).select(
        "column", "value", "fold", smooth(F.col("__s"), F.col("__n"), F.col("__g"), m).alias("encoding"))
