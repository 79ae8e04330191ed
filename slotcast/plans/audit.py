"""Data audit of the observation tables: profiles, duplicates, target checks,
train-versus-test level shares and drift, residual gaps, unseen keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.operators.cleaning import (apply_lane_fill, clean_observations,
                                         derive_row_features, fit_global_parameters,
                                         with_cell_centres)
from slotcast.operators.keystats import unpivot_keys
from slotcast.operators.labels import dense_codes, label_vocabulary
from slotcast.schema import LABEL_COLUMNS, TEST_SCHEMA, TRAIN_SCHEMA
from slotcast.sources.observations import load_stacked, load_test, load_train, table_path

PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
PERCENTILE_NAMES = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]


def _tables(spark, data_dir):
    return [("demand_train", load_train(spark, data_dir)), ("demand_test", load_test(spark, data_dir))]


# ---- column profile ---------------------------------------------------------

def column_profile(df: DataFrame, table: str, approx_rsd: float | None = None) -> DataFrame:
    """table, column, dtype, missing_count, missing_pct, unique_count.

    One aggregation per table.  With `approx_rsd`, distinct counts come from
    HyperLogLog++ sketches; columns whose estimate is small are then counted
    exactly, so small cardinalities stay exact."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"m_{c}"))
        aggs.append(F.count_distinct(c).alias(f"u_{c}") if approx_rsd is None
                    else F.approx_count_distinct(c, approx_rsd).alias(f"u_{c}"))
    wide = df.agg(*aggs)
    if approx_rsd is not None:
        wide = _exact_small_distincts(df, wide, cols)
    types = dict(df.dtypes)
    entries = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("dtype"),
                        F.col(f"m_{c}").alias("missing_count"),
                        F.col(f"u_{c}").cast("long").alias("unique_count")) for c in cols]
    return wide.select("__rows", F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table"), "e.column", "e.dtype", "e.missing_count",
        F.bround(F.col("e.missing_count") * 100.0 / F.col("__rows"), 2).alias("missing_pct"),
        "e.unique_count")


_EXACT_BELOW = 2_000


def _exact_small_distincts(df: DataFrame, wide: DataFrame, cols: list[str]) -> DataFrame:
    first = wide.first()
    small = [c for c in cols if first[f"u_{c}"] <= _EXACT_BELOW]
    if not small:
        return wide
    exact = df.agg(*[F.count_distinct(c).alias(f"x_{c}") for c in small])
    out = wide.crossJoin(exact)
    for c in small:
        out = out.withColumn(f"u_{c}", F.col(f"x_{c}")).drop(f"x_{c}")
    return out


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [column_profile(df, name) for name, df in _tables(spark, data_dir)]
    return parts[0].unionByName(parts[1])


def run_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [column_profile(df, name, approx_rsd=0.01) for name, df in _tables(spark, data_dir)]
    return parts[0].unionByName(parts[1])


# ---- duplicates ----------------------------------------------------------------

def duplicate_audit(df: DataFrame, table: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """table, rows, columns, duplicate_rows (rows beyond the first of equal rows,
    NULL equal to NULL).  One shuffle on the full row, into as many parts as keep
    the distinct rows that a task holds near `rows_per_task`, however long the table."""
    parts = -(-df.count() // rows_per_task) or 1
    groups = df.repartition(parts, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.sum("__n").alias("rows"), F.sum(F.col("__n") - 1).alias("duplicate_rows")).select(
        F.lit(table).alias("table"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"))


def run_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [duplicate_audit(df, name) for name, df in _tables(spark, data_dir)]
    return parts[0].unionByName(parts[1])


# ---- target checks -----------------------------------------------------------------

def target_describe(train: DataFrame) -> DataFrame:
    q = F.percentile("demand", F.array(*[F.lit(p) for p in PERCENTILES]))
    agg = train.agg(F.count("demand").alias("count"), F.avg("demand").alias("mean"),
                    F.stddev_samp("demand").alias("std"), F.min("demand").alias("min"),
                    q.alias("__q"), F.max("demand").alias("max"))
    return agg.select("count", "mean", "std", "min",
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(PERCENTILE_NAMES)], "max")


def run_target_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_describe(load_train(spark, data_dir))


def run_demand_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles from a quantile sketch with rank error 1e-4, for tables
    too large to keep a count per distinct demand value."""
    train = load_train(spark, data_dir)
    q = F.percentile_approx("demand", F.array(*[F.lit(p) for p in PERCENTILES]), 10_000)
    agg = train.agg(F.count("demand").alias("count"), q.alias("__q"))
    return agg.select("count", *[F.col("__q")[i].alias(n) for i, n in enumerate(PERCENTILE_NAMES)])


def target_validity(train: DataFrame) -> DataFrame:
    d = F.col("demand")
    return train.agg(F.count(F.lit(1)).alias("rows"), F.count_if(d.isNull()).alias("missing"),
                     F.count_if(d < 0).alias("below_zero"), F.count_if(d > 1).alias("above_one")
                     ).withColumn("invalid", F.col("missing") + F.col("below_zero") + F.col("above_one"))


def run_target_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_validity(load_train(spark, data_dir))


# ---- level shares and drift ------------------------------------------------------------

def _shares(stacked: DataFrame, columns: list[str]) -> DataFrame:
    """column, level, train_pct, test_pct (percent of each table's rows, 0 when absent)."""
    long = unpivot_keys(stacked, columns, ["is_train"]).withColumnRenamed("value", "level")
    counts = long.groupBy("column", "level").agg(
        F.count_if(F.col("is_train")).alias("__tr"), F.count_if(~F.col("is_train")).alias("__te"))
    totals = stacked.agg(F.count_if(F.col("is_train")).alias("__ntr"),
                         F.count_if(~F.col("is_train")).alias("__nte"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "column", "level",
        F.coalesce(F.try_divide(100.0 * F.col("__tr"), F.col("__ntr")), F.lit(0.0)).alias("train_pct"),
        F.coalesce(F.try_divide(100.0 * F.col("__te"), F.col("__nte")), F.lit(0.0)).alias("test_pct"),
        _share_gap().alias("__gap"))


def _share_gap() -> F.Column:
    """The difference of both shares times both row counts: a whole number, so
    that equal differences are ties."""
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    total = lambda c: F.greatest(F.col(c), F.lit(1)).cast("decimal(19,0)")
    return F.abs(whole("__tr") * total("__nte") - whole("__te") * total("__ntr"))


SHARE_COLUMNS = ["RoadType", "LargeVehicles", "Landmarks", "Weather", "NumberofLanes"]


def category_share_compare(stacked_raw: DataFrame, columns=SHARE_COLUMNS) -> DataFrame:
    s = _shares(stacked_raw, columns)
    w = Window.partitionBy("column").orderBy(F.desc("train_pct"), F.desc("test_pct"),
                                             F.asc_nulls_first("level"))
    return s.select("column", "level", F.bround("train_pct", 2).alias("train_pct"),
                    F.bround("test_pct", 2).alias("test_pct"),
                    F.row_number().over(w).alias("rank"))


def run_category_share_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share_compare(load_stacked(spark, data_dir))


DRIFT_COLUMNS = ["hour", "time_index", "RoadType", "Weather", "NumberofLanes",
                 "LargeVehicles", "Landmarks"]


def distribution_drift(clean: DataFrame, columns=DRIFT_COLUMNS, top: int = 15) -> DataFrame:
    s = _shares(clean, columns).filter(F.col("level").isNotNull())
    diff = F.abs(F.col("train_pct") - F.col("test_pct"))
    w = Window.partitionBy("column").orderBy(F.desc("__gap"), F.asc("level"))
    ranked = s.withColumn("__d", diff).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("column", "level", F.bround("train_pct", 2).alias("train_pct"),
                         F.bround("test_pct", 2).alias("test_pct"),
                         F.bround("__d", 2).alias("abs_diff_pct"), "rank")


def _lanes_clean(spark, data_dir) -> DataFrame:
    keys = derive_row_features(load_stacked(spark, data_dir))
    return apply_lane_fill(keys, fit_global_parameters(keys))


def run_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution_drift(_lanes_clean(spark, data_dir))


# ---- residual gaps and unseen keys -----------------------------------------------------

RESIDUAL_COLUMNS = {"demand_train": ["timestamp", "demand", "geo_lat", "geo_lon"],
                    "demand_test": ["timestamp", "geo_lat", "geo_lon"]}


def residual_missing(clean: DataFrame) -> DataFrame:
    """table, column, nulls, rank for the columns cleaning may leave NULL."""
    parts = []
    for table, cols in RESIDUAL_COLUMNS.items():
        split = clean.filter(F.col("is_train") == (table == "demand_train"))
        wide = split.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("nulls"))
            for c in cols])).alias("e")).select("e.*"))
    out = parts[0].unionByName(parts[1])
    w = Window.partitionBy("table").orderBy(F.desc("nulls"), F.asc("column"))
    return out.withColumn("rank", F.row_number().over(w))


def run_residual_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_missing(clean_observations(load_stacked(spark, data_dir)))


def unseen_test_cells(train: DataFrame, test: DataFrame) -> DataFrame:
    tr = train.select("geohash").filter(F.col("geohash").isNotNull()).distinct()
    te = test.select("geohash").filter(F.col("geohash").isNotNull()).distinct()
    unseen = te.join(tr, "geohash", "left_anti")
    return te.agg(F.count(F.lit(1)).alias("test_cells")).crossJoin(
        unseen.agg(F.count(F.lit(1)).alias("unseen_cells")))


def run_unseen_test_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_test_cells(load_train(spark, data_dir), load_test(spark, data_dir))


def unseen_category_levels(keys: DataFrame) -> DataFrame:
    vocab = label_vocabulary(keys, LABEL_COLUMNS)
    return (vocab.filter((F.col("train_rows") == 0) & (F.col("test_rows") > 0))
            .select("column", "value", F.col("test_rows")))


def run_unseen_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_category_levels(derive_row_features(load_stacked(spark, data_dir)))


def preview_rows(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first `n` rows by Index, exactly as stored (a top-n report)."""
    return spark.read.schema(TRAIN_SCHEMA).parquet(path).orderBy("Index").limit(n)


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(spark, table_path(data_dir, "demand_train"))


# ---- locations ------------------------------------------------------------------------

def location_summary(keys: DataFrame) -> DataFrame:
    """Per geohash key of labelled rows: rows, mean and exact median demand,
    decoded centre, marker size and rank by mean demand."""
    train = keys.filter("is_train")
    per = train.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("demand").alias("mean_demand"),
        F.median("demand").alias("median_demand"), F.first("geo_lat").alias("lat"),
        F.first("geo_lon").alias("lon"))
    # Rank by (has no demand, -mean, key): range partitioned, so no single
    # task sorts every cell.
    order = F.struct(F.col("mean_demand").isNull().alias("a"), (-F.col("mean_demand")).alias("b"),
                     F.col("geohash").alias("c"))
    ranked = dense_codes(per.withColumn("__all", F.lit(0)).withColumn("__ord", order), "__all", "__ord")
    return ranked.select("geohash", "rows", "mean_demand", "median_demand", "lat", "lon",
                         F.least(F.greatest(F.col("rows"), F.lit(5)), F.lit(80)).cast("long").alias("marker_size"),
                         (F.col("code") + 1).alias("rank"))


def run_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_summary(with_cell_centres(derive_row_features(load_stacked(spark, data_dir))))
