"""Feature matrices for forecasting.

forecast matrix (56 features): cleaning, frequencies, expanding-day target
encodings (train rows) or full-history encodings (test rows), reference-day
history profiles, label codes and a final median fill.
out-of-fold matrix (45 features): the same without history, with day-fold
out-of-fold target encodings, plus log1p(demand) kept beside it.

Plan shape: the cleaned table is checkpointed once; one key-statistics
aggregation serves frequencies, both target encodings and the vocabularies;
history lookups aggregate only the reference day and the days after it.
Every lookup is attached by a size-checked broadcast join, so fact rows are
not shuffled for attaching features unless a lookup outgrows the limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.operators.cleaning import clean_observations
from slotcast.operators.encoding import (expanding_lookup, frequency_lookup, oof_lookup, prior,
                                         target_encoding_lookup)
from slotcast.operators.fill import final_median_fill
from slotcast.operators.folds import day_fold_assign, random_fold
from slotcast.operators.history import history_fill_values, history_lookup, history_profiles
from slotcast.operators.keystats import attach_long_lookup, key_day_stats
from slotcast.operators.labels import label_encode, vocabulary_from_stats
from slotcast.operators.lookup import checkpointed
from slotcast.schema import (FORECAST_FEATURES, FREQUENCY_KEYS, LABEL_COLUMNS, OOF_FEATURES,
                             OOF_KEYS, SMOOTHING, TARGET_KEYS)
from slotcast.sources.observations import load_stacked
from slotcast.sources.sinks import feature_manifest, write_table

# Features that cleaning may leave NULL: undecodable cells and lane counts beyond an integer.
GAP_COLUMNS = ["geo_lat", "geo_lon", "NumberofLanes", "has_many_lanes", "lane_vehicle_interaction", "peak_lane_interaction"]
STAT_KEYS = list(dict.fromkeys(FREQUENCY_KEYS + TARGET_KEYS + LABEL_COLUMNS))


class FittedLookups:
    """Every lookup the matrices need, fitted once from the cleaned table."""

    def __init__(self, clean: DataFrame, m: float = SMOOTHING):
        self.stats = checkpointed(key_day_stats(clean, STAT_KEYS), "key-statistics")
        self.g = checkpointed(prior(clean), "prior")
        self.frequency = frequency_lookup(self.stats.filter(F.col("column").isin(*FREQUENCY_KEYS)))
        te_stats = self.stats.filter(F.col("column").isin(*TARGET_KEYS))
        self.target = target_encoding_lookup(te_stats, self.g, TARGET_KEYS[0], m)
        self.expanding = expanding_lookup(te_stats, self.g, TARGET_KEYS[0], m)
        self.vocabulary = vocabulary_from_stats(self.stats, LABEL_COLUMNS)
        self.m = m


def attach_frequency(clean, lk: FittedLookups) -> DataFrame:
    out = attach_long_lookup(clean, lk.frequency, FREQUENCY_KEYS, {"freq": "{k}_freq"})
    return out.fillna(0.0, subset=[f"{k}_freq" for k in FREQUENCY_KEYS])


def attach_full_encoding(rows, lk: FittedLookups, keys, suffix) -> DataFrame:
    full = lk.target.filter(F.col("column") != "__prior__")
    out = attach_long_lookup(rows, full, keys, {"encoding": "{k}" + suffix})
    out = out.crossJoin(F.broadcast(lk.g))
    for k in keys:
        out = out.withColumn(f"{k}{suffix}", F.coalesce(F.col(f"{k}{suffix}"), F.col("__g")))
    return out.drop("__g")


def forecast_matrix(clean: DataFrame, lk: FittedLookups | None = None) -> DataFrame:
    """is_train, Index, demand and the 56 forecast features, in order."""
    lk = lk or FittedLookups(clean)
    out = attach_frequency(clean, lk)
    train = attach_long_lookup(out.filter("is_train"), lk.expanding, TARGET_KEYS,
                               {"encoding": "{k}_target_mean"}, extra_on=["day"])
    test = attach_full_encoding(out.filter(~F.col("is_train")), lk, TARGET_KEYS, "_target_mean")
    out = train.unionByName(test)
    hist = checkpointed(history_lookup(clean), "history-lookup")
    out = history_profiles(out, lookup=hist, fills=history_fill_values(clean, hist))
    out = label_encode(out, LABEL_COLUMNS, lk.vocabulary)
    matrix = checkpointed(out.select("is_train", "Index", "demand", *FORECAST_FEATURES), "forecast-matrix")
    return final_median_fill(matrix, FORECAST_FEATURES)


def oof_matrix(clean: DataFrame, lk: FittedLookups | None = None) -> DataFrame:
    """is_train, Index, demand, demand_log1p and the 45 out-of-fold features."""
    lk = lk or FittedLookups(clean)
    # Only these columns can have gaps, so they are filled before the wide matrix is built: it is not stored for it.
    out = attach_frequency(final_median_fill(clean, GAP_COLUMNS), lk)
    train, test = out.filter("is_train"), out.filter(~F.col("is_train"))
    day_folds = checkpointed(day_fold_assign(clean.filter("is_train")), "day-folds")
    if day_folds.count() > 0:
        # Folds are whole days, so per-fold statistics come from the per-day ones.
        by_fold = (lk.stats.filter(F.col("is_train") & F.col("column").isin(*OOF_KEYS))
                   .join(F.broadcast(day_folds.select("day", "fold")), "day")
                   .groupBy("column", "value", "fold").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
        train = train.join(F.broadcast(day_folds.select("day", "fold")), "day", "left")
    else:
        train = train.withColumn("fold", random_fold())
        by_fold = key_day_stats(train.withColumn("day", F.col("fold")), OOF_KEYS).withColumnRenamed(
            "day", "fold").groupBy("column", "value", "fold").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    oof = oof_lookup(by_fold, lk.g, lk.m)
    train = attach_long_lookup(train, oof, OOF_KEYS, {"encoding": "{k}_target_mean_oof"},
                               extra_on=["fold"]).crossJoin(F.broadcast(lk.g))
    for k in OOF_KEYS:
        c = f"{k}_target_mean_oof"
        train = train.withColumn(c, F.coalesce(F.col(c), F.col("__g")))
    train = train.drop("__g", "fold")
    test = attach_full_encoding(test, lk, OOF_KEYS, "_target_mean_oof")
    out = label_encode(train.unionByName(test), LABEL_COLUMNS, lk.vocabulary)
    return out.withColumn("demand_log1p", F.log1p("demand")).select(
        "is_train", "Index", "demand", "demand_log1p", *OOF_FEATURES)


def clean_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(clean_observations(load_stacked(spark, data_dir)), "clean-observations")


def run_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_matrix(clean_base(spark, data_dir))


def run_oof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return oof_matrix(clean_base(spark, data_dir))


def run_clean_observations_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_base(spark, data_dir)


def prepare_training_matrices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the out-of-fold train matrix (Index, demand, 45 features), the test
    matrix (Index, 45 features) and the feature manifest; return the manifest.
    Raises if any matrix cell is NULL; the manifest is then missing."""
    out_dir = out_dir or new_run_dir(spark, "training-matrices")
    matrix = oof_matrix(clean_base(spark, data_dir))
    write_table(matrix.filter("is_train").select("Index", "demand", *OOF_FEATURES), f"{out_dir}/train")
    write_table(matrix.filter(~F.col("is_train")).select("Index", *OOF_FEATURES), f"{out_dir}/test")
    written = spark.read.parquet(f"{out_dir}/train").drop("demand").unionByName(spark.read.parquet(f"{out_dir}/test"))
    nulls = written.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in OOF_FEATURES]).first()
    bad = [f for f in OOF_FEATURES if nulls[f] > 0]
    if bad:
        raise ValueError(f"feature matrix has NULL cells in {bad}")
    manifest = feature_manifest(spark, OOF_FEATURES, LABEL_COLUMNS)
    write_table(manifest, f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def run_prepare_training_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_training_matrices(spark, data_dir)


def feature_relevance(train_matrix: DataFrame, features: list[str], target: str = "demand") -> DataFrame:
    """feature, r (Pearson with the target; NULL for a constant feature), rank."""
    from pyspark.sql import Window
    from slotcast.plans.explore import correlation_matrix
    rows = train_matrix.filter(F.col(target).isNotNull())
    corr = correlation_matrix(rows, [target] + features).filter(
        (F.col("col_a") == target) & (F.col("col_b") != target))
    w = Window.orderBy(F.desc_nulls_last(F.abs("r")), F.asc("col_b"))
    return corr.select(F.col("col_b").alias("feature"), "r", F.row_number().over(w).alias("rank"))


def run_feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest_dir = new_run_dir(spark, "training-matrices")
    prepare_training_matrices(spark, data_dir, manifest_dir)
    train = spark.read.parquet(f"{manifest_dir}/train")
    return feature_relevance(train, OOF_FEATURES)


def fit_feature_lookups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save every lookup the matrices need; returns (lookup, rows, path)."""
    from slotcast.operators.cleaning import (derive_row_features, fit_cleaning_parameters)
    out_dir = out_dir or new_run_dir(spark, "feature-lookups")
    stacked = load_stacked(spark, data_dir)
    clean = clean_base(spark, data_dir)
    lk = FittedLookups(clean)
    hist = checkpointed(history_lookup(clean), "history-lookup")
    tables = {
        "cleaning_parameters": fit_cleaning_parameters(derive_row_features(stacked)),
        "frequency": lk.frequency,
        "target_encoding": lk.target,
        "expanding_target_encoding": lk.expanding,
        "day_folds": day_fold_assign(clean.filter("is_train")),
        "history_profiles": hist,
        "history_fill": history_fill_values(clean, hist),
        "label_vocabulary": lk.vocabulary,
        "final_medians": clean.filter("is_train").agg(*[F.median(c).alias(c) for c in GAP_COLUMNS]),
    }
    index = []
    for name, df in tables.items():
        path = write_table(df, f"{out_dir}/{name}")
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "lookup string, rows long, path string")


def run_fit_feature_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_feature_lookups(spark, data_dir)
