"""Encoding jobs: frequencies, target encodings, folds, history profiles,
label vocabularies and the final gap fill, each on the cleaned keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.cleaning import (apply_lane_fill, derive_row_features, fit_global_parameters,
                                         with_cell_centres)
from slotcast.operators.encoding import (expanding_lookup, frequency_encode, frequency_lookup,
                                         oof_lookup, prior, target_encode_expanding,
                                         target_encode_full, target_encoding_lookup)
from slotcast.operators.fill import final_median_fill
from slotcast.operators.folds import attach_folds, day_fold_assign, random_fold
from slotcast.operators.history import history_lookup, history_profiles
from slotcast.operators.keystats import attach_long_lookup, key_day_stats
from slotcast.operators.labels import label_encode, label_vocabulary
from slotcast.schema import (FREQUENCY_KEYS, HISTORY_PROFILES, LABEL_COLUMNS, OOF_KEYS,
                             SMOOTHING, TARGET_KEYS)
from slotcast.sources.observations import labelled_only, load_stacked, load_train

KEY = ["is_train", "Index"]


def _keys(spark, data_dir) -> DataFrame:
    return derive_row_features(load_stacked(spark, data_dir))


def _train_keys(spark, data_dir) -> DataFrame:
    return derive_row_features(labelled_only(load_train(spark, data_dir)))


# ---- frequencies -----------------------------------------------------------

def run_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    out = frequency_encode(_keys(spark, data_dir), FREQUENCY_KEYS)
    return out.select(*KEY, *[f"{k}_freq" for k in FREQUENCY_KEYS])


def run_frequency_encode_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    out = frequency_encode(_keys(spark, data_dir), FREQUENCY_KEYS, include_test=False)
    return out.select(*KEY, *[f"{k}_freq" for k in FREQUENCY_KEYS])


def run_frequency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_lookup(key_day_stats(_keys(spark, data_dir), FREQUENCY_KEYS))


# ---- target encodings --------------------------------------------------------

def run_target_encode_full(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    g = prior(keys)
    stats = key_day_stats(keys.filter("is_train"), TARGET_KEYS)
    out = target_encode_full(keys.filter(~F.col("is_train")), TARGET_KEYS, stats=stats, g=g)
    return out.select("Index", *[f"{k}_target_mean" for k in TARGET_KEYS])


def run_target_encoding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    return target_encoding_lookup(key_day_stats(keys, TARGET_KEYS), prior(keys), TARGET_KEYS[0])


def _expanding(spark, data_dir, strict_prior: bool) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    out = target_encode_expanding(keys, TARGET_KEYS, strict_prior=strict_prior)
    return out.select("Index", "day", *[f"{k}_target_mean" for k in TARGET_KEYS])


def run_target_encode_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _expanding(spark, data_dir, strict_prior=False)


def run_target_encode_expanding_strict_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return _expanding(spark, data_dir, strict_prior=True)


# ---- folds and out-of-fold encoding -----------------------------------------------

def run_day_fold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_fold_assign(load_train(spark, data_dir))


def run_random_fold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_train(spark, data_dir).select("Index", random_fold().alias("fold"))


def target_encode_oof(train_keys: DataFrame, keys: list[str] = OOF_KEYS,
                      m: float = SMOOTHING, day_folds: DataFrame | None = None,
                      g: DataFrame | None = None) -> DataFrame:
    """Labelled rows with `fold` and k_target_mean_oof from the other folds."""
    day_folds = day_folds if day_folds is not None else day_fold_assign(train_keys)
    g = g if g is not None else prior(train_keys)
    with_folds = attach_folds(train_keys, day_folds)
    stats = key_day_stats(with_folds.withColumnRenamed("day", "__day").withColumnRenamed("fold", "day"), keys)
    by_fold = stats.withColumnRenamed("day", "fold").groupBy("column", "value", "fold").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    lookup = oof_lookup(by_fold, g, m)
    out = attach_long_lookup(with_folds, lookup, keys, {"encoding": "{k}_target_mean_oof"},
                             extra_on=["fold"])
    out = out.crossJoin(F.broadcast(g))
    for k in keys:
        out = out.withColumn(f"{k}_target_mean_oof",
                             F.coalesce(F.col(f"{k}_target_mean_oof"), F.col("__g")))
    return out.drop("__g")


def run_target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    out = target_encode_oof(_train_keys(spark, data_dir))
    return out.select("Index", "day", "fold", *[f"{k}_target_mean_oof" for k in OOF_KEYS])


# ---- history profiles ------------------------------------------------------------

def _with_lanes(keys: DataFrame) -> DataFrame:
    return apply_lane_fill(keys, fit_global_parameters(keys))


HISTORY_OUTPUT = list(HISTORY_PROFILES) + ["hist_geo_time_diff_from_geo", "hist_geo_time_ratio"]


def run_history_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out = history_profiles(_with_lanes(_keys(spark, data_dir)))
    return out.select(*KEY, *HISTORY_OUTPUT)


def run_history_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_lookup(_with_lanes(_train_keys(spark, data_dir)))


# ---- label codes -----------------------------------------------------------------

def run_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    vocab = label_vocabulary(keys, LABEL_COLUMNS)
    return label_encode(keys, LABEL_COLUMNS, vocab).select(*KEY, *LABEL_COLUMNS)


def run_label_vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_vocabulary(_keys(spark, data_dir), LABEL_COLUMNS)


def run_apply_saved_label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    vocab = label_vocabulary(keys, LABEL_COLUMNS, train_only=True)
    test = keys.filter(~F.col("is_train"))
    return label_encode(test, LABEL_COLUMNS, vocab).select("Index", *LABEL_COLUMNS)


def run_final_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = with_cell_centres(_keys(spark, data_dir)).select(*KEY, "geo_lat", "geo_lon")
    return final_median_fill(keys, ["geo_lat", "geo_lon"])
