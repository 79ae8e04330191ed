"""Model features of new observations from saved lookups, without any refit."""

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.operators.cleaning import clean_observations
from slotcast.operators.history import history_profiles
from slotcast.operators.labels import label_encode
from slotcast.operators.lookup import attach_scalars
from slotcast.plans.features import GAP_COLUMNS, attach_frequency, attach_full_encoding, fit_feature_lookups
from slotcast.schema import CONDITIONS_SCHEMA, FORECAST_FEATURES, LABEL_COLUMNS, TARGET_KEYS
from slotcast.sources.observations import na_tokens_to_null, read_feed, table_path
from slotcast.sources.sinks import write_table


def featurize_new_rows(rows: DataFrame, lookup_dir: str) -> DataFrame:
    """Index and the 56 forecast features of raw observations.

    `lookup_dir` is where `fit_feature_lookups` saved its tables.  `rows` has the
    columns of the unlabelled observations, NA tokens as NULL; Index may be of
    any type and comes back unchanged.  A value that a lookup lacks gets
    frequency 0, label code -1, the overall target mean and the profile's fill
    value, so a row's features depend on that row and the saved tables alone."""
    saved = lambda name: rows.sparkSession.read.parquet(f"{lookup_dir}/{name}")
    parameters, target = saved("cleaning_parameters"), saved("target_encoding")
    scalars = parameters.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n)
                               for n in ("lane_fill", "temp_global", "temp_cap_lo", "temp_cap_hi")])
    groups = parameters.filter(F.col("name").isin("temp_weather_hour", "temp_weather")).select(
        F.substring("name", 6, 20).alias("level"), F.col("weather").alias("Weather"), "hour", "value")
    fitted = SimpleNamespace(frequency=saved("frequency"), target=target,
                             g=target.filter("column = '__prior__'").select(F.col("encoding").alias("__g")))
    new = rows.withColumns({"is_train": F.lit(False), "demand": F.lit(None).cast("double")})
    out = attach_frequency(clean_observations(new, scalars, groups), fitted)
    out = attach_full_encoding(out, fitted, TARGET_KEYS, "_target_mean")
    out = history_profiles(out, lookup=saved("history_profiles"), fills=saved("history_fill"))
    out = label_encode(out, LABEL_COLUMNS, saved("label_vocabulary"))
    out = attach_scalars(out, saved("final_medians").select(*[F.col(c).alias(f"__{c}") for c in GAP_COLUMNS]))
    types = dict(out.dtypes)
    return out.select("Index", *[F.coalesce(c, F.col(f"__{c}").cast(types[c])).alias(c) if c in GAP_COLUMNS else c
                                 for c in FORECAST_FEATURES])


def run_featurize_from_saved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every live observation with its road and weather, written as a table."""
    folder = new_run_dir(spark, "live-features")
    fit_feature_lookups(spark, data_dir, f"{folder}/lookups")
    conditions = spark.read.schema(CONDITIONS_SCHEMA).parquet(table_path(data_dir, "feed_conditions"))
    feed = read_feed(spark, table_path(data_dir, "demand_feed")).drop("demand").join(conditions, "obs_id", "left")
    rows = na_tokens_to_null(feed).withColumn("Index", F.struct("obs_id", "received_at"))
    features = featurize_new_rows(rows, f"{folder}/lookups").select("Index.*", *FORECAST_FEATURES)
    return spark.read.parquet(write_table(features, f"{folder}/features"))
