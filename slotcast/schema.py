"""Column names, declared schemas and constants shared by every job."""

from pyspark.sql import types as T

# Text values that a plain CSV reader treats as missing.  A value equal to
# one of these, exactly and untrimmed, becomes NULL on entry.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Geohash base-32 alphabet: digits, then lower-case letters without a, i, l, o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Key given to a missing geohash (the stringified missing value).
MISSING_GEOHASH = "nan"
# Fill for a missing text attribute.
UNKNOWN = "Unknown"

ID = "Index"
TARGET = "demand"
DAY = "day"
SPLIT = "is_train"

TEXT_ATTRIBUTES = ["RoadType", "LargeVehicles", "Landmarks", "Weather"]
RAW_TEXT_COLUMNS = ["geohash", "timestamp", "RoadType", "NumberofLanes",
                    "LargeVehicles", "Landmarks", "Temperature", "Weather"]

TRAIN_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("RoadType", T.StringType()),
    T.StructField("NumberofLanes", T.StringType()),
    T.StructField("LargeVehicles", T.StringType()),
    T.StructField("Landmarks", T.StringType()),
    T.StructField("Temperature", T.StringType()),
    T.StructField("Weather", T.StringType()),
])

TEST_SCHEMA = T.StructType([f for f in TRAIN_SCHEMA.fields if f.name != TARGET])

FEED_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("score_leafwise", T.DoubleType()),
    T.StructField("score_depthwise", T.DoubleType()),
    T.StructField("score_symmetric", T.DoubleType()),
])

# Road and weather at each live observation.
CONDITIONS_SCHEMA = T.StructType([T.StructField("obs_id", T.LongType())] + [
    T.StructField(c, T.StringType())
    for c in ("RoadType", "NumberofLanes", "LargeVehicles", "Landmarks", "Temperature", "Weather")])

# Cell and slot of the scored validation rows.
HOLDOUT_ROWS_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Stacked raw observations, as returned by the observation scan.
STACKED_COLUMNS = ["is_train"] + [f.name for f in TRAIN_SCHEMA.fields]

# Keys of the frequency encoding.
FREQUENCY_KEYS = ["geohash", "geohash_prefix_4", "geohash_prefix_5", "road_weather"]
# Keys of the full-history and expanding-day target encodings.
TARGET_KEYS = ["geohash", "geohash_prefix_4", "geohash_prefix_5", "RoadType",
               "Weather", "road_weather"]
# Keys of the out-of-fold target encoding.
OOF_KEYS = ["geohash", "geohash_prefix_4", "RoadType", "Weather", "road_weather"]
# Columns replaced by label codes.
LABEL_COLUMNS = ["geohash", "geohash_prefix_3", "geohash_prefix_4", "geohash_prefix_5",
                 "RoadType", "LargeVehicles", "Landmarks", "Weather", "road_weather"]

# Reference-day history profiles: name -> key columns.
HISTORY_PROFILES = {
    "hist_geo_time": ["geohash", "time_index"],
    "hist_geo_hour": ["geohash", "hour"],
    "hist_geo": ["geohash"],
    "hist_prefix5_time": ["geohash_prefix_5", "time_index"],
    "hist_prefix4_time": ["geohash_prefix_4", "time_index"],
    "hist_road_weather_time": ["road_weather", "time_index"],
    "hist_lane_time": ["NumberofLanes", "time_index"],
    "hist_time": ["time_index"],
    "hist_hour": ["hour"],
}

SMOOTHING = 30
REFERENCE_DAY = 48
FIT_DAY = 48
VALID_DAY = 49
FOLD_SEED = 42
MAX_FOLDS = 5

# Leading time block shared by both feature matrices.
_TIME_BLOCK = [
    "day", "hour", "minute", "time_index", "total_minutes",
    "hour_sin", "hour_cos", "time_index_sin", "time_index_cos",
    "is_morning_peak", "is_evening_peak", "is_late_night", "is_peak_hour",
    "NumberofLanes", "has_many_lanes", "Temperature", "temp_capped",
    "RoadType_was_missing", "Weather_was_missing", "Temperature_was_missing",
]
_ATTRIBUTE_BLOCK = [
    "large_vehicle_allowed", "has_landmark", "lane_vehicle_interaction",
    "peak_lane_interaction", "geo_lat", "geo_lon",
    "geohash_freq", "geohash_prefix_4_freq", "geohash_prefix_5_freq", "road_weather_freq",
]

# The 56 features of the forecasting matrix, in order.
FORECAST_FEATURES = (
    _TIME_BLOCK + _ATTRIBUTE_BLOCK
    + [f"{k}_target_mean" for k in TARGET_KEYS]
    + list(HISTORY_PROFILES) + ["hist_geo_time_diff_from_geo", "hist_geo_time_ratio"]
    + LABEL_COLUMNS
)

# The 45 features of the out-of-fold matrix, in order.
OOF_FEATURES = (
    _TIME_BLOCK + ["timestamp_invalid"] + _ATTRIBUTE_BLOCK
    + [f"{k}_target_mean_oof" for k in OOF_KEYS]
    + LABEL_COLUMNS
)

NUMERIC = "numeric"
LABEL_ENCODED = "categorical_label_encoded"
