"""Cleaning of stacked observations: row-local derivations plus fitted fills.

`derive_row_features` needs no fitting and no join: time of day, geohash key
and parent cells, missing flags, text clean-up, parsed lanes and temperature.
`with_cell_centres` joins the coordinates where they are asked for.
The fills (lane median, hierarchical temperature medians, temperature caps)
are fitted on labelled rows only and applied to both splits, each as a small
lookup: a one-row table cross joined by broadcast, or a (Weather, hour)
table joined after a size check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.geohash import decode_columns
from slotcast.functions.text import fill_then_strip, parse_decimal
from slotcast.functions.timeofday import time_of_day_columns
from slotcast.operators.lookup import attach_scalars, checkpointed, join_lookup
from slotcast.schema import MISSING_GEOHASH, TEXT_ATTRIBUTES, UNKNOWN

LANES_PARSED = "__lanes"
TEMP_PARSED = "__temp"
LOW_Q, HIGH_Q = 0.01, 0.99


def derive_row_features(stacked: DataFrame) -> DataFrame:
    """Row-local features of the stacked raw table (NA tokens already NULL)."""
    time_cols = time_of_day_columns("timestamp")
    key = F.coalesce(F.col("geohash"), F.lit(MISSING_GEOHASH))
    text = {c: fill_then_strip(c, UNKNOWN) for c in TEXT_ATTRIBUTES}
    return stacked.select(
        "is_train", "Index", "day", "demand", "timestamp",
        *[v.alias(k) for k, v in time_cols.items()],
        key.alias("geohash"),
        F.substring(key, 1, 3).alias("geohash_prefix_3"),
        F.substring(key, 1, 4).alias("geohash_prefix_4"),
        F.substring(key, 1, 5).alias("geohash_prefix_5"),
        F.col("RoadType").isNull().cast("int").alias("RoadType_was_missing"),
        F.col("Weather").isNull().cast("int").alias("Weather_was_missing"),
        F.col("Temperature").isNull().cast("int").alias("Temperature_was_missing"),
        *[v.alias(k) for k, v in text.items()],
        (F.lower(text["LargeVehicles"]) == "allowed").cast("int").alias("large_vehicle_allowed"),
        (F.lower(text["Landmarks"]) == "yes").cast("int").alias("has_landmark"),
        F.concat(text["RoadType"], F.lit("_"), text["Weather"]).alias("road_weather"),
        parse_decimal("NumberofLanes").alias(LANES_PARSED),
        parse_decimal("Temperature").alias(TEMP_PARSED),
    )


def with_cell_centres(rows: DataFrame) -> DataFrame:
    """rows plus geo_lat and geo_lon of their geohash key."""
    return join_lookup(rows, cell_centres(rows), on=["geohash"])


def cell_centres(rows: DataFrame) -> DataFrame:
    """geohash, geo_lat, geo_lon for each distinct key: the decode runs once
    per cell, not per row (cells grow far slower than rows)."""
    lat, lon = decode_columns("geohash")
    return rows.select("geohash").distinct().select("geohash", lat.alias("geo_lat"), lon.alias("geo_lon"))


def fit_global_parameters(prepared: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """One row: lane fill, overall temperature median and the temperature caps,
    all from labelled rows (repeats counted).  With `approx_accuracy`, the
    overall temperature median is a percentile_approx estimate."""
    train = prepared.filter("is_train")
    temp_median = (F.median(TEMP_PARSED) if approx_accuracy is None
                   else F.percentile_approx(TEMP_PARSED, 0.5, approx_accuracy))
    caps = F.percentile(F.col(TEMP_PARSED), F.array(F.lit(LOW_Q), F.lit(HIGH_Q)))
    return train.agg(
        F.median(LANES_PARSED).alias("lane_fill"),
        F.count(LANES_PARSED).alias("lane_values"),
        temp_median.alias("temp_global"),
        F.count(TEMP_PARSED).alias("temp_values"),
        caps.alias("__caps"),
    ).select("*", F.col("__caps")[0].alias("temp_cap_lo"),
             F.col("__caps")[1].alias("temp_cap_hi")).drop("__caps")


def fit_temperature_groups(prepared: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Median temperature per (Weather, hour) and per Weather over labelled
    rows with a parsed value, in one grouping-sets aggregation.
    Columns: level ('weather_hour' or 'weather'), Weather, hour, value, values.

    Exact medians keep one count per distinct temperature of a group; with
    `approx_accuracy` each group keeps a bounded quantile sketch instead."""
    train = prepared.filter("is_train")
    if approx_accuracy is None:
        # Equal temperatures of a group are counted first; the medians then weigh each by its count.
        train = (train.filter(F.col(TEMP_PARSED).isNotNull()).groupBy("Weather", "hour", TEMP_PARSED)
                 .agg(F.count(F.lit(1)).alias("__rows")))
        median, values = F.percentile(TEMP_PARSED, F.lit(0.5), F.col("__rows")), F.sum("__rows")
    else:
        median, values = F.percentile_approx(TEMP_PARSED, 0.5, approx_accuracy), F.count(TEMP_PARSED)
    agg = (train.rollup("Weather", "hour")
           .agg(median.alias("value"),
                values.alias("values"),
                F.grouping_id().alias("__gid")))
    return (agg.filter((F.col("__gid") < 3) & (F.col("values") > 0))
            .select(F.when(F.col("__gid") == 0, "weather_hour").otherwise("weather").alias("level"),
                    "Weather", F.when(F.col("__gid") == 0, F.col("hour")).alias("hour"),
                    "value", "values"))


def fit_cleaning_parameters(prepared: DataFrame) -> DataFrame:
    """All cleaning parameters as one long table: name, weather, hour, value, values."""
    g = fit_global_parameters(prepared)
    groups = fit_temperature_groups(prepared).select(
        F.concat(F.lit("temp_"), F.col("level")).alias("name"),
        F.col("Weather").alias("weather"), "hour", "value", "values")
    def entry(name, value, values):
        return F.struct(F.lit(name).alias("name"), F.col(value).cast("double").alias("value"),
                        F.col(values).alias("values"))

    rows = g.select(F.explode(F.array(
        entry("lane_fill", "lane_fill", "lane_values"),
        entry("temp_global", "temp_global", "temp_values"),
        entry("temp_cap_lo", "temp_cap_lo", "temp_values"),
        entry("temp_cap_hi", "temp_cap_hi", "temp_values"),
    )).alias("p")).select(
        F.col("p.name").alias("name"), F.lit(None).cast("string").alias("weather"),
        F.lit(None).cast("int").alias("hour"), F.col("p.value").alias("value"),
        F.col("p.values").alias("values"))
    # A global parameter without any value has no row, like an empty group.
    return rows.filter(F.col("values") > 0).unionByName(groups)


def apply_lane_fill(prepared: DataFrame, global_params: DataFrame) -> DataFrame:
    """NumberofLanes: parsed value or the train median, truncated toward zero."""
    lanes = F.coalesce(F.col(LANES_PARSED), F.col("lane_fill")).try_cast("int")
    out = attach_scalars(prepared, global_params.select("lane_fill"))
    return (out.withColumn("NumberofLanes", lanes).drop("lane_fill")
            .withColumn("has_many_lanes", (F.col("NumberofLanes") >= 4).cast("int"))
            .withColumn("lane_vehicle_interaction",
                        F.col("NumberofLanes") * F.col("large_vehicle_allowed"))
            .withColumn("peak_lane_interaction",
                        F.col("is_peak_hour") * F.col("NumberofLanes")))


def apply_temperature_fill(prepared: DataFrame, global_params: DataFrame,
                           groups: DataFrame) -> DataFrame:
    """Temperature: present value, else the (Weather, hour) median, else the
    Weather median, else the overall median; temp_source names the level."""
    wh = groups.filter(F.col("level") == "weather_hour").select(
        "Weather", "hour", F.col("value").alias("__t_wh"))
    w = groups.filter(F.col("level") == "weather").select(
        "Weather", F.col("value").alias("__t_w"))
    out = join_lookup(prepared, wh, on=["Weather", "hour"])
    out = join_lookup(out, w, on=["Weather"])
    out = attach_scalars(out, global_params.select(F.col("temp_global").alias("__t_g")))
    t = F.col(TEMP_PARSED)
    source = (F.when(t.isNotNull(), "self").when(F.col("__t_wh").isNotNull(), "weather_hour")
              .when(F.col("__t_w").isNotNull(), "weather").otherwise("global"))
    return (out.withColumn("Temperature", F.coalesce(t, "__t_wh", "__t_w", "__t_g"))
            .withColumn("temp_source", source)
            .drop("__t_wh", "__t_w", "__t_g"))


def apply_temperature_caps(filled: DataFrame, global_params: DataFrame) -> DataFrame:
    """temp_capped: the imputed temperature clipped to the train caps (NULL stays NULL)."""
    out = attach_scalars(filled, global_params.select(
        F.col("temp_cap_lo").alias("__lo"), F.col("temp_cap_hi").alias("__hi")))
    t = F.col("Temperature")
    capped = (F.when(t < F.col("__lo"), F.col("__lo"))
              .when(t > F.col("__hi"), F.col("__hi")).otherwise(t))
    return out.withColumn("temp_capped", capped).drop("__lo", "__hi")


CLEAN_COLUMNS = [
    "is_train", "Index", "day", "demand", "timestamp",
    "hour", "minute", "time_index", "total_minutes", "timestamp_invalid",
    "hour_sin", "hour_cos", "time_index_sin", "time_index_cos",
    "is_morning_peak", "is_evening_peak", "is_late_night", "is_peak_hour",
    "geohash", "geohash_prefix_3", "geohash_prefix_4", "geohash_prefix_5",
    "geo_lat", "geo_lon",
    "RoadType_was_missing", "Weather_was_missing", "Temperature_was_missing",
    "RoadType", "LargeVehicles", "Landmarks", "Weather",
    "large_vehicle_allowed", "has_landmark", "road_weather",
    "NumberofLanes", "has_many_lanes", "lane_vehicle_interaction", "peak_lane_interaction",
    "Temperature", "temp_source", "temp_capped",
]


def clean_observations(stacked: DataFrame, global_params: DataFrame | None = None,
                       temperature_groups: DataFrame | None = None) -> DataFrame:
    """The cleaned, imputed base table every feature and report builds on.

    Parameters are fitted on the labelled rows of `stacked` unless given, so a
    saved fit can clean new rows."""
    prepared = derive_row_features(stacked)
    if global_params is None:
        global_params = checkpointed(fit_global_parameters(prepared), "cleaning-parameters")
    if temperature_groups is None:
        temperature_groups = checkpointed(fit_temperature_groups(prepared), "temperature-groups")
    out = apply_lane_fill(prepared, global_params)
    out = apply_temperature_fill(out, global_params, temperature_groups)
    out = apply_temperature_caps(out, global_params)
    return join_lookup(out, cell_centres(prepared), on=["geohash"]).select(*CLEAN_COLUMNS)
