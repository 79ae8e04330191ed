"""Where and by how much forecasts fail: error of the blended forecast per cell
and slot, and a walk-forward baseline that the boosted models must beat."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.timeofday import time_of_day_columns
from slotcast.plans.blending import blend_predict, blend_weight_search, clip01, clip_model_scores, r_squared
from slotcast.schema import HOLDOUT_ROWS_SCHEMA, MISSING_GEOHASH
from slotcast.sources.observations import load_train, na_tokens_to_null, read_scores, table_path


def _cell_and_slot(rows: DataFrame) -> DataFrame:
    """Replaces geohash and timestamp text by the cell key and the slot index."""
    return rows.withColumns({"geohash": F.coalesce("geohash", F.lit(MISSING_GEOHASH)),
                             "time_index": time_of_day_columns("timestamp")["time_index"]}).drop("timestamp")


def forecast_error_by_cell(forecast: DataFrame, places: DataFrame) -> DataFrame:
    """Rows, mean demand, bias, MAE and RMSE of `forecast` (Index, demand, blend)
    for each cell and for each 15-minute slot.

    `places` gives each Index its geohash and timestamp; a row without one
    counts under the missing cell and slot 0."""
    placed = _cell_and_slot(forecast.join(places.select("Index", "geohash", "timestamp"), "Index", "left"))
    keys = F.explode(F.array(F.struct(F.lit("cell").alias("level"), F.col("geohash").alias("key")),
                             F.struct(F.lit("slot").alias("level"), F.col("time_index").cast("string").alias("key"))))
    error = F.col("blend") - F.col("demand")
    return placed.select(keys.alias("k"), "demand", error.alias("error")).groupBy("k.level", "k.key").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("demand").alias("mean_demand"), F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def run_forecast_error_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    clipped = clip_model_scores(read_scores(spark, table_path(data_dir, "holdout_scores")))
    places = spark.read.schema(HOLDOUT_ROWS_SCHEMA).parquet(table_path(data_dir, "holdout_rows"))
    return forecast_error_by_cell(blend_predict(clipped, blend_weight_search(clipped)), na_tokens_to_null(places))


def _earlier_mean(totals: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean demand of each key on the days before each day that it has rows on."""
    days = totals.groupBy(*keys, "day").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "day", (F.sum("total").over(before) / F.sum("rows").over(before)).alias(name))


def history_baseline_backtest(train: DataFrame) -> DataFrame:
    """RMSE, MAE and R² of each day, forecast from the averages of earlier days.

    A row takes the earlier mean of its cell and slot, else of its cell, else
    of its slot, else of all rows, clipped to [0, 1].  Rows without demand are
    left out; the first day has nothing to be forecast from.  Averages are
    windows over per-day totals, never over the rows themselves."""
    rows = _cell_and_slot(train.filter("demand is not null").select("day", "geohash", "timestamp", "demand"))
    totals = rows.groupBy("geohash", "time_index", "day").agg(F.sum("demand").alias("total"), F.count(F.lit(1)).alias("rows"))
    forecast = _earlier_mean(totals, ["geohash", "time_index"], "own")
    for keys, name in ((["geohash"], "cell"), (["time_index"], "slot"), ([], "every")):
        forecast = forecast.join(_earlier_mean(totals, keys, name), [*keys, "day"])
    forecast = forecast.filter("every is not null").select(
        "geohash", "time_index", "day", F.col("own").isNotNull().alias("from_own"),
        clip01(F.coalesce("own", "cell", "slot", "every")).alias("forecast"))
    means = totals.groupBy("day").agg((F.sum("total") / F.sum("rows")).alias("mean"))
    error, spread = F.col("demand") - F.col("forecast"), F.col("demand") - F.col("mean")
    sums = rows.join(forecast, ["geohash", "time_index", "day"]).join(means, "day").groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("from_own").alias("own_slot_rows"),
        F.sum(error * error).alias("sse"), F.avg(F.abs(error)).alias("mae"), F.when(F.min("demand") < F.max("demand"), F.sum(spread * spread)).otherwise(0.0).alias("sst"))
    return sums.select("day", "rows", "own_slot_rows", F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"), "mae",
                       r_squared(F.col("sse"), F.col("sst")).alias("r2"))


def run_history_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_baseline_backtest(load_train(spark, data_dir))
