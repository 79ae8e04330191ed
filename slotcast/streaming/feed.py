"""Live feed jobs: validated ingest with quarantine, latest-revision upserts,
a late-data-aware slot profile, running cell counts, unseen cells and
streaming target encodings.

Every job reads the feed with `readStream` and writes with a checkpoint
below the session's shared folder, so a stop and restart resumes where it
left off: file sinks are exactly-once, and the update-mode aggregations are
written by `foreachBatch` into one folder per micro-batch id (rewritten
whole if a batch is replayed).  Readers take each key's row from the latest
batch (merge on read).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.functions.text import na_to_null
from slotcast.functions.timeofday import STRICT_TIME_PATTERN, strict_slot_start, strict_time_index
from slotcast.operators.cleaning import derive_row_features
from slotcast.operators.encoding import prior, target_encoding_lookup
from slotcast.operators.keystats import key_day_stats
from slotcast.schema import FEED_SCHEMA, GEOHASH_ALPHABET, MISSING_GEOHASH
from slotcast.sources.observations import labelled_only, load_train

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
_VALID_CELL = "^[" + GEOHASH_ALPHABET + "]{1,12}\\z"


def feed_source(spark: SparkSession, data_dir: str) -> str:
    """Landing pattern of feed files in a data folder."""
    return f"{data_dir.rstrip('/')}/demand_feed*.parquet"


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def rejection_reason(df: DataFrame) -> F.Column:
    """NULL for a valid row, else the first failing check."""
    cell = na_to_null(F.col("geohash"))
    cell_ok = cell.isNotNull() & F.lower(cell).rlike(_VALID_CELL)
    time_ok = F.coalesce(F.col("timestamp").rlike(STRICT_TIME_PATTERN), F.lit(False))
    demand_ok = F.col("demand").isNotNull() & F.col("demand").between(0, 1)
    return (F.when(~cell_ok, "geohash").when(~time_ok, "timestamp")
            .when(~demand_ok, "demand"))


def _await(query):
    query.awaitTermination()
    return query


def _start(writer, checkpoint: str):
    return _await(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingest_feed(stream: DataFrame, out_dir: str) -> tuple[str, str]:
    """Append each distinct valid row once to `out_dir/valid` and each distinct
    invalid row, with its reason, to `out_dir/quarantine`.

    Rows may land in any order and any time late, so the deduplication state
    has no watermark; it holds one entry for each distinct row."""
    tagged = stream.withColumn("reason", rejection_reason(stream))
    valid = tagged.filter(F.col("reason").isNull()).dropDuplicates(FEED_COLUMNS).select(*FEED_COLUMNS)
    bad = tagged.filter(F.col("reason").isNotNull()).dropDuplicates(FEED_COLUMNS + ["reason"])
    _start(valid.writeStream.format("parquet").option("path", f"{out_dir}/valid"),
           f"{out_dir}/_checkpoints/valid")
    _start(bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
           f"{out_dir}/_checkpoints/quarantine")
    return f"{out_dir}/valid", f"{out_dir}/quarantine"


def run_feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "feed-ingest")
    valid, _ = ingest_feed(read_feed_stream(spark, feed_source(spark, data_dir)), out)
    return spark.read.schema(FEED_SCHEMA).parquet(valid)


# ---- update-mode aggregations through a per-batch change log -----------------

def write_changelog(updates: DataFrame, out_dir: str, checkpoint: str) -> str:
    def write_batch(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    # An empty first part, so that a feed without rows reads as an empty log.
    updates.sparkSession.createDataFrame([], updates.schema).write.mode("overwrite").parquet(f"{out_dir}/batch=-1")
    _start(updates.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return out_dir


def read_changelog(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that updated it."""
    w = Window.partitionBy(*key).orderBy(F.desc("batch"))
    return spark.read.parquet(out_dir).withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r", "batch")


def latest_revisions(stream: DataFrame, out_dir: str) -> str:
    valid = stream.filter(rejection_reason(stream).isNull())
    pairs = valid.dropDuplicates(["obs_id", "received_at", "demand"])
    latest = pairs.groupBy("obs_id").agg(
        F.max(F.struct("received_at", "demand", "geohash", "day", "timestamp")).alias("__l"),
        F.count(F.lit(1)).alias("revisions"))
    updates = latest.select("obs_id", "__l.geohash", "__l.day", "__l.timestamp", "__l.demand",
                            "__l.received_at", "revisions")
    return write_changelog(updates, f"{out_dir}/latest", f"{out_dir}/_checkpoints/latest")


def run_feed_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "feed-latest")
    log = latest_revisions(read_feed_stream(spark, feed_source(spark, data_dir)), out)
    return read_changelog(spark, log, ["obs_id"]).select(
        "obs_id", "geohash", "day", "timestamp", "demand", "received_at", "revisions")


def slot_profile_stream(stream: DataFrame, out_dir: str, allowed_lateness_minutes: int = 120) -> str:
    """Per observation, its latest row that arrived within the allowed lateness
    after its slot ended; the per-slot means are formed on read."""
    valid = stream.filter(rejection_reason(stream).isNull())
    slot_end = strict_slot_start("day", "timestamp") + F.expr("INTERVAL 15 MINUTES")
    counted = valid.filter(F.col("received_at") <= slot_end + F.expr(f"INTERVAL {allowed_lateness_minutes} MINUTES"))
    per_obs = (counted.withColumn("time_index", strict_time_index("timestamp"))
               .groupBy("obs_id").agg(F.max(F.struct("received_at", "demand", "day", "time_index")).alias("__l")))
    updates = per_obs.select("obs_id", "__l.day", "__l.time_index", "__l.demand")
    return write_changelog(updates, f"{out_dir}/per_observation", f"{out_dir}/_checkpoints/slots")


def run_feed_slot_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "feed-slots")
    log = slot_profile_stream(read_feed_stream(spark, feed_source(spark, data_dir)), out)
    per_obs = read_changelog(spark, log, ["obs_id"])
    return per_obs.groupBy("day", "time_index").agg(
        F.avg("demand").alias("mean_demand"), F.count_distinct("obs_id").alias("observations"))


def cell_frequency_stream(stream: DataFrame, out_dir: str) -> str:
    """Running distinct-observation counts per cell key ('nan' for a missing cell)."""
    key = F.coalesce(na_to_null(F.col("geohash")), F.lit(MISSING_GEOHASH))
    first = stream.select("obs_id", key.alias("geohash")).dropDuplicates(["obs_id", "geohash"])
    counts = first.groupBy("geohash").agg(F.count(F.lit(1)).alias("observations"))
    total = (stream.select("obs_id").dropDuplicates(["obs_id"])
             .groupBy(F.lit(0).alias("__all")).agg(F.count(F.lit(1)).alias("observations")))
    write_changelog(total, f"{out_dir}/total", f"{out_dir}/_checkpoints/total")
    return write_changelog(counts, f"{out_dir}/cells", f"{out_dir}/_checkpoints/cells")


def run_feed_cell_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "feed-cells")
    log = cell_frequency_stream(read_feed_stream(spark, feed_source(spark, data_dir)), out)
    cells = read_changelog(spark, log, ["geohash"])
    # Share of all distinct observations of the feed (an observation whose
    # key changed between deliveries counts under each of its keys).
    total = read_changelog(spark, log.replace("/cells", "/total"), ["__all"]).select(F.col("observations").alias("__t"))
    return cells.crossJoin(F.broadcast(total)).select(
        "geohash", "observations", (F.col("observations") / F.col("__t")).alias("share"))


def unseen_cells_stream(stream: DataFrame, known_cells: DataFrame, out_dir: str) -> tuple[str, str]:
    """Feed cells absent from `known_cells` (a static table), by a
    stream-static anti join.  Streaming allows one aggregation per query, so
    first arrival and distinct observations are two queries over the same
    stream, joined on read."""
    cell = na_to_null(F.col("geohash"))
    rows = stream.select("obs_id", cell.alias("geohash"), "received_at").filter(F.col("geohash").isNotNull())
    unseen = rows.join(known_cells, "geohash", "left_anti")
    first = unseen.groupBy("geohash").agg(F.min("received_at").alias("first_received_at"))
    counts = unseen.dropDuplicates(["geohash", "obs_id"]).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("observations"))
    return (write_changelog(first, f"{out_dir}/first", f"{out_dir}/_checkpoints/first"),
            write_changelog(counts, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts"))


def run_feed_unseen_cells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "feed-unseen")
    train = load_train(spark, data_dir)
    known = train.select("geohash").filter(F.col("geohash").isNotNull()).distinct()
    known = known.checkpoint(eager=True)
    first, counts = unseen_cells_stream(read_feed_stream(spark, feed_source(spark, data_dir)), known, out)
    a = read_changelog(spark, first, ["geohash"])
    b = read_changelog(spark, counts, ["geohash"])
    return a.join(b, "geohash").select("geohash", "first_received_at", "observations")


FEED_ENCODING_KEYS = ["geohash", "geohash_prefix_4", "geohash_prefix_5"]


def target_encode_stream(stream: DataFrame, train_keys: DataFrame, out_dir: str) -> str:
    """Each arriving row with the smoothed encodings of its cell and parent
    cells, fitted once on labelled history (a static lookup, broadcast when
    within the row limit)."""
    from slotcast.operators.keystats import attach_long_lookup
    g = prior(train_keys).checkpoint(eager=True)
    lookup = target_encoding_lookup(key_day_stats(train_keys, FEED_ENCODING_KEYS), g,
                                    FEED_ENCODING_KEYS[0]).filter(F.col("column") != "__prior__")
    lookup = lookup.checkpoint(eager=True)
    key = F.coalesce(na_to_null(F.col("geohash")), F.lit(MISSING_GEOHASH))
    rows = stream.select("obs_id", "received_at", key.alias("geohash"),
                         F.substring(key, 1, 4).alias("geohash_prefix_4"),
                         F.substring(key, 1, 5).alias("geohash_prefix_5"))
    enc = attach_long_lookup(rows, lookup, FEED_ENCODING_KEYS, {"encoding": "{k}_target_mean"})
    enc = enc.crossJoin(F.broadcast(g))
    cols = [F.coalesce(F.col(f"{k}_target_mean"), F.col("__g")).alias(f"{k}_target_mean")
            for k in FEED_ENCODING_KEYS]
    out = enc.select("obs_id", "received_at", *cols)
    _start(out.writeStream.format("parquet").option("path", f"{out_dir}/encoded"),
           f"{out_dir}/_checkpoints/encoded")
    return f"{out_dir}/encoded"


def run_feed_target_encode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "feed-encode")
    keys = derive_row_features(labelled_only(load_train(spark, data_dir)))
    path = target_encode_stream(read_feed_stream(spark, feed_source(spark, data_dir)), keys, out)
    return spark.read.parquet(path)


def late_arrival_audit(feed: DataFrame) -> DataFrame:
    """day, bucket, rows, repeat_rows, obs_ids, revised: arrival delay after
    the slot end, bucketed, with repeat deliveries and revised observations."""
    delay = F.col("received_at").cast("double") - (
        strict_slot_start("day", "timestamp") + F.expr("INTERVAL 15 MINUTES")).cast("double")
    bucket = (F.when(~F.coalesce(F.col("timestamp").rlike(STRICT_TIME_PATTERN), F.lit(False)), "unparsed")
              .when(delay <= 15 * 60, "on_time").when(delay <= 2 * 3600, "delayed")
              .when(delay <= 24 * 3600, "late").otherwise("very_late"))
    rows = feed.withColumn("bucket", bucket)
    # An observation is revised when it has more than one distinct demand
    # value (NULL counting as one) anywhere in the feed.
    revised = (feed.groupBy("obs_id")
               .agg((F.count_distinct("demand") + F.max(F.col("demand").isNull().cast("int"))).alias("__v"))
               .filter(F.col("__v") > 1).select("obs_id", F.lit(1).alias("__revised")))
    per_bucket = rows.join(revised, "obs_id", "left")
    dup = (rows.groupBy("day", "bucket", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
           .groupBy("day", "bucket").agg(F.sum(F.col("__n") - 1).alias("repeat_rows")))
    agg = per_bucket.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("obs_id").alias("obs_ids"),
        F.count_distinct(F.when(F.col("__revised") == 1, F.col("obs_id"))).alias("revised"))
    return agg.join(dup, ["day", "bucket"]).select("day", "bucket", "rows",
                                                   F.col("repeat_rows").cast("long"), "obs_ids", "revised")


def run_feed_late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from slotcast.sources.observations import read_feed, table_path
    return late_arrival_audit(read_feed(spark, table_path(data_dir, "demand_feed")))
