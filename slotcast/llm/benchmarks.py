"""Find benchmark items inside long documents, with DataFrame functions only.

Size-partitioned MinHash containment search: items are partitioned by their
number of word shingles, and each partition keeps as many of an item's least
hash values as its size asks for, so that a text holding at least the wanted
share of an item always holds one of them.  Documents, however long, look up
only their shingles below the largest value kept.  Hits are verified by exact
shingle containment.  An item with fewer words than a shingle is one shingle of
all its words, looked up among the runs of as many words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.config import broadcast_row_limit, new_run_dir
from slotcast.llm.census import with_uid


def _words(text: Column) -> Column:
    """Words in lower case without surrounding marks; one empty word if there are none."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(text: Column, width: int) -> Column:
    """Hashes of all runs of `width` words.  Shorter or NULL texts have none."""
    # The words are bound to a lambda variable, so they are split once for each text.
    runs = F.transform(F.array(_words(text)), lambda words: F.when(
        F.size(words) >= width, F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width)))))
    return F.coalesce(runs[0], F.array().cast("array<long>"))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= broadcast_row_limit(df.sparkSession) else df


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8,
                         id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and item with at least `containment` of the
    item's distinct shingles in the document: doc_id, uid (hash of id and
    text), item_id, n_shingles, n_shared, containment.

    An item with under `width` words is in each text that holds them in a row;
    one without words matches nothing.  Of items that share an id, each text is searched.  A repeated document row
    gives its pairs once."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "benchmark")
    words = _words(F.col(text_col))
    item = F.when(F.size(words) < width, F.array(F.xxhash64(words))).otherwise(F.array_sort(F.array_distinct(shingles(F.col(text_col), width))))
    held = items.filter(words[0] != "").select(F.col(item_col).alias("item_id"), item.alias("item"), F.least(F.size(words), F.lit(width)).alias("run")).distinct().withColumn("n", F.size("item")).withColumn("item_key", F.xxhash64("item_id", "item"))
    # Sizes from one power of two to the next form a partition; its largest size sets how many values it keeps.
    held = held.withColumn("largest", F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("int"))
    keep = F.floor((1 - containment) * F.col("largest") + 1e-9).cast("int") + 1
    held.withColumn("least", F.slice("item", F.lit(1), keep)).write.parquet(folder)
    held = spark.read.parquet(folder)
    sketch = held.select(F.explode("least").alias("hash"), "item_key", "run")
    kept = sketch.groupBy("run").agg(F.count("*").alias("size"), F.max("hash").alias("top")).collect()
    size, tops = sum(r["size"] for r in kept), {r["run"]: r["top"] for r in kept} or {width: -2**63}
    sketch = sketch.drop("run")
    own = with_uid(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    least = lambda run: F.filter(shingles(F.col("text"), run), lambda h: h <= F.lit(tops[run]))
    low = F.concat(*[least(run) for run in tops])
    hits = own.select("uid", F.explode(low).alias("hash")).join(_small(sketch, size), "hash").select("uid", "item_key").distinct()
    found = own.join(hits.groupBy("uid").agg(F.collect_list("item_key").alias("item_keys")), "uid").select(
        "doc_id", "uid", F.array_distinct(F.concat(*[shingles(F.col("text"), run) for run in tops])).alias("held"), "item_keys")
    pairs = found.select("doc_id", "uid", "held", F.explode("item_keys").alias("item_key")).join(
        _small(held.select("item_key", "item_id", "item", "n"), held.count()), "item_key")
    shared = pairs.select("doc_id", "uid", "item_id", F.col("n").alias("n_shingles"), F.size(F.array_intersect("item", "held")).alias("n_shared"))
    return shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).filter(
        F.col("containment") >= containment).dropDuplicates(["uid", "item_id", "n_shingles", "n_shared"])
