"""From raw documents to tokenised training text, in five stages.

Each stage takes what the one before kept; its result is written as Parquet
below the session's shared folder and read again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.llm.benchmarks import find_benchmark_items
from slotcast.llm.jobs import piece_model, table
from slotcast.llm.pieces import encode_pieces
from slotcast.llm.quality import apply_quality_rules
from slotcast.llm.similarity import near_duplicates
from slotcast.llm.substrings import remove_repeated_substrings


def _row_key(docs: DataFrame):
    return F.xxhash64(docs["doc_id"], docs["text"])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    judged = apply_quality_rules(docs.select("doc_id", "text", "lang", "source", _row_key(docs).alias("row_key")))
    rejected = judged.filter(~F.col("kept")).select("row_key").distinct()
    return docs.join(rejected, _row_key(docs) == rejected["row_key"], "left_anti")


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    firsts = near_duplicates(docs).filter("first").select(F.col("uid").alias("row_key")).distinct()
    kept = docs.join(firsts, _row_key(docs) == firsts["row_key"])
    return kept.dropDuplicates(["row_key"]).select(*docs.columns)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that stand elsewhere too: some
    30 words of usual length, so that shared passages of 50 words are found.
    Documents that lose all their words go."""
    rest = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeated_substrings(docs, 200, keep=(*rest, "n_chars"), whole_characters=True)
    text = F.col("kept").cast("string")
    kept = cut.filter((F.col("n_removed") == 0) | (F.trim(text) != ""))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, table(spark, sf_dir, "benchmark")).select(F.col("uid").alias("row_key")).distinct()
    return docs.join(leaks, _row_key(docs) == leaks["row_key"], "left_anti")


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("jaccard_join", jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
