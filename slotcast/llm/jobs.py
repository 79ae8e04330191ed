"""The operators applied to the stored tables `documents`, `conversations`,
`benchmark` and `labels` below a data folder; one function for each job."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import alignment, benchmarks, language, licenses, negatives, passages, pieces, quality, shards, similarity, substrings, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id"):
    """True for the quarter of ids that no model is fitted on."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2, F.lit(False))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    out = language.identify_language(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from labels of three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen, sizes = toxicity.sample_labels(labels)
    # A few thousand ids, whatever the size of the corpus; their texts are read once.
    sample = docs.join(F.broadcast(chosen), "doc_id").persist()
    model = toxicity.fit_toxicity_model(sample, corpus_sizes=sizes)
    sample.unpersist()
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because 400 of them stand elsewhere too."""
    out = substrings.remove_repeated_substrings(table(spark, data_dir, "documents"), 400)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256).alias("kept_sha256"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because 20 in a row stood earlier."""
    out = passages.remove_repeated_passages(table(spark, data_dir, "documents"), 20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.apply_quality_rules(docs).drop("lang", "source", "distance")


def run_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents shuffled into 24 shards with row counts at most one apart."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shards.shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    found = benchmarks.find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.drop("uid")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 85% of their 4-word shingles, as components."""
    found = similarity.near_duplicates(table(spark, data_dir, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for each hundredth vector.  Every seventh vector gets the
    next label, so that labels are not only those of the vectors' clusters."""
    rows = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label").cast("long") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece model cut each document: groups that spell
    the same, and how usual the links between overlapping tokens are."""
    aligned = alignment.align_tokens(table(spark, data_dir, "documents"), alignment.tokenizer_file("byte_bpe_50k.json"),
                                     alignment.tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rated = alignment.rate_links(aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "links", digest))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names: the three most usual ones by their
    exact names, others and misspelt ones by the notices known to the scan."""
    base = ("mit license", "apache license", "general public license")
    scanned = licenses.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    return licenses.license_digest(scanned, base).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The model file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return pieces.load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def run_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they spell its text again."""
    model = piece_model()
    coded = pieces.encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    back = pieces.decode_pieces(coded, model)
    return back.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
