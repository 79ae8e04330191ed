"""Language identification: multinomial naive Bayes over hashed character n-grams.

Fitting counts n-grams by language in Spark, over a sample of at most
`per_language` texts of each language.  The table of log probabilities has
`buckets` rows and one column for each language, so its size is fixed; it is
broadcast, and every whole text is scored with it in vectorised batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.letters import letter_stream
from slotcast.llm.textbytes import slices

UNKNOWN = "und"
ORDERS = (2, 3)
BUCKETS = 1 << 15


def _grams(codes: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each place; the last ones wrap into
    the closing space and count as such."""
    h = np.full(len(codes), order * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
    for i in range(order):
        h = (h ^ np.concatenate((codes[i:], np.full(min(i, len(codes)), 32, np.uint32)))) * np.uint32(0x01000193)
        h ^= h >> np.uint32(15)
    return h % np.uint32(buckets)


class LanguageModel:
    def __init__(self, languages: list[str], log_prob: np.ndarray, log_prior: np.ndarray):
        self.languages, self.log_prob, self.log_prior = languages, log_prob, log_prior

    def predict(self, column) -> tuple[list[str], np.ndarray]:
        codes, starts = letter_stream(column)
        n = len(starts) - 1
        letters = np.add.reduceat((codes != 32).astype(np.int64), starts[:-1])
        score = np.tile(self.log_prior, (n, 1))
        for order in ORDERS:
            ids = _grams(codes, order, len(self.log_prob))
            for k in range(len(self.languages)):
                score[:, k] += np.add.reduceat(self.log_prob[:, k][ids], starts[:-1])
        known = (letters > 0) & bool(self.languages)
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        best = score.argmax(axis=1)
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, 1 / odds.sum(axis=1), 0.0))


def fit_language_model(docs: DataFrame, per_language: int = 5000, buckets: int = BUCKETS,
                       lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> LanguageModel:
    """Fit on rows with a language and a text.  A language with more than
    `per_language` such rows is thinned by a hash of the id."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.lit("sample")).alias("draw")).filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0))
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    sample = rows.filter(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        for table in slices(batches):
            for lang in set(table.column("lang").to_pylist()):
                part = table.filter(pa.compute.equal(table.column("lang"), lang))
                codes, _ = letter_stream(part.column("text"))
                n = sum(np.bincount(_grams(codes, o, buckets), minlength=buckets) for o in ORDERS)
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                                  "bucket": pa.array(seen, pa.int32()), "n": pa.array(n[seen], pa.int64())})

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.ones((buckets, len(languages)))  # add-one smoothing
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)), np.log(prior / prior.sum()))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """docs without its text, plus lang_pred and score (posterior probability).

    A text that is NULL or has no letter is `und` with score 0, as is every
    text if the model knows no language; ties go to the first language in
    alphabetical order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != text_col]
    own = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)], F.col(text_col).alias("text"))

    def run(batches):
        for table in slices(batches):
            lang, score = shared.value.predict(table.column("text"))
            yield from table.drop_columns(["text"]).append_column("lang_pred", pa.array(lang, pa.string())).append_column(
                "score", pa.array(score, pa.float64())).to_batches()

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in own.schema if f.name != "text")
    out = own.mapInArrow(run, kinds + "lang_pred string, score double")
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(rest)], "lang_pred", "score")
