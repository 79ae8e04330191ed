"""Quality rules: plain text statistics, then robust multivariate outliers.

Each text gets a vector of transformed statistics.  For each language and
source, the minimum-covariance-determinant estimate (centre and covariance of
the most concentrated 75% of rows) is found by repeated concentration steps,
each a grouped aggregate over all rows.  A text whose Mahalanobis distance from
its group's centre is too large is rejected.  A group's estimate is blended with
that of its language, and this with that of the whole corpus; the weight of the
narrower one grows smoothly with its rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.llm.textbytes import Rolling, Texts, mix, slices, window_starts

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VECTOR = ("v_length", "v_symbols", "v_capitals", "v_marks", "v_repeats", "v_echoes")
# Least standard deviation of each component: keeps shares that are nearly constant from rejecting on traces.
FLOOR = (0.06, 0.05, 0.06, 0.05, 0.12, 0.06)
SYMBOLS = b"#*$%&|<>"
STEPS = 4
CORE_SHARE = 0.75


def text_statistics(column, window: int = 8) -> dict[str, np.ndarray]:
    texts = Texts(column)
    data, bounds = texts.data, texts.offsets
    starts, ends, words = texts.words()
    per_text = lambda mark: np.diff(np.concatenate(([0], np.cumsum(mark)))[bounds])
    table = lambda chars: np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
    ink = np.zeros(len(data) + 1, np.int32)
    ink[starts] = 1
    ink[ends] -= 1
    inside = np.cumsum(ink)[:-1] > 0
    # Lines: cut at each newline and at each text.
    cuts = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, bounds[:-1])))
    cuts = cuts[cuts < len(data)]
    stops = np.append(cuts[1:], len(data))
    stops = stops - ((stops > cuts) & (data[stops - 1] == 10)) if len(cuts) else stops
    held = np.searchsorted(starts, stops) > np.searchsorted(starts, cuts)
    cuts, stops = cuts[held], stops[held]
    line_doc = np.searchsorted(bounds, cuts, side="right") - 1
    line = texts.stretch_hashes(cuts, stops) + mix(line_doc.astype(np.uint64))
    _, first = np.unique(line, return_index=True)
    again = np.ones(len(line), bool)
    again[first] = False
    # Windows that a text holds at least twice.
    word = texts.stretch_hashes(starts, ends)
    stream = Rolling(word)
    at = window_starts(words, window)
    owner = np.repeat(np.arange(len(texts)), np.diff(words))
    # Words equal to the word before.
    echo = np.zeros(len(word), bool)
    echo[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    key = stream.hash(at, at + window) + mix(owner[at].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    depth = np.zeros(words[-1] + 1, np.int32)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + window, -1)
    covered = np.cumsum(depth)[:-1] > 0
    count = lambda chars: per_text(table(chars)[data])
    return {
        "n_words": np.diff(words), "word_chars": per_text(inside & ((data & 0xC0) != 0x80)), "n_symbols": count(SYMBOLS),
        "n_dup_lines": np.bincount(line_doc[again], minlength=len(texts)),
        "n_repeat_words": np.diff(np.concatenate(([0], np.cumsum(covered)))[words]),
        "n_capitals": count(bytes(range(65, 91))), "n_marks": count(b"!\"'()+,-./:;=?@[\\]^_`{}~"),
        "n_echoes": np.diff(np.concatenate(([0], np.cumsum(echo)))[words]),
    }


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs without its text, plus the statistics of each text (zeros for NULL)."""
    rest = [c for c in docs.columns if c != text_col]
    own = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)], F.col(text_col).alias("text"))
    names = (*BASE, "n_capitals", "n_marks", "n_echoes")

    def run(batches):
        for table in slices(batches):
            found = text_statistics(table.column("text"))
            out = table.drop_columns(["text"])
            for name in names:
                out = out.append_column(name, pa.array(found[name], pa.int64()))
            yield from out.to_batches()

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in own.schema if f.name != "text")
    out = own.mapInArrow(run, kinds + ", ".join(f"{n} long" for n in names))
    return out.select(*[F.col(f"c{i}").alias(f"keep_{c}") for i, c in enumerate(rest)], *names)


def _vector() -> list:
    chars = F.col("word_chars") + 40.0  # short texts lean towards the middle
    share = lambda name: F.sqrt(F.col(name) / chars)
    return [F.log((F.col("word_chars") + 40.0) / (F.col("n_words") + 8.0)), share("n_symbols"), share("n_capitals"), share("n_marks"),
            F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / (F.col("n_words") + 20.0)),
            F.sqrt(F.col("n_echoes") / (F.col("n_words") + 20.0))]


def _inverse(frames):
    size = len(VECTOR)
    for f in frames:
        inverse = []
        for row in f["spread"]:
            cov = np.zeros((size, size))
            cov[np.triu_indices(size)] = np.nan_to_num(np.array(row, float))
            cov = cov + np.triu(cov, 1).T + np.diag(np.square(FLOOR))
            inverse.append(np.linalg.inv(cov).ravel().tolist())
        yield pd.DataFrame({"pool": f["pool"], "n": f["n"], "centre": f["centre"], "inverse": inverse})


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each pool."""
    pairs = [F.covar_pop(a, b) for i, a in enumerate(VECTOR) for b in VECTOR[i:]]
    fitted = rows.groupBy("pool").agg(F.count("*").alias("n"), F.array(*[F.avg(v) for v in VECTOR]).alias("centre"), F.array(*pairs).alias("spread"))
    return fitted.mapInPandas(_inverse, "pool string, n long, centre array<double>, inverse array<double>")


def _distance():
    size = len(VECTOR)
    off = [F.col(v) - F.col("centre")[i] for i, v in enumerate(VECTOR)]
    return sum(off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))


def covariance_estimates(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """pool, n, centre, inverse and scale (median distance) of each pool."""
    middle = rows.groupBy("pool").agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(v) for v in VECTOR])
    inside = sum(((F.col(f"r.{v}") - F.col(f"m.{v}")[1]) / (F.col(f"m.{v}")[2] - F.col(f"m.{v}")[0] + FLOOR[i])) ** 2
                 for i, v in enumerate(VECTOR))
    near = rows.alias("r").join(middle.alias("m"), "pool").select("pool", *[F.col(f"r.{v}") for v in VECTOR], inside.alias("d"))
    for _ in range(steps):
        edge = near.groupBy("pool").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("edge"))
        found = _estimate(near.join(edge, "pool").filter("d <= edge"))
        folder = new_run_dir(rows.sparkSession, "covariance")
        found.write.parquet(folder)
        found = rows.sparkSession.read.parquet(folder)
        near = rows.join(found, "pool").select("pool", *VECTOR, _distance().alias("d"))
    scale = near.groupBy("pool").agg(F.percentile_approx("d", 0.5, 1000).alias("scale"))
    return found.join(scale, "pool")


def _blend(half_rows: int):
    """Centre and inverse covariance for each list of pools, from the widest to the narrowest."""
    size = len(VECTOR)

    def run(frames):
        for f in frames:
            centres, inverses = [], []
            for row in f.to_dict("records"):
                centre = spread = None
                for level in range(3):
                    if row[f"centre{level}"] is None:
                        continue
                    own = np.array(row[f"centre{level}"], float)
                    # In units of the median distance, estimates of any number of rows compare.
                    wide = np.linalg.inv(np.array(row[f"inverse{level}"], float).reshape(size, size)) * max(row[f"scale{level}"], 0.5)
                    weight = 1.0 if centre is None else row[f"n{level}"] / (row[f"n{level}"] + half_rows)
                    centre = own if centre is None else weight * own + (1 - weight) * centre
                    spread = wide if spread is None else weight * wide + (1 - weight) * spread
                centres.append(None if centre is None else centre.tolist())
                inverses.append(None if centre is None else np.linalg.inv(spread).ravel().tolist())
            yield pd.DataFrame({"pools": f["pools"], "centre": centres, "inverse": inverses})
    return run


def apply_quality_rules(docs: DataFrame, cutoff: float = 36.0, half_rows: int = 100, text_col: str = "text",
                        lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """docs without its text, plus the statistics, base_failed, distance and kept.

    base_failed: under 20 words, or over 30% of the words in repeated windows.
    distance: squared distance from the centre of the row's group, as a
    multiple of the group's median; a text is kept up to `cutoff`.  An estimate
    from `half_rows` rows weighs as much as the wider one it is blended with.  A NULL
    language or source is a group like any other.  Without rows that pass the
    base rules nothing is estimated, and nothing is kept."""
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c != text_col]
    folder = new_run_dir(spark, "text-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = with_statistics(docs, text_col).withColumn("base_failed", failed)
    lang, source = (F.coalesce(F.col(f"keep_{c}").cast("string"), F.lit("")) for c in (lang_col, source_col))
    stats = stats.select("*", *[v.alias(n) for n, v in zip(VECTOR, _vector())],
                         F.array(F.lit("all"), F.concat_ws("\t", F.lit("lang"), lang), F.concat_ws("\t", F.lit("source"), lang, source)).alias("pools"))
    stats.write.parquet(folder)
    stats = spark.read.parquet(folder)
    rows = stats.filter("not base_failed").select(F.explode("pools").alias("pool"), *VECTOR)
    found = covariance_estimates(rows)
    groups = stats.select("pools").distinct()
    for level in (0, 1, 2):
        own = found.select(F.col("pool").alias(f"pool{level}"), *[F.col(c).alias(f"{c}{level}") for c in ("n", "centre", "inverse", "scale")])
        groups = groups.join(own, F.col("pools")[level] == F.col(f"pool{level}"), "left")
    fits = groups.mapInPandas(_blend(half_rows), "pools array<string>, centre array<double>, inverse array<double>")
    stats = stats.join(fits, "pools", "left").withColumn("distance", _distance())
    return stats.select(*[F.col(f"keep_{c}").alias(c) for c in rest], *BASE, "base_failed", "distance",
                        F.coalesce(~F.col("base_failed") & (F.col("distance") <= cutoff), F.lit(False)).alias("kept"))
