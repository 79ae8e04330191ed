"""How two tokenizers cut the same texts: which tokens overlap, and where both end.

Every token of a text batch stands in a table by document and start.  An as-of
merge finds for each token start the token of the other side that covers it; both
directions together are all overlaps.  Offsets where tokens of both sides end cut
a text into the smallest groups that spell the same bytes."""

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotcast.config import new_run_dir
from slotcast.llm.textbytes import slices

# How byte-level models cut texts before merging.
BYTE_LEVEL_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken's stack does not hold a much longer stretch of white space, so such texts go to the tokenizers library.
LONG_GAP = re.compile(r"\s{10000}")
ALIGNED = "id {}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:int>>"


class ByteLevelModel:
    """A byte-level BPE model from its JSON file.  Special tokens are plain text."""

    def __init__(self, data: bytes):
        model = json.loads(data)
        cut = model["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or model["normalizer"]:
            raise ValueError("only byte-level models that keep texts as they are are supported")
        vocabulary = model["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        ranks = [vocabulary[a + b] for a, b in merges]
        if ranks != sorted(ranks):
            raise ValueError("only models whose merges stand in order of ids are supported")
        # Bytes without a visible Latin-1 character are written as the characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        special = {t["content"] for t in model["added_tokens"]}
        words = {bytes(byte[c] for c in w): i for w, i in vocabulary.items() if w not in special}
        self.spelled = [b""] * (1 + max(vocabulary.values()))
        for w, i in words.items():
            self.spelled[i] = w
        self.quick = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_CUT, mergeable_ranks=words, special_tokens={})
        self.steady = Tokenizer.from_buffer(data)
        self.steady.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.steady.encode(t, add_special_tokens=False).ids if LONG_GAP.search(t) else self.quick.encode_ordinary(t)
                for t in (" " + t for t in texts)]


class PieceLevelModel:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, data: bytes):
        self.model = SentencePieceProcessor(model_proto=data)
        ids = range(self.model.vocab_size())
        plain = lambda i: b"" if self.model.is_control(i) or self.model.is_unknown(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.spelled = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else plain(i) for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Side:
    """The tokens of one model for the texts of a slice, side by side."""

    def __init__(self, model, texts: list[str]):
        found = model.encode(texts)
        self.sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.fromiter(chain.from_iterable(found), np.int32, self.sizes.sum())
        self.spelled = pa.array(model.spelled, pa.binary())
        self._measure(np.fromiter(map(len, model.spelled), np.int64, len(model.spelled))[self.ids])

    def _measure(self, lengths):
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)))
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.end = np.cumsum(lengths)
        self.start = self.end - lengths

    def spells(self, texts: list[str]) -> np.ndarray:
        """Whether the tokens of each text spell a space and the text."""
        joined = self.spelled.take(pa.array(self.ids)).buffers()[2]
        data = joined.to_pybytes() if joined else b""
        at = np.concatenate(([0], self.end))[self.bounds]
        return np.array([data[lo:hi] == b" " + t.encode() for lo, hi, t in zip(at, at[1:], texts)], bool)

    def keep(self, docs: np.ndarray):
        """Drop the tokens of all other texts."""
        own = docs[self.doc]
        lengths = (self.end - self.start)[own]
        self.ids, self.sizes = self.ids[own], np.where(docs, self.sizes, 0)
        self._measure(lengths)


def _overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens of a and b whose bytes overlap."""
    left, right = (pd.DataFrame({"doc": s.doc, "start": s.start, name: np.arange(len(s.ids))}) for s, name in ((a, "a"), (b, "b")))
    covering_b = pd.merge_asof(left, right, on="start", by="doc")
    covering_a = pd.merge_asof(right, left, on="start", by="doc")
    at_a, at_b = covering_a["a"].to_numpy(np.int64), covering_a["b"].to_numpy(np.int64)
    later = a.start[at_a] < b.start[at_b]  # tokens that start together are found from both sides
    return (np.concatenate((covering_b["a"].to_numpy(np.int64), at_a[later])),
            np.concatenate((covering_b["b"].to_numpy(np.int64), at_b[later])))


@lru_cache(maxsize=2)
def _numbers(size: int) -> pa.Array:
    """Ids in decimal, each followed by nothing, a comma, a bar or a semicolon."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in ("", ",", "|", ";")])


def _groups(a: Side, b: Side) -> tuple[np.ndarray, pa.Array]:
    """Number of groups of each text, and all its groups as `a1,a2|b1;a3|b2`."""
    cuts = np.intersect1d(a.end, b.end, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, a.end), np.searchsorted(cuts, b.end)
    count = np.bincount(a.doc[np.isin(a.end, cuts)], minlength=len(a.sizes))
    ends = lambda s, mark: np.where(np.isin(s.end, cuts), mark, 1)
    mark_a, mark_b = ends(a, 2), ends(b, 3)
    mark_b[b.bounds[1:][b.sizes > 0] - 1] = 0
    code = np.empty(len(a.ids) + len(b.ids), np.int64)
    code[np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)] = 4 * a.ids.astype(np.int64) + mark_a
    code[np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, side="right")] = 4 * b.ids.astype(np.int64) + mark_b
    words = _numbers(max(len(a.spelled), len(b.spelled))).take(pa.array(code))
    return count, pc.binary_join(pa.ListArray.from_arrays(pa.array((a.bounds + b.bounds).astype(np.int32)), words), "")


def _links(a: Side, b: Side) -> tuple[np.ndarray, pa.Array]:
    """Number of links of each text, and its different linked ids with how often they stand."""
    at_a, at_b = _overlaps(a, b)
    # One number for text, a and b; texts of a slice and ids have far fewer than 63 bits.
    of_a, of_b = len(a.spelled), len(b.spelled)
    key, times = np.unique((a.doc[at_a] * of_a + a.ids[at_a]) * of_b + b.ids[at_b], return_counts=True)
    offsets = np.searchsorted(key, np.arange(len(a.sizes) + 1) * of_a * of_b).astype(np.int32)
    columns = [pa.array(c.astype(np.int32)) for c in (key // of_b % of_a, key % of_b, times)]
    return np.bincount(a.doc[at_a], minlength=len(a.sizes)), pa.ListArray.from_arrays(
        pa.array(offsets), pa.StructArray.from_arrays(columns, names=["a", "b", "times"]))


@lru_cache(maxsize=2)
def _models(a: bytes, b: bytes):
    return ByteLevelModel(a), PieceLevelModel(b)


def align_tokens(docs: DataFrame, byte_level: str, piece_level: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_a, n_b, n_groups, n_links, groups and links of each row of docs.

    a is the byte-level model of the JSON file `byte_level`, b the SentencePiece
    model of the file `piece_level`; both read a space and the text.  groups are
    the ids of each group, a's before b's, as `a1,a2|b1;a3|b2`.  links are the
    different pairs of ids that overlap, with the number of places.

    Texts that are NULL or empty, or that one of the models does not spell again
    byte by byte, have no tokens.  Each row is a document of its own."""
    files = []
    for path in (byte_level, piece_level):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches):
        models = _models(*shared.value)
        for table in slices(batches):
            texts = [t or "" for t in table.column("text").to_pylist()]
            a, b = (Side(m, texts) for m in models)
            good = a.spells(texts) & b.spells(texts) & np.fromiter(map(bool, texts), bool, len(texts))
            if not good.all():
                a.keep(good)
                b.keep(good)
            n_groups, groups = _groups(a, b)
            n_links, links = _links(a, b)
            yield from pa.table([table.column("id"), *map(pa.array, (a.sizes, b.sizes, n_groups, n_links)), groups, links],
                                names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]).to_batches()

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return own.mapInArrow(run, ALIGNED.format(own.schema["id"].dataType.simpleString()))


def rate_links(aligned: DataFrame) -> DataFrame:
    """`aligned` without links, plus n_best and count_sum.

    The count of a pair of ids is the number of documents that hold it linked.
    n_best counts the links whose pair has the highest count of all pairs with the
    same a; count_sum adds the counts of all links.  Both are 0 without links."""
    spark, folder = aligned.sparkSession, new_run_dir(aligned.sparkSession, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))
    rated = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.drop("links").join(rated, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a model file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
