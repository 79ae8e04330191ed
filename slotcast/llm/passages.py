"""Remove word passages that occurred earlier in the corpus.

A window of `size` consecutive words is a repeat if the same word sequence
starts earlier (smaller document id, or earlier in the same document).  Words
covered by a repeated window go.

Difference-cover anchors: with a cover D of the residues modulo a period v,
any two places i and j have a shift d < v for which both i + d and j + d lie at
cover places.  So shorter windows of `size - v + 1` words are hashed at cover
places only, and every repeated long window holds a repeated anchor at the
same offset.  Long windows are then built and compared only around repeated
anchors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.census import SENT, answers, bucket_count, send, with_uid
from slotcast.llm.textbytes import Rolling, Texts, slices, window_starts

# Period and cover; every residue difference occurs between two members.
COVERS = {13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}


def cover_for(size: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of the window."""
    period = max(v for v in COVERS if size - v + 1 >= max(1, size // 3))
    return period, COVERS[period]


def _ordered(table: pa.Table) -> pa.Table:
    return table.sort_by([("rank", "ascending"), ("uid", "ascending")])


def _word_stream(table):
    texts = Texts(table.column("text"))
    starts, ends, bounds = texts.words()
    return texts, starts, ends, bounds, Rolling(texts.stretch_hashes(starts, ends))


def _items(table, bounds, at, key, buckets):
    doc = np.searchsorted(bounds, at, side="right") - 1
    return send(doc, (at - bounds[doc]).astype(np.int32), key, table.column("uid").to_numpy(),
                table.column("rank").to_numpy(), buckets)


def _anchors(size: int, buckets: int):
    period, cover = cover_for(size)
    width = size - period + 1
    at_cover = np.isin(np.arange(period), cover)

    def run(batches):
        for table in map(_ordered, slices(batches)):
            _, _, _, bounds, words = _word_stream(table)
            at = window_starts(bounds, width)
            local = at - np.repeat(bounds[:-1], np.diff(bounds))[at]
            at = at[at_cover[local % period]]
            yield from _items(table, bounds, at, words.hash(at, at + width), buckets)
    return run


def _windows(size: int, buckets: int):
    period, _ = cover_for(size)

    def run(batches):
        for table in map(_ordered, slices(batches)):
            _, _, _, bounds, words = _word_stream(table)
            places = table.column("places").combine_chunks()
            near = np.zeros(bounds[-1] + 1, np.int32)
            anchors = places.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], np.diff(places.offsets.to_numpy()))
            # A window starts up to period - 1 words before its anchor.
            np.add.at(near, np.maximum(anchors - period + 1, 0), 1)
            np.add.at(near, anchors + 1, -1)
            at = window_starts(bounds, size)
            at = at[np.cumsum(near)[at] > 0]
            yield from _items(table, bounds, at, words.hash(at, at + size), buckets)
    return run


def _cut(size: int):
    def run(batches):
        for table in slices(batches):
            texts = Texts(table.column("text"))
            starts, ends, bounds = texts.words()
            places = table.column("places").combine_chunks()
            hits = places.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], np.diff(places.offsets.to_numpy()))
            depth = np.zeros(bounds[-1] + 1, np.int32)
            np.add.at(depth, hits, 1)
            np.add.at(depth, hits + size, -1)
            gone = np.cumsum(depth)[:-1] > 0
            raw, kept = texts.data.tobytes(), []
            for i in range(len(texts)):
                w = np.arange(bounds[i], bounds[i + 1])[~gone[bounds[i]:bounds[i + 1]]]
                kept.append(b" ".join([raw[s:e] for s, e in zip(starts[w].tolist(), ends[w].tolist())]).decode())
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), bounds[:-1]) * (np.diff(bounds) > 0)
            out = table.drop_columns(["text", "places", "uid", "rank"])
            yield from out.append_column("n_words", pa.array(np.diff(bounds), pa.int64())).append_column(
                "n_removed", pa.array(removed, pa.int64())).append_column("kept_text", pa.array(kept, pa.string())).to_batches()
    return run


def remove_repeated_passages(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_removed and kept_text (remaining words, one space apart)
    of each row.

    A NULL or empty text has no words.  A NULL id counts as the last document.
    Rows with the same id are ordered by a hash of their text; a row repeated
    in full is the same document and gets the same result."""
    own = with_uid(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).withColumn(
        "rank", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)))
    buckets = bucket_count(own)
    thin = own.select("uid", "rank", "text")
    anchors = answers(thin.mapInArrow(_anchors(size, buckets), SENT)).select("uid", F.concat("first", "later").alias("places"))
    # Both joins take the same columns, so the texts are shuffled once.
    around = own.join(anchors, "uid").mapInArrow(_windows(size, buckets), SENT)
    repeats = answers(around).filter(F.size("later") > 0).select("uid", F.col("later").alias("places"))
    marked = own.join(repeats, "uid", "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
    kind = own.schema["doc_id"].dataType.simpleString()
    out = marked.select("doc_id", "text", "places", "uid", "rank").mapInArrow(
        _cut(size), f"doc_id {kind}, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("doc_id", id_col)
