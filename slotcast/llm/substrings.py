"""Remove byte strings that stand more than once in the corpus.

Prefix-free parsing: a rolling hash of every 8 bytes triggers a phrase
boundary where it is the least within `REACH` bytes on either side, so equal
text is cut alike wherever it stands.  All windows of `size` bytes whose first
visible boundary is the same one form a family.  Families are classed by the
suffix of the text that they span:

* a family whose whole span stands elsewhere is repeated as one;
* a family whose common core stands elsewhere with another span lies at the
  edge of a copied stretch; only its windows are compared one by one.

So inner parts of copies cost one entry for each phrase, not for each byte."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.census import SENT, answers, bucket_count, send, with_uid
from slotcast.llm.textbytes import Rolling, Texts, mix, slices

GRAM = 8


def reach_for(size: int) -> int:
    return max(1, size // 8)


class Families:
    """The window families of each text of a slice, in order of place."""

    def __init__(self, texts: Texts, size: int):
        reach = reach_for(size)
        data, bounds = texts.data, texts.offsets
        grams = np.zeros(len(data), np.uint64)
        padded = np.concatenate((data, np.zeros(GRAM, np.uint8)))
        for i in range(GRAM):
            grams |= padded[i:i + len(data)].astype(np.uint64) << np.uint64(8 * i)
        grams = mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        self.rolling = Rolling(grams)
        # Least trigger hash within reach on both sides.
        low = (grams >> np.uint64(32)).astype(np.uint32)
        span, least, have = 2 * reach + 1, low, 1
        while have < span and len(least) > span - have:
            step = min(have, span - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        cuts = np.flatnonzero(low[reach:reach + len(least)] == least) + reach if have == span else np.zeros(0, int)
        doc = np.searchsorted(bounds, cuts, side="right") - 1
        inside = (cuts - reach >= bounds[doc]) & (cuts + reach + GRAM <= bounds[doc + 1])
        cuts, doc = cuts[inside], doc[inside]
        # Windows after the last boundary of a text form a family of their own.
        end_doc = np.flatnonzero(np.diff(bounds) >= size)
        at = np.concatenate((cuts, bounds[end_doc + 1] + reach))
        doc = np.concatenate((doc, end_doc))
        order = np.argsort(at - reach + doc, kind="stable")
        at, doc = at[order], doc[order]
        before = np.concatenate(([-1], doc[:-1])) == doc
        lo = np.where(before, np.concatenate(([0], at[:-1])) - reach + 1, bounds[doc])
        hi = np.minimum(at - reach, bounds[doc + 1] - size)
        some = hi >= lo
        self.doc, self.lo, self.hi, self.core = doc[some], lo[some], hi[some], (at - reach)[some]
        # Families with a boundary, and those of usual length: all their windows
        # hold the whole text that makes the boundary, so copies have it too.
        self.bounded = self.core + 2 * reach < bounds[self.doc + 1]
        self.usual = self.bounded & (self.core - self.lo <= size - 2 * reach - GRAM)
        self.core_size = 2 * reach
        self.size = size

    def hash(self, start, end):
        return self.rolling.hash(start, end - GRAM + 1)

    def spans(self):
        return self.hash(self.lo, self.hi + self.size)


def _send(table, texts, doc, at, key, buckets, value=None):
    uids = table.column("uid").to_numpy()
    return send(doc, (at - texts.offsets[doc]).astype(np.int32), key, uids, uids, buckets, value)


def _whole(size: int, buckets: int):
    def run(batches):
        for table in slices(batches):
            table = table.sort_by("uid")
            texts = Texts(table.column("text"))
            f = Families(texts, size)
            yield from _send(table, texts, f.doc, f.lo, f.spans(), buckets)
    return run


def _edges(size: int, buckets: int):
    def run(batches):
        for table in slices(batches):
            table = table.sort_by("uid")
            texts = Texts(table.column("text"))
            f = Families(texts, size)
            u = f.bounded  # the other copy of a usual family may be a longer one
            core = f.hash(f.core[u], f.core[u] + f.core_size)
            yield from _send(table, texts, f.doc[u], f.lo[u], core, buckets, f.spans()[u])
    return run


def _places(table, name, texts):
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False) + np.repeat(texts.offsets[:-1], np.diff(column.offsets.to_numpy()))


def _windows(size: int, buckets: int):
    def run(batches):
        for table in slices(batches):
            table = table.sort_by("uid")
            texts = Texts(table.column("text"))
            f = Families(texts, size)
            edge = np.isin(f.lo, _places(table, "edges", texts)) | ~f.usual
            edge &= ~np.isin(f.lo, _places(table, "later", texts))
            counts = (f.hi - f.lo + 1)[edge]
            at = np.repeat(f.lo[edge] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield from _send(table, texts, np.repeat(f.doc[edge], counts), at, f.hash(at, at + size), buckets)
    return run


def _cut(size: int, whole_characters: bool):
    def run(batches):
        for table in slices(batches):
            texts = Texts(table.column("text"))
            f = Families(texts, size)
            depth = np.zeros(len(texts.data) + 1, np.int32)
            whole = np.isin(f.lo, _places(table, "families", texts))
            single = _places(table, "windows", texts)
            np.add.at(depth, np.concatenate((f.lo[whole], single)), 1)
            np.add.at(depth, np.concatenate((f.hi[whole], single)) + size, -1)
            gone = np.cumsum(depth)[:-1] > 0
            if whole_characters and len(gone):
                lead = (texts.data & 0xC0) != 0x80
                gone = np.logical_or.reduceat(gone, np.flatnonzero(lead))[np.cumsum(lead) - 1]
            left = np.concatenate(([0], np.cumsum(~gone)))[texts.offsets]
            kept = texts.data[~gone].tobytes()
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[heads] = gone[heads]
            spans = np.diff(np.concatenate(([0], np.cumsum(opens)))[texts.offsets])
            n, valid = np.diff(texts.offsets), table.column("text").is_valid().to_pylist()
            out = table.drop_columns(["text", "uid", "families", "windows"])
            for name, values, kind in (("n_bytes", n, pa.int64()), ("n_removed", n - np.diff(left), pa.int64()), ("n_spans", spans, pa.int64()),
                                       ("kept", [kept[a:b] if known else None for a, b, known in zip(left[:-1].tolist(), left[1:].tolist(), valid)], pa.binary())):
                out = out.append_column(name, pa.array(values, kind))
            yield from out.to_batches()
    return run


def remove_repeated_substrings(docs: DataFrame, size: int = 400, id_col: str = "doc_id", text_col: str = "text",
                               keep: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """id, the columns of `keep`, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining UTF-8 bytes, joined) of each row.

    Every byte goes that is covered by a string of `size` bytes which also
    starts anywhere else, in the same text or another; with `whole_characters`,
    so does the rest of a character that loses a byte.  A NULL or empty text
    has no bytes; kept is NULL for a NULL text.  A row that repeats id and text in full is the same document:
    it is no second copy, and gets the same result."""
    if size < 64:
        raise ValueError("size must be at least 64 bytes")
    own = with_uid(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                               *[F.col(c).alias(f"keep_{c}") for c in keep]))
    buckets = bucket_count(own)
    thin = own.select("uid", "text")
    whole = answers(thin.mapInArrow(_whole(size, buckets), SENT))
    edges = answers(thin.mapInArrow(_edges(size, buckets), SENT)).select("uid", F.concat("first", "later").alias("edges"))
    no = F.array().cast("array<int>")
    # Both joins take the same columns, so the texts are shuffled once.
    near = own.join(whole.select("uid", "later").join(edges, "uid", "full"), "uid", "left").select(
        *own.columns, F.coalesce("later", no).alias("later"), F.coalesce("edges", no).alias("edges"))
    windows = answers(near.mapInArrow(_windows(size, buckets), SENT)).select("uid", F.concat("first", "later").alias("windows"))
    found = whole.select("uid", F.concat("first", "later").alias("families")).join(windows, "uid", "full")
    marked = own.join(found, "uid", "left").withColumn("families", F.coalesce("families", no)).withColumn("windows", F.coalesce("windows", no))
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in own.schema if f.name not in ("text", "uid"))
    out = marked.select(*[f.name for f in own.schema], "families", "windows").mapInArrow(
        _cut(size, whole_characters), kinds + "n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.col("doc_id").alias(id_col), *[F.col(f"keep_{c}").alias(c) for c in keep],
                      "n_bytes", "n_removed", "n_spans", "kept")
