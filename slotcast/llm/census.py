"""Which items of a corpus (windows, phrases, shingles) occur more than once.

Each text slice sends the hashes of its items to hash buckets, packed as
arrays; a bucket finds the hashes with several occurrences and answers with
their places, by text.  A slice sends at most two occurrences of a hash: any
further one is certainly a repeat, so it is reported at once through a bucket
chosen by its text.  No bucket thus receives more than two entries of one hash
from a slice, however common the item is."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = ("bucket int, uid array<long>, rank array<long>, count array<int>, "
        "key array<long>, value array<long>, at array<int>")
FOUND = "uid long, first array<int>, later array<int>"

BUCKET_BYTES = 24 << 20
# A text's answers come from up to this many buckets even if the corpus is
# small, so the number of answer rows follows the corpus and not the buckets.
LEAST_BUCKETS = 64


def with_uid(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `uid`, a hash of id and text: rows that repeat both are one document."""
    return docs.withColumn("uid", F.xxhash64(F.col(id_col), F.col(text_col)))


def bucket_count(docs: DataFrame, text_col: str = "text") -> int:
    """Buckets for a census over these texts: one for each 24 MB of text, and
    no fewer than LEAST_BUCKETS or the session's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(LEAST_BUCKETS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _rows(bucket, doc, key, value, at, uids, ranks) -> pa.RecordBatch:
    """One row for each bucket; entries of one text stand together."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, at = bucket[order], doc[order], at[order]
    key, value = (x[order] if len(x) else x for x in (key, value))
    cut = np.flatnonzero(np.concatenate(([True], (np.diff(bucket) != 0) | (np.diff(doc) != 0)))) if len(doc) else np.zeros(0, int)
    head = np.flatnonzero(np.concatenate(([True], np.diff(bucket) != 0))) if len(doc) else np.zeros(0, int)
    entries = np.diff(np.append(head, len(doc)))
    runs = np.diff(np.append(np.searchsorted(cut, head), len(cut)))
    counts = np.diff(np.append(cut, len(doc)))
    none = np.zeros(len(head), int)
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[head], pa.int32()), _lists(uids[doc[cut]], runs, pa.int64()), _lists(ranks[doc[cut]], runs, pa.int64()),
        _lists(counts, runs, pa.int32()), _lists(key.view(np.int64), entries if len(key) else none, pa.int64()),
        _lists(value.view(np.int64), entries if len(value) else none, pa.int64()), _lists(at, entries, pa.int32()),
    ], names=["bucket", "uid", "rank", "count", "key", "value", "at"])


def send(doc, at, key, uids, ranks, buckets: int, value=None):
    """Rows for `answers`.  doc: for each item the number of its text in the
    slice, in order of rank; at: its place there; key: its hash.  With `value`,
    a hash counts as repeated only if it has two different values."""
    heads = np.unique(uids, return_index=True)[1]
    if len(heads) < len(uids):
        own = np.isin(doc, heads)
        doc, at, key, value = doc[own], at[own], key[own], None if value is None else value[own]
    order = np.argsort(key, kind="stable")
    same = np.concatenate(([False], key[order][1:] == key[order][:-1])) if len(key) else np.zeros(0, bool)
    if value is not None:  # one entry for each hash and value
        order = np.lexsort((value, key))
        k, v = key[order], value[order]
        new = np.concatenate(([True], (k[1:] != k[:-1]) | (v[1:] != v[:-1]))) if len(k) else np.zeros(0, bool)
        order = order[new]
        same = np.concatenate(([False], key[order][1:] == key[order][:-1])) if len(order) else np.zeros(0, bool)
    third = same.copy()
    third[1:] &= same[:-1]
    third[:1] = False
    sent, known = np.sort(order[~third]), np.sort(order[third])
    empty = np.zeros(0, np.uint64)
    if len(sent):
        yield _rows(((key[sent] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), doc[sent], key[sent],
                    empty if value is None else value[sent], at[sent], uids, ranks)
    if len(known):
        yield _rows(uids[doc[known]] % buckets, doc[known], key[:0], empty, at[known], uids, ranks)


def _by_text(uid, count, at, mark) -> pa.Array:
    run = np.repeat(np.arange(len(uid)), count)
    return _lists(at[mark], np.bincount(run[mark], minlength=len(uid)), pa.int32())


def _answer(table: pa.Table) -> pa.Table:
    column = lambda t, c: t.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    keyed = np.array([len(x) > 0 for x in table.column("key")])
    out = []
    for part, asked in ((table.filter(pa.array(keyed)), True), (table.filter(pa.array(~keyed)), False)):
        if not part.num_rows:
            continue
        uid, rank, count, at = (column(part, c) for c in ("uid", "rank", "count", "at"))
        first, later = np.zeros(len(at), bool), np.ones(len(at), bool)
        if asked:
            key, value = column(part, "key"), column(part, "value")
            own, ranks = np.repeat(uid, count), np.repeat(rank, count)
            order = np.argsort(key, kind="stable")
            same = key[order][1:] == key[order][:-1]
            busy = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
            busy = busy[np.lexsort((at[busy], own[busy], ranks[busy], key[busy]))]
            k = key[busy]
            head = np.concatenate(([True], k[1:] != k[:-1])) if len(k) else np.zeros(0, bool)
            start = np.flatnonzero(head)
            lead = np.repeat(start, np.diff(np.append(start, len(k))))
            if len(value):
                other = value[busy] != value[busy][lead]
            else:
                other = (own[busy] != own[busy][lead]) | (at[busy] != at[busy][lead])
            several = np.logical_or.reduceat(other, start) if len(start) else other
            later[:] = False
            later[busy] = other | (np.repeat(several, np.diff(np.append(start, len(k)))) & ~head & (len(value) > 0))
            first[busy[start[several]] if len(start) else busy] = True
        rows = pa.table({"uid": pa.array(uid, pa.int64()), "first": _by_text(uid, count, at, first),
                         "later": _by_text(uid, count, at, later)})
        some = np.add.reduceat(np.append((first | later).astype(int), 0), np.cumsum(count) - count) > 0
        out.append(rows.filter(pa.array(some)))
    return pa.concat_tables(out)


def answers(sent: DataFrame) -> DataFrame:
    """One row for each text with repeated items: uid; first: places of items
    that are the first of several; later: places of those that come later."""
    found = sent.groupBy("bucket").applyInArrow(_answer, FOUND)
    return found.groupBy("uid").agg(F.flatten(F.collect_list("first")).alias("first"),
                                    F.flatten(F.collect_list("later")).alias("later"))
