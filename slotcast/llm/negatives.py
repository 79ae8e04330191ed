"""Hard negatives for contrastive training: for each anchor and each of its
nearest rows of the same label, the rows of other labels that score almost as well.

Vectors are scaled to integers and packed into tiles.  Every tile of anchors
meets every tile of candidates once for the positives and once for the
negatives; their scores come from Strassen's multiplication, which needs seven
half-size products instead of eight and stays exact on integers.  A task keeps
only the best few of each anchor; such short lists merge into the final ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.config import new_run_dir

# Rows of a tile, and numbers it holds at most (wide vectors make shorter tiles).
ANCHOR_ROWS, CANDIDATE_ROWS, TILE_CELLS = 512, 4096, 1 << 20
# Matrices with a shorter side than this are multiplied directly.
DIRECT = 48
# Entries that a task collects before it merges its short lists.
ENTRIES = 1 << 20
TILE = "ids array<long>, labels array<long>, cells array<long>, wanted array<long>"
ENTRY = ["anchor_id", "positive_score", "other_id", "score"]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b; through doubles where they hold every sum exactly."""
    largest = [max(int(m.max()), -int(m.min())) if m.size else 0 for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for 64-bit integers by Strassen's recursion, odd sides padded with
    zeros.  Exact wherever the result fits into 64 bits."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) < DIRECT:
        return _direct(a, b)
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    r, i, c = (n + 1) // 2, (k + 1) // 2, (m + 1) // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    diagonal = multiply(a11 + a22, b11 + b22)
    lower, upper = multiply(a21 + a22, b11), multiply(a11 + a12, b22)
    right, left = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = diagonal + left - upper + multiply(a12 - a22, b21 + b22)
    out[:r, c:] = right + upper
    out[r:, :c] = lower + left
    out[r:, c:] = diagonal - lower + right + multiply(a21 - a11, b11 + b12)
    return out[:n, :m]


def _matrix(lists, fill: float) -> np.ndarray:
    """The lists as rows of one matrix, shorter ones filled up."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten()
    out = np.full((len(sizes), sizes.max(initial=0)), fill, values.type.to_pandas_dtype())
    out[np.arange(out.shape[1]) < sizes[:, None]] = values.to_numpy(zero_copy_only=False)
    return out


def _pack(scale: int, rows: int):
    """Tiles of rows in order of id.  A row with a component that is not finite,
    or beyond 64 bits once scaled, is left out."""
    def run(batches):
        for batch in batches:
            lists = batch.column("vector").cast(pa.list_(pa.float64()))
            width = max(1, int(np.diff(lists.offsets.to_numpy()).max(initial=1)))
            step = max(1, min(rows, TILE_CELLS // width))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                cells = np.floor(scale * _matrix(part.column("vector").cast(pa.list_(pa.float64())), 0.0))
                use = np.flatnonzero((np.abs(cells) < 2.0**63).all(axis=1))
                ids = part.column("id").to_numpy()
                use = use[np.argsort(ids[use])]
                columns = ids[use], part.column("label").to_numpy()[use], cells[use].astype(np.int64), _matrix(part.column("wanted"), -1)[use]
                if len(use):
                    yield pa.RecordBatch.from_arrays([pa.array([c.ravel()], pa.list_(pa.int64())) for c in columns],
                                                     names=["ids", "labels", "cells", "wanted"])
    return run


def _in_order(scores: np.ndarray, valid: np.ndarray, count: int) -> np.ndarray:
    """Columns of each row, valid ones first, by score from the highest, then by
    place; at least the first `count` stand."""
    bits = scores.shape[1].bit_length()
    if scores.size and max(int(scores.max()), -int(scores.min())) < 1 << (62 - bits):
        keys = np.where(valid, (~scores << bits) | np.arange(scores.shape[1]), np.iinfo(np.int64).max)
        if count < scores.shape[1]:
            keys = np.partition(keys, count - 1, axis=1)[:, :count]
        keys.sort(axis=1)
        return np.minimum(keys & ((1 << bits) - 1), scores.shape[1] - 1)
    return np.lexsort((~scores, ~valid), axis=1)


def _merged(parts: list[np.ndarray], count: int) -> np.ndarray:
    """The best `count` entries of each anchor and positive score."""
    e = np.concatenate(parts, axis=1)
    e = e[:, np.lexsort((e[2], ~e[3], e[1], e[0]))]
    new = np.concatenate(([True], (e[:2, 1:] != e[:2, :-1]).any(axis=0)))[:e.shape[1]]
    start = np.flatnonzero(new)
    return e[:, np.arange(e.shape[1]) - np.repeat(start, np.diff(np.append(start, e.shape[1]))) < count]


def _best_of_tiles(pick, count: int):
    """Short lists from pairs of tiles: `pick` gives the entries of one pair."""
    def run(batches):
        out = lambda e: pa.RecordBatch.from_arrays([pa.array(c) for c in e], names=ENTRY)
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, labels, cells, wanted), other = (
                    [batch.column(f"{side}{c}").slice(row, 1).flatten().to_numpy() for c in ("ids", "labels", "cells", "wanted")]
                    for side in ("anchor_", ""))
                a, b = cells.reshape(len(ids), -1), other[2].reshape(len(other[0]), -1)
                width = max(a.shape[1], b.shape[1])
                a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
                held.append(pick(multiply(a, b.T), ids, labels, wanted.reshape(len(ids), -1), other[0], other[1]))
                size += held[-1].shape[1]
                if size > ENTRIES:
                    held = [_merged(held, count)]
                    size = held[0].shape[1]
                    if size > ENTRIES // 2:
                        yield out(held[0])
                        held, size = [], 0
        if held:
            yield out(_merged(held, count))
    return run


def _positives(count: int):
    def pick(scores, ids, labels, wanted, other, other_labels):
        valid = (labels[:, None] == other_labels) & (ids[:, None] != other)
        order = _in_order(scores, valid, count)[:, :count]
        row, place = np.nonzero(np.arange(order.shape[1]) < valid.sum(axis=1)[:, None])
        col = order[row, place]
        return np.stack((ids[row], np.zeros(len(row), np.int64), other[col], scores[row, col]))
    return pick


def _negatives(count: int, low: int, high: int):
    def pick(scores, ids, labels, wanted, other, other_labels):
        valid = labels[:, None] != other_labels
        order = _in_order(scores, valid, scores.shape[1])
        most = valid.sum(axis=1)
        found = []
        for positive in wanted.T:  # the next positive score of each anchor; -1: no more
            least, greatest = -(-low * positive // 100), high * positive // 100
            above = ((scores > greatest[:, None]) & valid).sum(axis=1)
            place = above[:, None] + np.arange(count)
            row, step = np.nonzero((place < most[:, None]) & (positive >= 0)[:, None])
            col = order[row, place[row, step]]
            fits = scores[row, col] >= least[row]
            row, col = row[fits], col[fits]
            found.append(np.stack((ids[row], positive[row], other[col], scores[row, col])))
        return np.concatenate(found, axis=1)
    return pick


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A score is the inner product of two vectors, each component x scaled to
    floor(scale * x).  An anchor's positives are its `positives` best other rows
    of its label; each gets up to `negatives` rows of other labels that score
    between `low` and `high` percent of it, best first, ties by the smaller id.

    Rows without id, label or vector, or with a NULL or non-finite component,
    take no part.  Of several rows with one id, the one with the greatest label
    and vector counts.  A shorter vector is filled up with zeros.  Scores must
    fit into 64 bits.  Ids and labels are integers; other columns are ignored."""
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "hard-negatives")

    def written(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")).alias("row"),
                      is_anchor.alias("is_anchor"))
    whole = F.col("id").isNotNull() & F.col("row.label").isNotNull() & F.col("row.vector").isNotNull() & ~F.exists("row.vector", lambda x: x.isNull() | F.isnan(x))
    one = lambda df: df.filter(whole).groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")
    anchors = written(one(own.filter("is_anchor")), "anchors")
    tiles = written(one(own).withColumn("wanted", F.array().cast("array<long>")).mapInArrow(_pack(scale, CANDIDATE_ROWS), TILE), "tiles")
    blocks = -(-anchors.count() // ANCHOR_ROWS) or 1

    def best(anchors, name, pick, count):
        """The best rows of each anchor and positive score.  Anchors are a fixed
        set of questions to all rows, so their tiles meet all tiles; Spark
        broadcasts the anchors' tiles only if they are small."""
        asked = written(anchors.repartition(blocks).mapInArrow(_pack(scale, ANCHOR_ROWS), TILE), f"{name}-anchors")
        pairs = tiles.crossJoin(asked.select(*[F.col(c).alias(f"anchor_{c}") for c in asked.columns]))
        found = pairs.mapInArrow(_best_of_tiles(pick, count), ", ".join(f"{c} long" for c in ENTRY))
        place = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "other_id"))
        return written(found.withColumn("rank", place).filter(F.col("rank") <= count), name)

    near = best(anchors.withColumn("wanted", F.array().cast("array<long>")), "positives", _positives(positives), positives)
    near = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = near.filter("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("wanted"))
    far = best(anchors.join(wanted, anchors.id == wanted.anchor_id).drop("anchor_id"), "negatives", _negatives(negatives, low, high), negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
