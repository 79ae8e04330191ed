"""Toxicity: a support vector machine over a subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share,
each weighted down by the letters skipped inside it, so insults with inserted,
dropped or changed characters stay close to the plain form.  Letters that stand
alone in a row (`i d i o t`) are read as one word.  Landmark words
give the Nystroem features of the kernel.  As the kernel is a sum over
subsequences, the trained machine folds into one weight for each (hashed)
subsequence, and whole corpora are scored by table look-ups.

Words are trained on by how often labelled toxic and clean texts hold them; a
text is scored by its worst words, calibrated to a probability."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.letters import letter_stream
from slotcast.llm.textbytes import slices

DECAY = 0.6
STEPS = ((1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1))
FEATURES = 1 << 14
# Weight of a clean occurrence against a toxic one: most words of a toxic text are harmless.
CLEAN_WEIGHT = 4.0


def _word_stream(column) -> tuple[np.ndarray, np.ndarray]:
    """Letters and spaces of the texts, with letters that stand alone in a row joined to one word."""
    codes, starts = letter_stream(column, drop_marks=True)
    gap = np.concatenate(([True], codes == 32, [True]))
    alone = ~gap[1:-1] & gap[:-2] & gap[2:]
    inner = np.zeros(len(codes), bool)
    inner[1:-1] = (codes[1:-1] == 32) & alone[:-2] & alone[2:]
    inner[starts[1:] - 1] = False  # the space that ends a text
    return codes[~inner], np.concatenate(([0], np.cumsum(~inner)))[starts]


def _subsequences(codes: np.ndarray):
    """For each way to step: feature number, weight, and whether the letters lie in one word."""
    word = np.cumsum(codes == 32)
    c = codes.astype(np.uint32)
    for a, b in STEPS:
        n = len(c) - a - b
        if n <= 0:
            continue
        h = (c[:n] * np.uint32(0x9E3779B1)) ^ (c[a:a + n] * np.uint32(0x85EBCA77)) ^ (c[a + b:] * np.uint32(0xC2B2AE3D))
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        # A leading space marks the start of a word.
        inside = (word[1:n + 1] == word[a + b:]) & (codes[a:a + n] != 32) & (codes[a + b:] != 32)
        yield (h >> np.uint32(18)).astype(np.int64), DECAY ** (a + b - 2), inside


def _vectors(words: list[str]) -> np.ndarray:
    """Kernel feature vector of each word, scaled to about unit length."""
    out = np.zeros((len(words), FEATURES), np.float32)
    codes = np.frombuffer("".join(f" {w}" for w in words).encode("utf-32-le"), np.uint32)
    owner = np.cumsum(codes == 32) - 1
    norm = np.zeros(len(words))
    for h, weight, inside in _subsequences(codes):
        at = np.flatnonzero(inside)
        np.add.at(out, (owner[at], h[at]), weight)
        norm += np.bincount(owner[at], minlength=len(words)) * weight ** 2
    return out / np.sqrt(np.maximum(norm, 1e-9))[:, None]


def _train_svm(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float = 1e-4, block: int = 2000) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps over its support
    vectors.  Each row of x stands for both labels, with a weight for each; sums
    are taken block by block, so that only x itself is held."""
    w = np.zeros(x.shape[1] + 1)
    for step in range(30):
        square, side = ridge * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), block):
            part = np.hstack([x[at:at + block], np.ones((len(x[at:at + block]), 1))])
            value = part @ w
            up, down = toxic[at:at + block] * (value < 1), clean[at:at + block] * (value > -1)
            square += (part * (up + down)[:, None]).T @ part
            side += part.T @ (up - down)
        new = np.linalg.solve(square, side)
        if np.abs(new - w).max() < 1e-6:
            break
        w = 0.5 * (w + new) if step > 10 else new
    return w


class ToxicityModel:
    def __init__(self, weights: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.bias, self.slope, self.shift = weights, bias, slope, shift

    def worst(self, column) -> np.ndarray:
        """Mean decision value of the two worst different places of each text;
        a text without words has that of an empty word."""
        codes, starts = _word_stream(column)
        codes = np.concatenate((np.array([32], np.uint32), codes))  # each word follows a space
        total, norm = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
        for h, weight, inside in _subsequences(codes):
            total[:len(h)] += np.where(inside, self.weights[h] * np.float32(weight), 0)
            norm[:len(h)] += inside * np.float32(weight ** 2)
        heads = np.flatnonzero(codes == 32)
        value = np.add.reduceat(total, heads) / np.sqrt(np.maximum(np.add.reduceat(norm, heads), 1e-9)) + self.bias
        first = np.searchsorted(heads, starts[:-1])
        top = np.maximum.reduceat(value, first)
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(value))))
        hit = np.flatnonzero(value == top[owner])
        value[hit[np.unique(owner[hit], return_index=True)[1]]] = -np.inf
        second = np.maximum(np.maximum.reduceat(value, first), self.bias)
        return 0.7 * top.astype(float) + 0.3 * second

    def score(self, column) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(column) + self.shift, -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic fit of label on decision value (positive slope), slightly ridged."""
    mean, scale = x.mean(), x.std() + 1e-9
    z, w = np.stack([(x - mean) / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2), z.T @ (p - y) + 1e-2 * w * [1, 0])
    slope = max(w[0], 0.0) / scale
    return slope, w[1] - slope * mean


def sample_labels(labels: DataFrame, per_class: int = 4000, label_col: str = "toxic", id_col: str = "doc_id") -> tuple[DataFrame, dict[int, int]]:
    """About `per_class` rows of each label, chosen by a hash of the id, and how
    many rows each label has in all.  Texts need to be read for these rows only."""
    rows = labels.filter(F.col(label_col).isin(0, 1))
    sizes = {int(r[0]): r[1] for r in rows.groupBy(label_col).count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col(label_col) == label, min(1.0, per_class / size)).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000), sizes


def fit_toxicity_model(labelled: DataFrame, per_class: int = 4000, words: int = 16000, landmarks: int = 384,
                       text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                       corpus_sizes: dict[int, int] | None = None) -> ToxicityModel:
    """Fit on at most `per_class` texts of each label (thinned by a hash of the
    id) and the `words` most telling words that at least two of them hold.
    Rows with a NULL text or label are left out; without both labels, every
    score is the share of toxic rows.  If `labelled` is itself a sample,
    `corpus_sizes` has the number of rows of each label in the corpus."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("y"),
                           F.xxhash64(F.col(id_col), F.lit("sample")).alias("draw")).filter("text is not null and y in (0, 1)")
    sizes = {r.y: r["count"] for r in rows.groupBy("y").count().collect()}
    if len(sizes) < 2:
        share = (sizes.get(1, 0) + 0.01) / (sum(sizes.values()) + 1)
        return ToxicityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    part = F.when(F.col("y") == 1, min(1.0, per_class / sizes[1])).otherwise(min(1.0, per_class / sizes[0]))
    sample = rows.filter(F.pmod("draw", F.lit(1_000_000)) < part * 1_000_000)

    def vocabulary(batches):
        for table in slices(batches):
            codes, starts = _word_stream(table.column("text"))
            text, ys, out = codes.tobytes().decode("utf-32-le", "surrogatepass"), table.column("y").to_pylist(), {}
            for i, y in enumerate(ys):
                for w in set(text[starts[i]:starts[i + 1]].split()):
                    out.setdefault(w, [0, 0])[y] += 1
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(out), pa.string()), "clean": pa.array([v[0] for v in out.values()], pa.int64()),
                                              "toxic": pa.array([v[1] for v in out.values()], pa.int64())})

    n1, n0 = min(per_class, sizes[1]), min(per_class, sizes[0])
    seen = sample.select("text", "y").mapInArrow(vocabulary, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("clean + toxic >= 2 and length(word) between 2 and 40")
    telling = F.abs(F.col("toxic") / n1 - F.col("clean") / n0)
    table = seen.orderBy(telling.desc(), F.xxhash64("word"), "word").limit(words).toPandas()
    if table.empty:
        return ToxicityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, float(np.log(sizes[1] / sizes[0])))
    toxic, clean = table["toxic"].to_numpy() / n1, table["clean"].to_numpy() / n0 * CLEAN_WEIGHT
    lead = np.argsort(-(toxic - clean), kind="stable")[:landmarks // 2]
    marks = np.unique(np.concatenate((lead, np.linspace(0, len(table) - 1, landmarks // 2).astype(int))))
    names = table["word"].tolist()
    base = _vectors([names[i] for i in marks])
    values, vectors = np.linalg.eigh(base @ base.T)
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])
    fold = base.T @ root
    z = np.vstack([_vectors(names[i:i + 500]) @ fold for i in range(0, len(names), 500)])
    w = _train_svm(z, toxic, clean)
    model = ToxicityModel((base.T @ (root @ w[:-1])).astype(np.float32), float(w[-1]))

    def measure(batches):
        for t in slices(batches):
            yield pa.RecordBatch.from_pydict({"x": pa.array(model.worst(t.column("text")), pa.float64()), "y": t.column("y").combine_chunks()})

    points = sample.select("text", "y").mapInArrow(measure, "x double, y int").toPandas()
    y = points["y"].to_numpy()
    model.slope, model.shift = _calibrate(points["x"].to_numpy(), y)
    # The sample has more toxic rows than the corpus has.
    corpus = corpus_sizes or sizes
    model.shift += float(np.log(corpus[1] / corpus[0]) - np.log(max(y.sum(), 1) / max((1 - y).sum(), 1)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """docs without its text, plus score (0 to 1) and predicted (score at least
    `threshold`).  A NULL or empty text is scored as one harmless word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != text_col]
    own = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)], F.col(text_col).alias("text"))

    def run(batches):
        for table in slices(batches):
            score = shared.value.score(table.column("text"))
            yield from table.drop_columns(["text"]).append_column("score", pa.array(score, pa.float64())).append_column(
                "predicted", pa.array((score >= threshold).astype(np.int32))).to_batches()

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in own.schema if f.name != "text")
    out = own.mapInArrow(run, kinds + "score double, predicted int")
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(rest)], "score", "predicted")
