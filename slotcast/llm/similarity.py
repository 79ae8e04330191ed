"""Near duplicates: all links of an exact n-gram Jaccard join, as components.

Multiple-global-order filtering: if two sets are similar enough, their first
tokens (prefixes) share a token under every global order.  All orders here put
tokens that one set alone holds first, so texts of their own have prefixes
without partners.  The first order puts rare tokens before common ones, so a
passage that many texts share makes few candidates; the others go by a hash.
Candidates share a prefix token under the first order and pass the others
before their texts are compared exactly.

Prefixes are found twice: from a share of all tokens for every text, then from
all tokens for those that share a prefix token.  The second pass knows each
token that no possible partner holds, and a text with more of these than a
partner may lack links with nothing.

Links inside one component need not all be made: first each prefix token links
its sets to the one with the fewest tokens of its own; then only sets that share
a token but are still in different components are compared."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.config import new_run_dir
from slotcast.llm.census import SENT, answers, bucket_count, send, with_uid
from slotcast.llm.components import connected_components
from slotcast.llm.textbytes import Rolling, Texts, mix, slices, window_starts

# Share of all tokens, by hash, that is checked for other holders.
CHECKED = 0.35
# The same limit for tokens, which are the upper half of a hash.
CHECKED_TOKEN = int(CHECKED * 2**32)
ORDERS = 3
# Counters for how common tokens are; tokens that share one count as equally common.
COUNTERS = 1 << 16
# Text on either side of the pairs that are compared at once.
PAIR_BYTES = 1 << 20


def shingle_sets(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, side by side, and where
    each text's start.  A text with fewer words has one shingle of all of them."""
    texts = Texts(column, lower=True)
    starts, ends, bounds = texts.words()
    words = Rolling(texts.stretch_hashes(starts, ends))
    at = window_starts(bounds, width)
    doc = np.searchsorted(bounds, at, side="right") - 1
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < width))
    key = np.concatenate((words.hash(at, at + width), words.hash(bounds[short], bounds[short + 1])))
    doc = np.concatenate((doc, short))
    order = np.lexsort((key, doc))
    key, doc = key[order], doc[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))) if len(key) else np.zeros(0, bool)
    return key[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _prefix(n, percent: int):
    """Tokens of a set of n that must hold one of any partner's prefix."""
    return n - -(-n * percent // 100) + 1


def _set_ids(key, bounds) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(key ^ np.uint64(0x5BD1E995)))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _tokens_in(key, bounds, mark) -> np.ndarray:
    """Number of different tokens (upper halves) among the marked hashes of each set."""
    at = np.flatnonzero(mark)
    doc, token = np.searchsorted(bounds, at, side="right") - 1, key[at] >> np.uint64(32)
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (token[1:] != token[:-1]))) if len(at) else np.zeros(0, bool)
    return np.bincount(doc[new], minlength=len(bounds) - 1)


def _checked(key, bounds, percent) -> np.ndarray:
    """Marks the tokens that take part: all below the hash limit, and at least a prefix."""
    place = np.arange(len(key)) - np.repeat(bounds[:-1], np.diff(bounds))
    return (key < np.uint64(int(CHECKED * 2**64))) | (place < np.repeat(_prefix(np.diff(bounds), percent), np.diff(bounds)))


def _sizes(width: int, percent: int):
    def run(batches):
        for table in slices(batches):
            key, bounds = shingle_sets(table.column("text"), width)
            sent = _tokens_in(key, bounds, _checked(key, bounds, percent))
            low = _tokens_in(key, bounds, key < np.uint64(CHECKED_TOKEN << 32))
            ids = _set_ids(key, bounds)
            yield from table.drop_columns(["text"]).append_column("n_shingles", pa.array(np.diff(bounds), pa.int64())).append_column(
                "n_sent", pa.array(sent, pa.int64())).append_column(
                "n_low", pa.array(low, pa.int64())).append_column("set_id", pa.array(ids, pa.int64())).to_batches()
    return run


def _tokens(width: int, percent: int, buckets: int, every: bool = False):
    """Tokens for the census: the checked ones of each set, or `every` one."""
    def run(batches):
        for table in slices(batches):
            key, bounds = shingle_sets(table.column("text"), width)
            ids = _set_ids(key, bounds)
            lone = np.zeros(len(ids), bool)
            lone[np.unique(ids, return_index=True)[1]] = True
            use = np.flatnonzero((every | _checked(key, bounds, percent)) & np.repeat(lone, np.diff(bounds)))
            doc = np.searchsorted(bounds, use, side="right") - 1
            token = (key[use] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield from send(doc, token, key[use], ids, ids, buckets)
    return run


def _rarest(holders: np.ndarray):
    """Adds p0, the `room` tokens of each set whose counters are lowest."""
    def run(batches):
        for batch in batches:
            lists, room = batch.column("tokens"), batch.column("room").to_numpy()
            sizes = np.diff(lists.offsets.to_numpy())
            token, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((mix(token.astype(np.uint64)), holders[token % COUNTERS], row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            offsets = np.concatenate(([0], np.cumsum(np.minimum(sizes, room)))).astype(np.int32)
            first = pa.ListArray.from_arrays(pa.array(offsets), pa.array(token[order[place < room[row]]], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, first], names=[*batch.schema.names, "p0"])
    return run


def _linked(width: int, percent: int):
    def sets_of_rows(column):
        """Tokens of each row, made once for each distinct text."""
        coded = column.combine_chunks().dictionary_encode()
        key, bounds = shingle_sets(coded.dictionary, width)
        text = coded.indices.to_numpy()
        sizes = np.diff(bounds)[text]
        row = np.repeat(np.arange(len(text)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[text][row]
        return key[at] ^ mix(row.astype(np.uint64) + np.uint64(1)), row, sizes

    def run(batches):
        for table in slices(batches, text="text_a", limit=PAIR_BYTES):
            (a, row, size_a), (b, _, size_b) = sets_of_rows(table.column("text_a")), sets_of_rows(table.column("text_b"))
            both = np.bincount(row[np.isin(a, b)], minlength=table.num_rows)
            yield from table.select(["a", "b"]).filter(pa.array(100 * both >= percent * (size_a + size_b - both))).to_batches()
    return run


def first_by_hash(tokens: str, room: str, order: int) -> Column:
    """The first `room` tokens under the global order that hashing with the
    number `order` gives."""
    # `order` is bound here and not as a default of the lambda, where Spark would pass the place in the array.
    hashed = F.transform(tokens, lambda t: F.struct(F.xxhash64(t, F.lit(order)).alias("h"), t.alias("t")))
    return F.transform(F.slice(F.array_sort(hashed), F.lit(1), F.col(room)), lambda x: x["t"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, uid (hash of id and text), n_shingles, component_id (least id
    reachable by links) and first (the row to keep of each component).

    Two texts link if 100 * shared >= percent * united distinct shingles of
    `width` words (A-Z lower-cased).  Texts without words link with nothing.  A
    NULL id counts as the greatest; a row repeated in full is one document."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")

    def written(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = with_uid(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    kind = own.schema["doc_id"].dataType.simpleString()
    sets = written(own.mapInArrow(_sizes(width, percent), f"doc_id {kind}, uid long, n_shingles long, n_sent long, n_low long, set_id long"), "sets")
    one = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("n_sent").alias("n_sent"), F.first("n_low").alias("n_low"),
                                                                F.min("uid").alias("uid"))

    def first_tokens(shared, name):
        """Adds p0: the rarest tokens, `room` of them, of sets that may have partners."""
        held = written(shared.filter("room > 0"), name)
        counts = held.select(F.explode("tokens").alias("token")).groupBy(F.pmod("token", F.lit(COUNTERS)).alias("counter")).count().toPandas()
        holders = np.zeros(COUNTERS, np.int64)
        holders[counts["counter"].to_numpy(int)] = counts["count"]
        return held.mapInArrow(_rarest(holders), "set_id long, n long, n_low long, uid long, room int, lone long, tokens array<int>, p0 array<int>")

    def with_room(found, known):
        """Room in the prefix of each set beside the tokens that it alone holds."""
        lone = known - F.size("tokens")
        prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
        return found.join(one, "set_id").select("set_id", "n", "n_low", "uid", (prefix - lone).cast("int").alias("room"), lone.cast("long").alias("lone"), "tokens")

    def census(texts, every):
        return answers(texts.select("text").mapInArrow(_tokens(width, percent, bucket_count(texts), every), SENT)).select(
            F.col("uid").alias("set_id"), F.concat("first", "later").alias("tokens"))

    some = census(own, False).withColumn("tokens", F.array_distinct("tokens"))
    some = written(first_tokens(with_room(some, F.col("n_sent")), "some-tokens").select("set_id", "uid", F.explode("p0").alias("token")), "some-prefixes")
    met = some.join(some.groupBy("token").count().filter("count > 1"), "token", "left_semi").select("set_id", "uid").distinct()
    texts = written(own.join(met, "uid").select("set_id", "text").dropDuplicates(["set_id"]), "texts")
    ordered = [first_by_hash("tokens", "room", k).alias(f"p{k}") for k in range(1, ORDERS)]
    heads = written(first_tokens(with_room(census(texts, True), F.col("n")), "all-tokens").select(
        "set_id", "n", "n_low", "lone", "p0", F.filter("tokens", lambda t: (t >= 0) & (t < CHECKED_TOKEN)).alias("low"), *ordered), "prefixes")
    places = heads.select("set_id", "n", "lone", F.posexplode("p0").alias("place", "token"))
    rows = written(places.groupBy("set_id", "n", "lone", "token").agg((F.min("place") + F.col("lone")).alias("place")), "tokens")
    # Least number of shared tokens of two linked sets of these sizes.
    least_shared = lambda x, y: F.ceil((x + y) * percent / (100 + percent) - 1e-9)

    def verified(pairs, name):
        """Links among candidate pairs a < b."""
        side = lambda s: heads.select(F.col("set_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "n_low", "low", *[f"p{k}" for k in range(1, ORDERS)])])
        pairs = pairs.join(side("a"), "a").join(side("b"), "b")
        for k in range(1, ORDERS):
            pairs = pairs.filter(F.arrays_overlap(f"p{k}_a", f"p{k}_b"))
        # Linked sets share so much that either lacks few tokens of the other, among the checked ones too.
        least = least_shared(F.col("n_a"), F.col("n_b"))
        pairs = pairs.filter(F.size(F.array_intersect("low_a", "low_b")) >= least + F.greatest(F.col("n_low_a") - F.col("n_a"), F.col("n_low_b") - F.col("n_b")))
        text = lambda s: texts.select(F.col("set_id").alias(s), F.col("text").alias(f"text_{s}"))
        pairs = pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b")
        return written(pairs.mapInArrow(_linked(width, percent), "a long, b long"), name)

    near = lambda x, y: (100 * F.least(x, y) >= percent * F.greatest(x, y))
    order = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    hub = rows.groupBy("token").agg(F.min(F.struct("lone", "set_id", "n")).alias("hub"), F.count("*").alias("held")).filter("held > 1")
    stars = written(rows.join(hub, "token").filter((F.col("set_id") != F.col("hub.set_id")) & near(F.col("n"), F.col("hub.n"))).select(
        *order(F.col("set_id"), F.col("hub.set_id"))).distinct(), "stars")
    links = verified(stars, "star-links")
    # Sets that share a token across components: all but the token's largest component against the rest.
    found = connected_components(links)
    placed = rows.join(found, rows.set_id == found.node, "left").select("token", "set_id", "n", "place", F.coalesce("component", "set_id").alias("part"))
    placed = written(placed, "placed")
    main = placed.groupBy("token", "part").count().groupBy("token").agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    split = placed.join(main.select("token", "main"), "token")
    x, y = split.filter("part <> main").alias("x"), split.alias("y")
    # What stands before the first token that two sets share is missing in the other set.
    early = [F.col(f"{s}.place") <= F.col(f"{s}.n") - least_shared(F.col("x.n"), F.col("y.n")) for s in "xy"]
    across = x.join(y, F.col("x.token") == F.col("y.token")).filter((F.col("x.part") != F.col("y.part")) & early[0] & early[1]).select(
        *order(F.col("x.set_id"), F.col("y.set_id"))).distinct()
    more = verified(written(across.join(stars, ["a", "b"], "left_anti"), "cross-pairs"), "cross-links")
    parts = connected_components(links.unionByName(more))
    sets = sets.join(parts, sets.set_id == parts.node, "left").withColumn(
        "part", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).otherwise(F.col("uid")))
    lead = sets.groupBy("part", F.col("n_shingles").alias("some") > 0).agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "uid")).alias("lead"))
    lead = lead.toDF("part", "some", "component_id", "lead")
    return sets.join(lead, (sets.part == lead.part) & ((F.col("n_shingles") > 0) == F.col("some"))).select(
        "doc_id", "uid", "n_shingles", "component_id", (F.col("uid") == F.col("lead.uid")).alias("first"))
