"""Repeated bytes and passages, and near duplicates, against brute force."""

import itertools
import random
from collections import Counter

import pytest
from corpus import SCHEMA, WORD, rows

from slotcast.llm.components import connected_components
from slotcast.llm.passages import remove_repeated_passages
from slotcast.llm.similarity import first_by_hash, near_duplicates
from slotcast.llm.substrings import remove_repeated_substrings


@pytest.mark.parametrize("size", [100, 400])
def test_substrings_match_brute_force(spark, size):
    data = {r[0]: (r[1] or "").encode() for r in rows()}
    seen = Counter(b[i:i + size] for b in data.values() for i in range(len(b) - size + 1))
    found = remove_repeated_substrings(spark.createDataFrame(rows(), SCHEMA).repartition(3), size).collect()
    assert len(found) == len(rows())
    for r in found:
        b = data[r.doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        assert (r.n_bytes, r.n_removed) == (len(b), sum(gone))
        assert bytes(r.kept or b"") == bytes(x for x, g in zip(b, gone) if not g)
        assert r.n_spans == len([k for k, _ in itertools.groupby(gone) if k])


def test_short_copies_match_brute_force(spark):
    # Made-up letters; each text but the first holds a stretch of an earlier one.
    rng, size, texts = random.Random(3), 64, []
    some = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    for i in range(6000):
        source = texts[rng.randrange(i)] if i else some(200)
        start = rng.randrange(len(source) - 80)
        texts.append(some(rng.randint(20, 90)) + source[start:start + rng.randint(64, 80)] + some(rng.randint(20, 90)))
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in remove_repeated_substrings(docs, size).collect():
        t = texts[r.doc_id]
        gone = {j for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1 for j in range(i, i + size)}
        assert bytes(r.kept).decode() == "".join(c for j, c in enumerate(t) if j not in gone)


def test_whole_characters_are_removed(spark):
    text = "ä" * 40 + "b" + "é" * 200
    docs = spark.createDataFrame([(1, "x" + text), (2, text + "y")], "doc_id long, text string")
    for r in remove_repeated_substrings(docs, 101, whole_characters=True).collect():
        bytes(r.kept).decode()


@pytest.mark.parametrize("size", [5, 20])
def test_passages_match_brute_force(spark, size):
    data = {r[0]: WORD.findall(r[1] or "") for r in rows()}
    seen, kept = set(), {}
    for i in sorted(data, key=lambda x: (x is None, x)):
        w, gone = data[i], set()
        for j in range(len(w) - size + 1):
            key = tuple(w[j:j + size])
            gone |= set(range(j, j + size)) if key in seen else set()
            seen.add(key)
        kept[i] = " ".join(x for j, x in enumerate(w) if j not in gone)
    found = remove_repeated_passages(spark.createDataFrame(rows(), SCHEMA).repartition(3), size).collect()
    assert len(found) == len(rows())
    assert all(r.kept_text == kept[r.doc_id] and r.n_words == len(data[r.doc_id]) for r in found)


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    sets = {}
    for i, text, *_ in rows():
        w = WORD.findall((text or "").replace("A", "a").replace("D", "d"))
        sets[i] = {tuple(w[j:j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: {i} for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    found = near_duplicates(spark.createDataFrame(rows(), SCHEMA).repartition(3), width, percent).collect()
    assert len(found) == len(rows())
    for r in found:
        own = group[r.doc_id]
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == min((x for x in own if x is not None), default=None)
        assert r.first == (r.doc_id == min(own, key=lambda x: (x is None, x)))


def test_near_copies_with_another_first_word_are_linked(spark):
    # Made-up words; each group is one text whose copies differ in a word near the start.
    rng = random.Random(11)
    some = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    texts, group = [], []
    for g in range(400):
        base = [some() for _ in range(rng.randint(48, 70))]
        for place in (None, 0, 1):
            own = list(base)
            if place is not None:
                own[place] = some()
            group.append(g)
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in near_duplicates(docs, 4, 85).collect():
        assert r.component_id == 3 * group[r.doc_id]


def test_hash_orders_are_global_and_different(spark):
    tokens = spark.createDataFrame([(list(range(0, 60)), 60), (list(range(59, 19, -1)), 60)], "tokens array<int>, room int")
    one, two = (tokens.select(first_by_hash("tokens", "room", k).alias("p")).collect() for k in (1, 2))
    for whole, part in (one, two):
        assert [t for t in whole.p if t >= 20] == part.p
    assert one[0].p != two[0].p


def test_a_row_repeated_often_is_one_document(spark):
    text = max((r[1] for r in rows()[10:25]), key=len)
    docs = spark.createDataFrame([(1, text)] * 5 + [(2, "another text")], "doc_id long, text string").coalesce(1)
    assert len(text.encode()) >= 400 and len(text.split()) >= 20
    for found in (remove_repeated_substrings(docs, 400), remove_repeated_passages(docs, 20)):
        assert [r.n_removed for r in found.collect()] == [0] * 6


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 1: 1, 2: 1, 3: 1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_substrings(none).count() == remove_repeated_passages(none).count() == near_duplicates(none).count() == 0
