"""Aligned tokens against the tokenizer libraries and brute force."""

import os
from collections import Counter

import pytest
from corpus import SCHEMA, rows
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotcast.llm.alignment import align_tokens, rate_links

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Texts made up to be awkward: special tokens as text, marks of the piece model, rare characters, long stretches.
ODD = ["<|endoftext|> and <s></s>", "a▁b", "naïve 😀😀 日本語 ​\u0000 end", "  two  spaces \n\n\t tabs ", "y" * 5000, " " * 12000 + "z",
       "don't we'll I'M 12345 1,234.5 ...", " ", "\r\n", "�   　x"]


def spans(spelled):
    found, at = [], 0
    for s in spelled:
        found.append((at, at + len(s)))
        at += len(s)
    return found, b"".join(spelled)


def brute_force(text, a_model, b_model):
    """Ids, groups and overlaps of one text, all pairs of tokens compared."""
    if not text:
        return "", 0, 0, Counter()
    code = a_model.encode(" " + text, add_special_tokens=False)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(visible)))}
    a, joined_a = spans([bytes(byte[c] for c in t) for t in code.tokens])
    ids = b_model.encode(text)
    b, joined_b = spans([bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in ids])
    if not joined_a == joined_b == (" " + text).encode():
        return "", 0, 0, Counter()
    links = Counter((code.ids[i], ids[j]) for i, (s, e) in enumerate(a) for j, (t, f) in enumerate(b) if s < f and t < e)
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    inside = lambda spans, ids, lo, hi: ",".join(str(i) for (s, e), i in zip(spans, ids) if lo < e <= hi)
    groups = ";".join(f"{inside(a, code.ids, lo, hi)}|{inside(b, ids, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
    return groups, len(a), len(b), links


@pytest.fixture(scope="module")
def aligned(spark):
    texts = [(100 + i, t, None, None, None) for i, t in enumerate(ODD)]
    data = [r for r in rows() if len(r[1] or "") < 2500] + texts
    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    return spark.createDataFrame(data, SCHEMA).repartition(3), data, [brute_force(r[1], a_model, b_model) for r in data]


def test_groups_and_links_match_brute_force(aligned):
    docs, data, expected = aligned
    found = sorted((r.id if r.id is not None else -1, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, sorted(map(tuple, r.links)))
                   for r in align_tokens(docs, *PATHS).collect())
    assert found == sorted((r[0] if r[0] is not None else -1, a, b, groups.count(";") + 1 if a else 0, links.total(), groups,
                            sorted((*k, n) for k, n in links.items())) for r, (groups, a, b, links) in zip(data, expected))
    assert sum(1 for r in data if r[0] == 101) == 1 and next(n for i, n, *_ in found if i == 101) == 0  # a▁b is not spelled again


def test_counts_of_links_match_brute_force(aligned):
    docs, data, expected = aligned
    count = Counter(pair for *_, links in expected for pair in links)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    found = sorted((r.n_links, r.n_best, r.count_sum) for r in rate_links(align_tokens(docs, *PATHS)).collect())
    assert found == sorted((links.total(), sum(n for (a, b), n in links.items() if count[a, b] == most[a]),
                            sum(n * count[pair] for pair, n in links.items())) for *_, links in expected)


def test_no_rows_no_tokens(spark):
    assert rate_links(align_tokens(spark.createDataFrame([], SCHEMA), *PATHS)).count() == 0
