"""License notices: exact places against a plain search, misspelt ones by edit distance."""

import random
import re

import pytest

from slotcast.llm import jobs
from slotcast.llm.licenses import NOTICES, NoticeSearch, allowed_edits, license_digest, plain_words, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Made-up texts around real license names.
TEXTS = [None, "", " \n--", "one", "MIT License", "the MIT\n * License; mit-license", "Summit license", "mit licenseé", "mit é license",
         "GNU GENERAL PUBLIC LICENSE general public license", "apache license " * 500, "x " * 30000 + "Apache License", "mit\x00license",
         "under the MIT Licence", "kit license", "Apachee Lisense", "Licensed under CC BY-NC 4.0.", "Licensd under CC BY-SA 4.0"]


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    at = [(i, label) for phrase, label in BASE.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(at)


def test_exact_names_match_a_plain_search(spark, tmp_path):
    texts = TEXTS + [t for t in TEXTS if t][:3]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "MIT license", None)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, notices string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.run_license_scan(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        words, at = places("MIT license" if r.doc_id is None else texts[r.doc_id])
        starts = [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (words, len(at), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 0) == (r.labels == "")


@pytest.mark.parametrize("text,labels", [
    ("under the MIT Licence", ["mit"]), ("kit license", []), ("a Summit license", []), ("Apachee License", ["apache"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]), ("Licensd under CC BY-SA 4.0", ["cc-by-sa"]), ("Licensed under CC BY-XX 4.0", []),
    ("Redistribution and abuse of binary forms", []), ("Redistributions and use in source\n# and binary form, with", ["bsd"]),
])
def test_misspelt_names(text, labels):
    search = NoticeSearch(NOTICES)
    assert [search.notices[i].label for _, _, i, _ in search.find(plain_words(text.encode()))] == labels


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_spelling_within_the_bound_is_found():
    rng = random.Random(4)
    search = NoticeSearch(NOTICES)
    for _ in range(1500):
        i = rng.randrange(len(NOTICES))
        spelt = list(NOTICES[i].words)
        for _ in range(allowed_edits(NOTICES[i])):
            at = rng.randrange(len(spelt))
            spelt[at:at + 1] = rng.choice(([], ["q"], [spelt[at], "z"]))
        spelt = " ".join("".join(spelt).split())
        if NOTICES[i].fixed and f" {NOTICES[i].fixed} " not in f" {spelt} ":
            continue
        found = [m for m in search.find(f" some words {spelt} and more ") if m[2] == i]
        assert len(found) == 1 and found[0][3] <= distance(spelt, NOTICES[i].words), spelt


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_digest(scan_licenses(empty), BASE).count() == 0
