"""License notices in documents, misspelt ones included.

A text is read as lower-case words of letters and digits, so line breaks,
comment signs and punctuation inside a notice do not matter.  A notice of which
`edits` characters may differ is split into `edits` + 1 pieces: any such
spelling holds one piece unchanged.  One pass of an automaton finds the pieces
of all notices; around each, bounded-error matching verifies the notice."""

from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.textbytes import slices


class Notice(NamedTuple):
    label: str
    words: str
    fixed: str = ""  # words that tell licenses apart and must stand unchanged


# The names of common licenses and sentences by which they are known.
NOTICES = (
    Notice("mit", "mit license", "mit"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
    Notice("agpl", "affero general public license"),
    Notice("lgpl", "lesser general public license"),
    Notice("bsd", "bsd license", "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "cc by nc nd 4 0"),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa 4 0"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("epl", "eclipse public license"),
    Notice("isc", "isc license", "isc"),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("mpl", "mozilla public license"),
    Notice("unlicense", "free and unencumbered software"),
)

# ASCII characters other than letters and digits part words.
_PARTED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FOUND = "array<struct<label: string, notice: string, edits: int, first_word: long, last_word: long, found: string>>"


def plain_words(text: bytes | None) -> str:
    """The words of a UTF-8 text, with a space before and after each."""
    words = (text or b"").lower().translate(_PARTED).split()
    return f" {b' '.join(words).decode('utf-8', 'replace')} " if words else " "


def allowed_edits(notice: Notice) -> int:
    """One in ten characters, three at most."""
    return min(3, len(notice.words) // 10)


class NoticeSearch:
    def __init__(self, notices):
        self.notices = [Notice(*n) for n in notices]
        self.edits = [allowed_edits(n) for n in self.notices]
        self.patterns = [regex.compile(rf"(?<= )(?:{regex.escape(n.words, literal_spaces=True)}){{e<={k}}}(?= )", regex.BESTMATCH)
                         for n, k in zip(self.notices, self.edits)]
        seeds: dict[str, list] = {}
        for i, (notice, k) in enumerate(zip(self.notices, self.edits)):
            seeds.setdefault(f" {notice.words} ", []).append((i, None))
            cuts = np.linspace(0, len(notice.words), k + 2).astype(int).tolist() if k else []
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.words[start:end], []).append((i, start))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()
        self.verify = lru_cache(maxsize=1 << 14)(self._verify)

    def _verify(self, i: int, window: str):
        match, fixed = self.patterns[i].search(window), self.notices[i].fixed
        if match is None or fixed and f" {fixed} " not in f" {match.group()} ":
            return None
        return match.start(), match.end(), sum(match.fuzzy_counts)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, end, notice number, edits) in order of place.  Unchanged
        notices all count; of changed spellings of one notice that overlap
        each other or an unchanged one, the closest and then the first does."""
        exact, near = set(), set()
        for last, (size, uses) in self.automaton.iter(text):
            at = last + 1 - size
            for i, offset in uses:
                if offset is None:
                    exact.add((at + 1, last, i, 0))
                    continue
                reach = self.edits[i] + 1
                low = max(0, at - offset - reach)
                match = self.verify(i, text[low:at - offset + len(self.notices[i].words) + reach])
                if match and match[2]:
                    near.add((low + match[0], low + match[1], i, match[2]))
        found = list(exact)
        taken = {(i, at) for start, end, i, _ in exact for at in range(start, end)} if near else set()
        for start, end, i, edits in sorted(near, key=lambda m: (m[3], m)):
            own = {(i, at) for at in range(start, end)}
            if taken.isdisjoint(own):
                taken |= own
                found.append((start, end, i, edits))
        return sorted(found)


def _report(search: NoticeSearch, text: str) -> list[dict]:
    found, word, seen = [], 0, 1
    for start, end, i, edits in search.find(text):
        word += text.count(" ", seen, start)
        seen = start
        spelt = text[start:end]
        found.append({"label": search.notices[i].label, "notice": search.notices[i].words, "edits": edits,
                      "first_word": word, "last_word": word + spelt.strip().count(" "), "found": spelt})
    return found


def scan_licenses(docs: DataFrame, notices=NOTICES, text_col: str = "text") -> DataFrame:
    """docs without its text, plus n_words and notices: for each place of a
    notice its label, its usual words, the number of characters that differ,
    its first and last word (counted from 0) and its words as found.

    Every row is judged by itself, repeated ones too.  A text that is NULL,
    empty or without words has none and an empty list.  Columns named n_words
    or notices in docs are replaced."""
    rest = [c for c in docs.columns if c not in (text_col, "n_words", "notices")]
    own = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)], F.col(text_col).cast("binary").alias("text"))
    notices = tuple(notices)
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in own.schema if f.name != "text") + f"n_words long, notices {FOUND}"
    kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()),
                               ("first_word", pa.int64()), ("last_word", pa.int64()), ("found", pa.string())]))

    def run(batches):
        search = NoticeSearch(notices)
        for table in slices(batches):
            texts = [plain_words(t) for t in table.column("text").to_pylist()]
            yield from (table.drop_columns(["text"])
                        .append_column("n_words", pa.array([t.count(" ") - 1 for t in texts], pa.int64()))
                        .append_column("notices", pa.array([_report(search, t) for t in texts], kind)).to_batches())

    out = own.mapInArrow(run, schema)
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(rest)], "n_words", "notices")


def license_digest(scanned: DataFrame, base) -> DataFrame:
    """Adds to the rows of `scan_licenses`: n_base, first_word, last_word and
    base_labels of the unchanged notices whose words are in `base`; labels of
    all notices; score, the share of characters that agree in the closest one."""
    usual = F.filter("notices", lambda n: (n["edits"] == 0) & n["notice"].isin(*base))
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    starts = F.transform(usual, lambda n: n["first_word"])
    agree = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["notice"]))
    return scanned.select("*", F.size(usual).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), names(usual).alias("base_labels"),
                          names(F.col("notices")).alias("labels"), F.coalesce(F.array_max(agree), F.lit(0.0)).alias("score"))
