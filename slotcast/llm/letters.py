"""Texts of an Arrow slice as one array of lower-case letters and spaces."""

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=1)
def _kinds() -> tuple[np.ndarray, np.ndarray]:
    chars = [chr(i) for i in range(0x110000)]
    return np.array([c.isalpha() for c in chars]), np.array([c.isspace() for c in chars])


def letter_stream(column, drop_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Code points and, for each text, where it starts (closed by the total).

    Every run of other characters counts as one space; with `drop_marks`, only
    white space does, and marks and digits vanish (so `id*iot` stays one word).
    Each text ends with a space.  NULL counts as empty."""
    texts = [(t or "").lower() + " " for t in column.to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    alpha, space = _kinds()
    letter = alpha[codes]
    gap = space[codes] if drop_marks else ~letter
    if drop_marks:
        solid = letter | gap
        ends = np.concatenate(([0], np.cumsum(solid)))[ends]
        codes, letter, gap = codes[solid], letter[solid], gap[solid]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    closing = ends - 1
    keep[closing] = True
    starts = np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], ends))]
    return np.where(letter, codes, np.uint32(32))[keep], starts
