"""A small made-up corpus with copies, near copies, odd rows and an extra column."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, uid string, lang string, source string"


def made_up_texts(seed: int = 1) -> list:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeiklmnorstuäé") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = some(90), some(120)
    texts = [None, "", " \n\t ", "one", "one", "A b c D", "a b c d", "x" * 3000, "ab " * 700, "ab " * 700]
    texts += [some(rng.randint(1, 200)) for _ in range(15)]
    texts += [some(rng.randint(0, 60)) + "\n" + passage + " " + some(rng.randint(0, 60)) for _ in range(6)]
    for _ in range(12):
        own = base.split()
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    return texts


def rows(seed: int = 1) -> list:
    found = [(i, t, "clash", ["en", None][i % 7 == 0], f"s{i % 3}") for i, t in enumerate(made_up_texts(seed))]
    return found + [found[20], (None, "text without an id", None, None, None)]
