"""Small corpora made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, slot int, component_id string"
WORDS = "alpha beta gamma delta omega kappa sigma theta lambda zeta one two three Four FIVE é ß 漢字".split()


def documents(n: int = 120, seed: int = 7) -> list[tuple]:
    """Rows with copies, near copies, nulls, empty and long texts, and clashing column names."""
    rng, texts = random.Random(seed), []
    for k in range(n):
        kind = k % 12
        if kind == 0 and texts:
            text = rng.choice(texts)
        elif kind == 1 and texts:
            text = (rng.choice(texts) or "x").replace(" ", " \t", 1)
        elif kind == 2:
            text = None
        elif kind == 3:
            text = ["", " ", "\n\n", "\x0b\f"][k % 4]
        elif kind == 4 and texts:
            text = (rng.choice(texts) or "x") + " tail"
        elif kind == 5:
            text = "A Line That Many Documents Share\n" + " ".join(rng.choices(WORDS, k=30)) + "\n  a line that many documents share\t"
        else:
            text = "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 5)))
        texts.append(text)
    texts[7] = " ".join(rng.choices(WORDS, k=20_000))
    rows = [
        (k, t, rng.choice(["en", "de", None]), rng.choice(["web", "web", "web", "Zine", "books", None]), "clash", k, "clash")
        for k, t in enumerate(texts)
    ]
    rng.shuffle(rows)
    return rows
