"""Small tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "su", "ßa", "no") for b in ("n", "ra", "li", "do", "s", "mé", "t")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key bigint, size string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """Plain, copied, nearly copied, overlapping, empty, NULL and repeated rows; two columns with common names."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.choice([3, 8, 30, 90, 200])) for _ in range(40)]
    passage = sentence(rng, 120)
    texts = base + base[:6]
    for text in base[10:30]:
        words = text.split()
        for i in range(0, len(words), rng.choice([23, 60, 150])):
            words[i] = rng.choice(WORDS)
        texts.append(" ".join(words))
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 30)}" for _ in range(5)]
    texts += ["", " \n\t ", None, "ka", "ka " * 400, passage.upper(), "a\x0bb\u00a0c  d\n\nd", sentence(rng, 4000)]
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], None, 7, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, base[0], None, None, None, None, None)]
