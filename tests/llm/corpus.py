"""Small made-up corpora for the tests of corpus preparation."""

from __future__ import annotations

import random

WORDS = {
    "en": "the and with water house green letter under sing morning paper thing walk",
    "de": "der und mit wasser haus grün brief unter singen morgen papier straße gehen",
}


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    """Invented prose: lines of a few random words that end with a full stop."""
    vocabulary = WORDS[lang].split()
    lines = []
    while words > 0:
        n = rng.randint(6, 14)
        lines.append(" ".join(rng.choice(vocabulary) + rng.choice(["", "er", "en", "ing"]) for _ in range(n)) + ".")
        words -= n
    return "\n".join(lines)


def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars) rows with nulls, repeats, empty and very long texts."""
    rng = random.Random(5)
    rows = [(i, prose(rng, ("en", "de")[i % 2], rng.randint(5, 200)), ("en", "de")[i % 2], "a", 10) for i in range(40)]
    passage = " ".join(f"shared{i}" for i in range(60)) + "."
    rows += [(100 + i, prose(rng) + "\n" + passage + "\n" + prose(rng), "en", "a", None) for i in range(3)]
    rows += [rows[0], rows[0], (200, rows[1][1], None, None, None), (None, rows[2][1], "de", None, 3)]
    rows += [(201, None, None, None, None), (202, "", "en", "a", 0), (203, " \n\t \n", "en", "a", 4), (None, None, None, None, None)]
    rows += [(204, "long " * 50_000, "en", "a", 1), (205, "x" * 100_000, "en", "a", 1), (206, "?!\0 12", "en", "a", 1)]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
