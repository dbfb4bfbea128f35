"""What the lines of a text look like: shares of symbols, capitals, repeats and the like."""

from __future__ import annotations

import numpy as np

SYMBOLS = "#*$%&|<>"
LINE_FEATURES = [
    "one",
    "symbols",
    "other_marks",
    "capitals",
    "digits",
    "same_as_last_word",
    "word_repeats",
    "word_length",
    "few_words",
    "no_full_stop",
    "repeats_a_line",
]


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``LINE_FEATURES``, each from 0 to 1, and the word count of every line with a word."""
    rows, counts, seen = [], [], set()
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        symbols = sum(map(line.count, SYMBOLS))
        marks = sum(map(line.count, '!?"/\\=_~^+;:'))
        small = line.lower()
        capitals = sum(map(str.isupper, words))
        same = sum(map(str.__eq__, words, words[1:]))
        rows.append(
            (
                1.0,
                min(1.0, 4 * symbols / size),
                min(1.0, 4 * marks / size),
                capitals / n,
                min(1.0, 4 * sum(map(line.count, "0123456789")) / size),
                same / n,
                1 - len(set(small.split())) / n,
                min(1.0, size / n / 20),
                float(n < 4),
                float(line.rstrip()[-1] not in ".!?"),
                float(line in seen),
            )
        )
        counts.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(LINE_FEATURES)), np.array(counts, np.float64)
