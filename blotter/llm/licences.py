"""Licence notices in documents, found with a suffix automaton of licence texts.

The automaton holds the words of every template. Streaming a document through it gives, at
each word, the longest string of template words that ends there (the matching statistics).
Matches of at least ``LONG_MATCH`` words that follow each other in a document and in one
template are chained; a chain that covers ``COVERAGE`` of the template is a licence span.
Short phrases that name a licence on their own are part of the automaton too and are
reported at every place where their words stand consecutively.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased, so case,
punctuation and line breaks do not matter. Null text counts as empty and has no spans.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import load_table

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of the usual grants and notices.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}

LONG_MATCH = 4
COVERAGE = 0.8
#: Words that may stand between two matches of one span, such as a name put into the notice.
WIDEST_GAP = 8

_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_SPANS = "array<struct<label: string, first_word: bigint, n_words: bigint, coverage: double, phrase: boolean>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return (text or "").encode().lower().translate(_SEPARATORS).split()


class LicenceAutomaton:
    """Generalised suffix automaton of the template words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        texts = [(words_of(t), label, True) for t, label in phrases.items()]
        texts += [(words_of(t), label, False) for label, t in templates.items()]
        self.texts = [t for t in texts if t[0]]
        ends: list[tuple[int, int, int]] = []
        for i, (words, _, _) in enumerate(self.texts):
            state = 0
            for word in words:
                state = self._extend(state, word)
        for i, (words, _, _) in enumerate(self.texts):
            state = 0
            for at, word in enumerate(words):
                state = self.steps[state][word]
                ends.append((state, i, at + 1))
        #: Where the strings of a state end: (text, words up to there).
        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.steps]
        for state, i, at in ends:
            while state > 0:
                self.ends[state].add((i, at))
                state = self.links[state]
        #: Phrases that are a suffix of a state's strings.
        self.named: list[list[int]] = [[] for _ in self.steps]
        whole = {self._state(words): i for i, (words, _, phrase) in enumerate(self.texts) if phrase}
        for state in range(len(self.steps)):
            up = state
            while up > 0:
                if up in whole:
                    self.named[state].append(whole[up])
                up = self.links[up]
        self.known = {w for words, _, _ in self.texts for w in words}
        self.shortest = min([LONG_MATCH, *(len(w) for w, _, phrase in self.texts if phrase)])

    def _state(self, words: list[bytes]) -> int:
        state = 0
        for w in words:
            state = self.steps[state][w]
        return state

    def _new(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.steps.append(steps)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the string of ``state`` plus ``word``, on its own if it was shared."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        own = self._new(self.lengths[state] + 1, self.links[target], dict(self.steps[target]))
        self.links[target] = own
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = own
            state = self.links[state]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._new(self.lengths[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            self.links[new] = self._split(last, word)
        return new

    def spans(self, words: list[bytes]) -> list[dict]:
        """Phrases and covered templates in a document's words."""
        known = np.fromiter(map(self.known.__contains__, words), np.int8, len(words))
        edges = np.flatnonzero(np.diff(np.r_[0, known, 0])).reshape(-1, 2)
        found: list[dict] = []
        chains: dict[int, list[int]] = {}

        def close(i: int) -> None:
            start, end, _, covered = chains.pop(i)
            if covered >= COVERAGE * len(self.texts[i][0]):
                share = covered / len(self.texts[i][0])
                found.append(self._span(i, start, end - start, share))

        # Only runs of template words can hold a match.
        for begin, stop in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            state = length = 0
            for at in range(begin, stop):
                word = words[at]
                while state and word not in self.steps[state]:
                    state = self.links[state]
                    length = self.lengths[state]
                state, length = self.steps[state][word], length + 1
                for i in self.named[state]:
                    n = len(self.texts[i][0])
                    if length >= n:
                        found.append(self._span(i, at + 1 - n, n, 1.0))
                if length < LONG_MATCH or at + 1 < stop and words[at + 1] in self.steps[state]:
                    continue
                for i, end in self.ends[state]:
                    if self.texts[i][2]:
                        continue
                    first = at + 1 - length
                    if i in chains and (first - chains[i][1] > WIDEST_GAP or end <= chains[i][2]):
                        close(i)
                    if i in chains:
                        # What the last match has covered already, in either text, counts once.
                        fresh = min(length, at + 1 - chains[i][1], end - chains[i][2])
                        chains[i] = [chains[i][0], at + 1, end, chains[i][3] + fresh]
                    else:
                        chains[i] = [first, at + 1, end, length]
        for i in list(chains):
            close(i)
        return sorted(found, key=lambda s: (s["first_word"], s["n_words"], s["label"]))

    def _span(self, i: int, first: int, n: int, share: float) -> dict:
        _, label, phrase = self.texts[i]
        return {"label": label, "first_word": first, "n_words": n, "coverage": min(share, 1.0), "phrase": phrase}


@lru_cache(maxsize=4)
def _automaton(phrases: tuple, templates: tuple) -> LicenceAutomaton:
    return LicenceAutomaton(dict(phrases), dict(templates))


def with_licence_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``docs`` with ``licence_spans`` and ``n_words``; columns of those names are replaced."""
    texts_of_licences = tuple(phrases.items()), tuple(templates.items())

    @F.arrow_udf(f"struct<n_words: bigint, spans: {_SPANS}>")
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(*texts_of_licences)
        counts, spans = [], []
        for t in texts:
            words = words_of(t.as_py())
            counts.append(len(words))
            spans.append(automaton.spans(words))
        fields = [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("coverage", pa.float64()), ("phrase", pa.bool_())]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct(fields)))], ["n_words", "spans"])

    return docs.withColumn("licence_spans", scan(F.col("text"))).withColumns(
        {"n_words": F.col("licence_spans.n_words"), "licence_spans": F.col("licence_spans.spans")}
    )


def licence_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    spans = F.col("licence_spans")
    named = F.filter(spans, lambda s: s["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")
    return with_licence_spans(load_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
