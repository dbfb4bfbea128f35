"""Late passages, phrases and the weighted draw, against direct evaluations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from blotter.llm import collocations, passage_trees, resampling

from .corpus import SCHEMA, odd_rows, prose

LAST = 2**63


def _late_words(rows: list[tuple], window: int) -> list[tuple]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first: dict[tuple, int] = {}
    for (doc_id, _), words in zip(rows, split):
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, LAST), LAST if doc_id is None else doc_id)
    want = []
    for (doc_id, _), words in zip(rows, split):
        own = LAST if doc_id is None else doc_id
        starts = [i for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < own]
        gone = {j for i in starts for j in range(i, i + window)}
        want.append((str(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(want)


@pytest.mark.parametrize("tree_words", [400_000, 60])
def test_late_passages_go(spark, tree_words):
    rng = random.Random(12)
    lines = [" ".join(rng.choices("a b cé d e f".split(), k=rng.randint(0, 5))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(40)]
    shared = [" ".join(f"{x}{i}" for i in range(40)) for x in "xy"]
    rows += [(40 + i, f" own{i} {shared[i % 2][i * 3 :]} end{i}\n{prose(rng, words=20)}") for i in range(8)]
    rows += [(60, rows[41][1]), (61, None), (None, rows[45][1]), (None, "q " * 50), (62, "q " * 70), (62, rows[44][1]), (-5, rows[3][1])]
    found = passage_trees.remove_late_passages(spark.createDataFrame(rows, "doc_id long, text string"), 12, 3, tree_words)
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found.collect()) == _late_words(rows, 12)


def test_late_passages_on_odd_rows(spark):
    rows = [r[:2] for r in odd_rows()]
    found = passage_trees.remove_late_passages(spark.createDataFrame(odd_rows(), SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found) == _late_words(rows, 50)


def _phrases(rows: list[tuple], fewest: int, best: int) -> set[tuple]:
    uses, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                uses[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    want = set()
    for lang, f in uses.items():
        ranked = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < fewest:
                continue
            if any(100 * n >= 50 * a and len(p) > len(phrase) and phrase in (p[:2], p[1:]) and n >= fewest for p, n in f.items()):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1):
            want.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return want


@pytest.mark.parametrize("run_bytes", [8_000_000, 300])
def test_phrases(spark, run_bytes):
    rng = random.Random(13)
    rows = [(prose(rng, lang, 80).replace(" the", rng.choice([", The", "\tthe", " the"])), lang) for lang in ("en", "de") * 15]
    rows += [("New York City. " * 9 + "new york\x0bÉtude É", None), (None, "en"), ("", "xx"), ("long " * 3_000, "en"), ("\0 a ?! . b", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for fewest, best in ((3, 2_000), (10, 5)):
        found = collocations.collocations(docs, fewest_uses=fewest, per_language=best, run_bytes=run_bytes).collect()
        assert {tuple(r) for r in found} == _phrases(rows, fewest, best)
        assert len(found) == len({(r.lang, r.rank) for r in found})


def test_phrase_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "", 10**13), ("en", "a", 7 * 10**12 + 1), ("en", "b", 6 * 10**12 + 7), ("en", "a b", 5 * 10**12 + 3)]
    table = spark.createDataFrame(counts, "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args: table)
    [row] = collocations.collocations(table).collect()
    assert row.score == 10**6 * counts[3][2] ** 2 // (counts[1][2] * counts[2][2])


def test_weighted_draw(spark):
    rng = random.Random(14)
    rows = [r[:2] for r in odd_rows()] + [(300 + i, prose(rng, "de", rng.randint(1, 60)) + " A-b3é") for i in range(60)]
    target = [(prose(rng, "en", 60),) for _ in range(5)] + [(None,)]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [crc32(f.encode()) % 10_000 for f in found]

    corpus, aims = [features(t) for _, t in rows], [features(t) for t, in target]
    s, t = (Counter(b for _, found in part for b in found) for part in (corpus, aims))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for (doc_id, _), (n_words, found) in zip(rows, corpus):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((n_words >= 20, -score, LAST if doc_id is None else doc_id, len(found), weight))
    chosen = sorted(w[1:3] for w in want if w[0])
    chosen = chosen[: 25 * len(chosen) // 100]
    docs, aim = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(target, "text string")
    found = resampling.importance_ranks(docs, aim).collect()
    key = lambda r: LAST if r.doc_id is None else r.doc_id
    assert sorted((-r.score, key(r), r.n_features, r.weight) for r in found) == sorted(w[1:] for w in want)
    ranked = sorted((r.rank, -r.score, key(r)) for r in found if r.rank)
    assert ranked == [(i, *c) for i, c in enumerate(chosen, 1)]


def test_empty_tables_give_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert passage_trees.remove_late_passages(docs).count() == 0
    assert collocations.collocations(docs).count() == 0
    assert resampling.importance_ranks(docs, docs).count() == 0
    assert resampling.resampled(docs, docs).columns == docs.columns
