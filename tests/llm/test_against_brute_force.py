"""Corpus operators against direct evaluations of what they promise, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import (
    bpe,
    decontamination,
    language,
    licences,
    line_dedup,
    quality_model,
    quality_rules,
    shards,
    simhash,
    substring_dedup,
)
from blotter.operators.graph import component_labels

from .corpus import SCHEMA, odd_rows, prose


def test_bpe_equals_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    codec = bpe.PieceCodec(bpe.vocabulary_text())
    rng = random.Random(1)
    alphabets = ["abcth '’sdm12 \n", "ΑΣσς İıÅé각\x85\xa0", "".join(map(chr, range(1, 0x3000)))]
    texts = ["".join(rng.choices(a, k=rng.randint(0, 60))) for a in alphabets for _ in range(400)]
    texts += ["a<|endoftext|>b <|startoftext|>", "a" * 5000, "", *[r[1] or "" for r in odd_rows()[:45]]]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_repeated_byte_strings(spark):
    rng = random.Random(3)
    shared = ["".join(rng.choices("abé", k=rng.randint(20, 90))) for _ in range(5)]
    parts = lambda: rng.choice([rng.choice(shared)[rng.randint(0, 9) :], "q" * rng.randint(0, 60), "".join(rng.choices("xyz", k=20))])
    rows = [(i, "".join(parts() for _ in range(rng.randint(0, 4)))) for i in range(60)] + [(90, None), (91, "w" * 45), (91, "w" * 45)]
    length = 40
    texts = [(t or "").encode() for _, t in rows]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for (doc_id, _), t in zip(rows, texts):
        gone = {j for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1 for j in range(i, i + length)}
        want.append((doc_id, bytes(b for i, b in enumerate(t) if i not in gone)))
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length, 8, 2_000)
    assert sorted((r.doc_id, bytes(r.kept_bytes)) for r in found.collect()) == sorted(want)


def test_later_copies_of_passages_go(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choices("a b c d e f".split(), k=rng.randint(0, 5))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(40)]
    # Passages that start and end inside a line, and copies of whole texts.
    shared = [" ".join(f"{x}{i}" for i in range(30)) for x in "xy"]
    rows += [(40 + i, f" own{i} {shared[i % 2][i * 3 :]} end{i}\n{prose(rng, words=20)}") for i in range(8)]
    rows += [(50, rows[41][1]), (51, rows[3][1]), (None, rows[45][1])]
    for least in (9, 20):
        seen, want = set(), {}
        for doc_id, text in rows:
            words = re.findall(r"\s*\S+\s*", text)
            gone = set()
            for i in range(len(words) - least + 1):
                window = tuple(w.strip() for w in words[i : i + least])
                if window in seen:
                    gone.update(range(i, i + least))
                seen.add(window)
            want[doc_id] = "".join(w for i, w in enumerate(words) if i not in gone) if gone else text, len(gone)
        found = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), least)
        assert {r.doc_id: (r.text, r.n_words_removed) for r in found.collect()} == want


@pytest.mark.parametrize("bucket_limit", [20_000, 8])
def test_no_fingerprint_link_is_lost(spark, bucket_limit):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(8)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(25)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, bucket_limit)
    found = {r.id: r.label for r in component_labels(links).collect()}
    label = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            label[a] = min(label[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    while any(label[label[a]] != label[a] for a in signed):
        label = {a: label[label[a]] for a in signed}
    assert {a: found.get(a, a) for a in signed} == label


def test_covering_masks_avoid_any_three_bits():
    masks = simhash.covering_masks(3)
    rng = random.Random(2)
    for _ in range(5_000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_benchmark_items_are_found_and_clean_texts_are_not():
    rng = random.Random(8)
    items = [(i, prose(rng, words=rng.randint(8, 60))) for i in range(30)]
    index = decontamination.ItemIndex(items, 5, 0.8, decontamination.RADIUS, decontamination.BLOCKS)
    for item_id, text in items:
        around = prose(rng, "de", 80)
        assert [m["item_id"] for m in index.matches(around + " " + text.upper() + " " + around)] == [item_id]
        assert index.matches(around) == []
        words = text.split()
        assert index.matches(" ".join(words[: len(words) // 2])) == []


def test_texts_shorter_than_an_item_and_items_without_id(spark):
    item, other = (" ".join(f"{x}{i}" for i in range(50)) for x in "xy")
    short = item.rsplit(" ", 1)[0]
    rows = [(1, short), (2, " ".join(item.split()[:40])), (3, f"before {other} after"), (4, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (8_000_000, 100):
        benchmark = spark.createDataFrame([(7, item), (None, other), (None, item[::-1])], "item_id long, text string")
        marked = decontamination.with_benchmark_matches(docs, benchmark, item_block_bytes=block_bytes)
        found = {r.doc_id: [(m.item_id, m.similarity, m.n_words) for m in r.benchmark_matches] for r in marked.collect()}
        assert found == {1: [(7, 45 / 46, 49)], 2: [], 3: [(None, 1.0, 50)], 4: []}


def test_word_probability_sums_over_all_segmentations(spark):
    docs = spark.createDataFrame([(i, prose(random.Random(i), lang, 80), lang) for i, lang in enumerate(["en", "de"] * 10)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    pieces = {p: model.probabilities[i] for i, p in enumerate(language.letter_pieces())}

    def total(word: bytes) -> np.ndarray:
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum((sums[s] * pieces[word[s:end]] for s in range(end) if word[s:end] in pieces), np.zeros(2)))
        return np.log(sums[-1])

    longest = max((p for p in pieces if p.isascii()), key=len).decode().strip()
    assert len(longest) > 14
    words = ["water", "straße", "a", longest, "morning" * 14]
    assert np.allclose(model.word_scores(pa.array(words)), [total(f" {w}".encode()) for w in words])
    unseen = [prose(random.Random(1000 + i), lang, 30) for i, lang in enumerate(["en", "de"] * 20)]
    assert language.predict(model, pa.array(unseen))[0] == ["en", "de"] * 20
    assert language.predict(model, pa.array([None, "12 ?"]))[0] == ["und", "und"]


def test_very_long_words_and_many_languages(spark):
    # Made-up languages, each with a word of its own.
    names = [f"l{i:03}" for i in range(201)]
    rows = [(i, f"{chr(97 + i % 26)}{chr(97 + i // 26)}qx " * 20, name) for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert model.languages == names
    assert language.predict(model, pa.array([r[1] for r in rows[:30]]))[0] == names[:30]
    part, whole = model.word_scores(pa.array(["z" * 1_000, "z" * 3_000]))
    assert np.isfinite(whole).all() and np.allclose(whole / part, 3, rtol=0.05)
    counts = model.expected_counts(pa.array(["z" * 500]), np.ones((1, len(names))))
    sizes = np.array([len(p) for p in language.letter_pieces()] + [0])
    assert np.allclose(sizes @ counts, 501)


def test_line_labels_are_the_likeliest_of_all():
    rng = np.random.default_rng(15)
    for _ in range(200):
        field = quality_rules.LineField()
        field.emission, field.transition = rng.normal(size=field.emission.shape), rng.normal(size=(2, 2)) * 2
        lines = rng.normal(size=(rng.integers(1, 8), len(field.emission)))
        scores = lines @ field.emission

        def total(labels):
            return sum(scores[i, x] for i, x in enumerate(labels)) + sum(field.transition[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(field.labels(lines)) == max(product((0, 1), repeat=len(lines)), key=total)


def test_lines_late_in_a_document_are_learnt():
    rng = np.random.default_rng(16)
    columns = len(quality_rules.LINE_FEATURES)
    # Boilerplate, made up for the test, stands after 300 lines that both labels share.
    shared = lambda: np.c_[np.ones(300), np.zeros((300, columns - 1))]
    late = lambda bad: np.c_[np.ones(100), np.full(100, 4.0 * bad), np.zeros((100, columns - 2))]
    sequences = [np.r_[shared(), late(i % 2)] + rng.normal(size=(400, columns)) * 0.01 for i in range(20)]
    field = quality_rules.LineField().fit(sequences, [1 - i % 2 for i in range(20)])
    assert field.labels(late(1)).mean() < 0.1 and field.labels(late(0)).mean() > 0.5


def test_licence_phrases_and_templates():
    automaton = licences.LicenceAutomaton(licences.PHRASES, licences.TEMPLATES)
    rng = random.Random(9)
    vocabulary = " ".join(licences.PHRASES).split() + ["x"]
    for _ in range(300):
        words = " ".join(rng.choices(vocabulary, k=30) + rng.choice([*licences.PHRASES]).split()).encode().split()
        found = sorted((s["first_word"], s["label"]) for s in automaton.spans(words) if s["phrase"])
        phrases = [(p.encode().split(), label) for p, label in licences.PHRASES.items()]
        assert found == sorted((i, label) for p, label in phrases for i in range(len(words)) if words[i : i + len(p)] == p)
    for label, text in licences.TEMPLATES.items():
        spans = automaton.spans(licences.words_of("before " + text.replace("software", "PROGRAM\n") + " after"))
        assert label in {s["label"] for s in spans}
        half = licences.words_of(text)[: len(licences.words_of(text)) // 2]
        assert label not in {s["label"] for s in automaton.spans(half) if not s["phrase"]}


def test_word_counts():
    rng = random.Random(10)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b ", "é\n", " ", "a b\n", "#|", "\x85", "\t"], k=rng.randint(0, 80)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert quality_rules.word_counts(text) == want


def test_quality_on_held_out_documents(spark):
    rng = random.Random(11)

    def text(good: int) -> str:
        # Bad documents, made up for the test, repeat every word or carry symbols after it.
        words = prose(rng, words=60).split(" ")
        return " ".join(words) if good else " ".join(rng.choice([f"{w} {w} {w}", f"{w}$$$"]) for w in words)

    rows = [(i, text(i % 2), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    seen = docs.where("doc_id < 160")
    machine = quality_model.fit(docs.drop("quality"), seen)
    scored = quality_model.with_quality_score(docs.where("doc_id >= 160"), machine).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    field = quality_rules.fit(docs.drop("quality"), seen)
    judged = quality_rules.with_quality_rules(docs.where("doc_id >= 160"), field).collect()
    assert np.mean([(r.content_share >= 0.5) == (r.quality == 1) for r in judged]) > 0.95


def test_pair_sum_of_the_factorisation_machine():
    rng = np.random.default_rng(1)
    machine = quality_model.FactorisationMachine(0.1, rng.normal(size=9), rng.normal(size=(9, 4)))
    at, x = np.array([0, 3, 7, 8]), rng.normal(size=4)
    pairs = sum(machine.vectors[at[i]] @ machine.vectors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert np.isclose(machine.score(at, x), 1 / (1 + np.exp(-(0.1 + machine.weights[at] @ x + pairs))))


def test_shards_are_even_gapless_and_reproducible(spark, tmp_path):
    docs = spark.createDataFrame([r for r in odd_rows() if r[0] is not None], SCHEMA).dropDuplicates(["doc_id"])
    first = shards.write_shards(docs, f"{tmp_path}/a", 5, bucket_bytes=50_000).collect()
    again = shards.write_shards(docs.repartition(3), f"{tmp_path}/b", 5, bucket_bytes=50_000).collect()
    place = lambda rows: {r.doc_id: (r.shard, r.slot) for r in rows}
    assert place(first) == place(again)
    sizes = Counter(r.shard for r in first)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 5
    assert {(r.shard, r.slot) for r in first} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sorted(str(r.text) for r in first) == sorted(str(r.text) for r in docs.collect())


def test_the_written_shards_hold_every_column(spark, tmp_path, monkeypatch):
    spark.createDataFrame(odd_rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(shards, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    assert shards.sharded_documents_job(spark, str(tmp_path)).count() == len(odd_rows())
    written = spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot")
    assert sorted(map(str, written.collect())) == sorted(map(str, spark.createDataFrame(odd_rows(), SCHEMA).collect()))


def test_only_pieces_that_come_again_are_kept():
    codec = bpe.PieceCodec(bpe.vocabulary_text())
    first = codec.encode("lanternfishes drift")
    assert not len(codec)
    assert codec.encode("lanternfishes drift") == first and set(codec) == {"lanternfishes", "drift"}
    assert codec.encode("lanternfishes drift") == first
