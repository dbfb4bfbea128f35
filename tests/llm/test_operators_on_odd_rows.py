"""Every corpus operator on odd rows, on an empty table and next to columns of its own names."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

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

from .corpus import SCHEMA, odd_rows


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


OPERATORS = {
    "bpe": lambda d: bpe.decode_documents(bpe.encode_documents(d)),
    "decontamination": lambda d: decontamination.with_benchmark_matches(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "language": lambda d: language.with_language(d, language.fit(d)),
    "licences": licences.with_licence_spans,
    "line_dedup": line_dedup.drop_repeated_passages,
    "quality_model": lambda d: quality_model.with_quality_score(d, quality_model.fit(d, _labels(d))),
    "quality_rules": lambda d: quality_rules.with_quality_rules(d, quality_rules.fit(d, _labels(d))),
    "shards": lambda d: shards.write_shards(d, tempfile.mkdtemp() + "/shards", 3, bucket_bytes=100_000),
    "simhash": simhash.near_duplicate_components,
    "substring_dedup": substring_dedup.remove_repeats,
}
ADDED = ["token_ids", "benchmark_matches", "lang_pred", "licence_spans", "n_words_removed", "quality_score", "kept", "shard", "fingerprint", "row_hash", "hash"]


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, name):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).withColumns({c: F.lit("own") for c in ADDED})
    found = OPERATORS[name](docs).collect()
    assert len(found) == len(odd_rows())
    assert len({f for f in found[0].asDict()}) == len(found[0])


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_unrelated_documents_with_equal_or_no_ids_stay(spark):
    texts = [" ".join(f"{x}{i}" for i in range(40)) for x in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[3])]
    kept = simhash.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[0]), (0, texts[1]), (5, texts[2]), (5, texts[3])]


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    with_letters = sorted(str(r[:2]) for r in odd_rows() if any(c.isalpha() for c in r[1] or ""))
    for table in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(str((r.doc_id, r.text)) for r in language.keep_identified(table).collect()) == with_letters


def test_filters_keep_the_columns(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(f"shared{i}" for i in range(60)))], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(odd_rows()) - 3
    single = simhash.keep_one_per_component(docs)
    assert single.columns == docs.columns
    ids = [r.doc_id for r in single.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 200 not in ids
    known = language.keep_identified(docs)
    assert known.columns == docs.columns
    assert not {201, 202, 203, 206} & {r.doc_id for r in known.collect()}


@pytest.mark.parametrize(
    "change", [OPERATORS["shards"], simhash.keep_one_per_component, line_dedup.drop_repeated_passages], ids=["shards", "simhash", "line_dedup"]
)
def test_columns_named_like_inner_ones_keep_their_values(spark, change):
    names = ["row", "bucket", "scatter", "rows_before", "rows_total", "equal_rows", "kept_id", "kept_hash", "left", "_left", "ranges", "text_hash"]
    docs = spark.createDataFrame(odd_rows(), SCHEMA).withColumns({n: F.lit(f"own {n}") for n in names})
    kept = change(docs)
    assert kept.columns[: len(docs.columns)] == docs.columns
    assert {tuple(r) for r in kept.select(*names).collect()} == {tuple(f"own {n}" for n in names)}
