"""Street names in the reports' addresses, and which of them look misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.spelling import similar_words
from blotter.sources.tables import load_reports
from blotter.workspace import saved

MOST_EDITS = 2
SHORTEST_WORD = 4


def street_name(location: Column | str) -> Column:
    """An address in upper case with single spaces, without the house number before it."""
    words = F.filter(F.split(F.upper(location), r"(?U)\s+"), lambda word: word != "")
    numbered = F.coalesce(F.get(words, F.lit(0)).rlike("^[0-9]+$"), F.lit(False))
    return F.array_join(F.when(numbered, F.slice(words, 2, F.size(words))).otherwise(words), " ")


def street_name_misspellings(reports: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of streets that differ in the spelling of one word, the rarer ``street`` first.

    The differing words are at most ``most_edits`` edits apart. Short words and those with digits
    are never taken for misspellings, as ``N`` and ``S`` or ``4TH`` and ``5TH`` differ on purpose.
    Streets with equally many reports are put in alphabetical order, the later one first.

    Words are compared once, whatever streets they are in. Streets then meet on a similar word and
    the words around it, which at most one street can have, so no group of streets is paired.
    """
    streets = saved(
        reports.groupBy(street_name("location").alias("street")).agg(F.count(F.lit(1)).alias("reports")).where("street <> ''"), "street-names"
    )
    words = F.split("street", " ")
    placed = streets.select("street", "reports", F.posexplode(words).alias("at", "word"))
    around = F.array_join(F.transform(words, lambda word, i: F.when(i == F.col("at"), "").otherwise(word)), " ")
    spelt = placed.where((F.length("word") >= SHORTEST_WORD) & ~F.col("word").rlike("[0-9]")).withColumn("around", around).drop("at")
    one, two = (F.struct(F.col(f"{side}reports").alias("n"), F.col(f"{side}street").alias("name")) for side in ("", "other_"))
    others = spelt.withColumnsRenamed({"word": "other", "street": "other_street", "reports": "other_reports"})
    pairs = spelt.join(similar_words(spelt, most_edits), "word").join(others, ["other", "around"]).select(one.alias("one"), two.alias("two"), "edits")
    rarer = (F.col("one.n") < F.col("two.n")) | ((F.col("one.n") == F.col("two.n")) & (F.col("one.name") > F.col("two.name")))
    ordered = pairs.select(
        F.when(rarer, F.col("one")).otherwise(F.col("two")).alias("rare"), F.when(rarer, F.col("two")).otherwise(F.col("one")).alias("common"), "edits"
    )
    return ordered.select(
        F.col("rare.name").alias("street"),
        F.col("common.name").alias("likely_street"),
        F.col("rare.n").alias("reports"),
        F.col("common.n").alias("likely_reports"),
        "edits",
    )


def street_name_misspellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets of all reports that may be misspellings of more common ones."""
    return street_name_misspellings(load_reports(spark, tables_dir))


# Reference statement for DuckDB over the raw tables: compares all words that stand between the same words.
STREET_NAME_MISSPELLINGS_DUCKDB = r"""
WITH a AS (SELECT list_filter(string_split_regex(upper(location), '\s+'), lambda w: w <> '') AS words
           FROM (SELECT location FROM incidents_2010s UNION ALL SELECT location FROM incidents_2020s)),
s AS (SELECT CASE WHEN regexp_full_match(words[1], '[0-9]+') THEN words[2:] ELSE words END AS words, count(*) AS n FROM a GROUP BY 1),
p AS (SELECT words, n, unnest(range(1, len(words) + 1)) AS place FROM s WHERE len(words) > 0),
w AS (SELECT array_to_string(words, ' ') AS street, n, place, words[place] AS word, len(words) AS size,
             words[:place - 1] AS before, words[place + 1:] AS after
      FROM p WHERE length(words[place]) >= 4 AND NOT regexp_matches(words[place], '[0-9]'))
SELECT r.street, c.street AS likely_street, r.n AS reports, c.n AS likely_reports, levenshtein(r.word, c.word)::INTEGER AS edits
FROM w r JOIN w c ON r.place = c.place AND r.size = c.size AND r.before = c.before AND r.after = c.after AND r.word <> c.word
WHERE levenshtein(r.word, c.word) <= 2 AND (r.n < c.n OR r.n = c.n AND r.street > c.street)
"""
