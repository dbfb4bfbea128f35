"""Method codes (``mocodes``): how often codes occur, which occur together, code families.

A report's ``mocodes`` is a list of 4-digit codes separated by white space. Codes are
exploded per report and counted with partial aggregation, so the state kept per task
grows with the code vocabulary, not with the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.sources.tables import load_reports


def code_tokens(mocodes: Column | str) -> Column:
    """The white-space-separated tokens of a ``mocodes`` text; empty array for NULL."""
    c = F.col(mocodes) if isinstance(mocodes, str) else mocodes
    tokens = F.split(F.trim(c), r"\s+")
    return F.coalesce(F.filter(tokens, lambda t: t != ""), F.array().cast("array<string>"))


def code_sets(reports: DataFrame) -> DataFrame:
    """One row per report: ``codes``, its distinct codes in ascending order."""
    return reports.select(F.array_sort(F.array_distinct(code_tokens("mocodes"))).alias("codes"))


def mocode_frequency(reports: DataFrame) -> DataFrame:
    """Per code: every use (``uses``) and reports holding it at least once (``reports``).

    With a report's codes in order, a code that differs from the one before it is its first
    use there, so one pass counts both.
    """
    ordered = reports.select(F.array_sort(code_tokens("mocodes")).alias("codes"))
    uses = ordered.select("codes", F.posexplode("codes").alias("i", "mocode"))
    first = (F.col("i") == 0) | (F.col("mocode") != F.get("codes", F.col("i") - 1))
    return uses.groupBy("mocode").agg(F.count(F.lit(1)).alias("uses"), F.count_if(first).alias("reports"))


def code_pairs(reports: DataFrame) -> DataFrame:
    """Every unordered pair of different codes of each report, as ``code_a < code_b``.

    Pairs are generated inside each row from its sorted code set: a report with k codes
    yields k(k-1)/2 rows, bounded by the length of its own code list.
    """
    sets = code_sets(reports).where(F.size("codes") >= 2)
    indexed = sets.select("codes", F.posexplode("codes").alias("i", "code_a"))
    return indexed.select(
        "code_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("code_b")
    )


def mocode_pairs(reports: DataFrame) -> DataFrame:
    """Per pair of different codes, the number of reports whose code set holds both."""
    return code_pairs(reports).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("reports"))


def approx_heavy_mocodes(reports: DataFrame, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Codes used by at least ``share`` of all reports, with about how many reports use each.

    A frequent-items sketch follows at most ``tracked`` codes per task and merges across
    tasks, so memory stays fixed however many different codes occur. Its counts are exact
    while no more codes than that occur; beyond it they are at most a few uses per
    ``tracked`` too high, never too low, so no frequent code is missed.
    """
    total = reports.select(F.count(F.lit(1))).scalar()
    uses = code_sets(reports).select(F.explode("codes").alias("mocode"))
    top = uses.agg(F.expr(f"approx_top_k(mocode, {tracked // 10}, {tracked})").alias("top"))
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("mocode"), F.col("t.count").alias("reports"))
        .where(F.col("reports") >= F.lit(share) * total)
    )


def mocode_components(reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Code families: connected components of codes linked by at least ``min_reports`` reports.

    Every code that occurs is a vertex; a code with no link is a family of its own.
    ``component`` is the smallest code of the family and ``size`` its number of codes.
    """
    vertices = code_sets(reports).select(F.explode("codes").alias("id")).distinct()
    links = mocode_pairs(reports).where(F.col("reports") >= min_reports).select(
        F.col("code_a").alias("src"), F.col("code_b").alias("dst")
    )
    labels = connected_components(links, vertices)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id").alias("mocode"), F.col("label").alias("component"), "size")


def mocode_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and reports per method code."""
    return mocode_frequency(load_reports(spark, tables_dir))


def mocode_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per pair of method codes."""
    return mocode_pairs(load_reports(spark, tables_dir))


def approx_heavy_mocodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method codes used in at least 1% of reports."""
    return approx_heavy_mocodes(load_reports(spark, tables_dir))


def mocode_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of method codes used together."""
    return mocode_components(load_reports(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
_DUCK_TOKENS = "list_filter(regexp_split_to_array(trim(mocodes), '\\s+'), lambda t: t <> '')"
_DUCK_SETS = f"(SELECT row_number() OVER () AS rid, list_distinct({_DUCK_TOKENS}) AS codes FROM {_DUCK_REPORTS} WHERE mocodes IS NOT NULL)"

MOCODE_FREQUENCY_DUCKDB = f"""
WITH uses AS (SELECT t AS mocode, count(*) AS uses FROM (SELECT unnest({_DUCK_TOKENS}) AS t FROM {_DUCK_REPORTS} WHERE mocodes IS NOT NULL) GROUP BY 1),
holders AS (SELECT c AS mocode, count(*) AS reports FROM (SELECT unnest(codes) AS c FROM {_DUCK_SETS}) GROUP BY 1)
SELECT uses.mocode, uses, reports FROM uses JOIN holders USING (mocode)
"""

MOCODE_PAIRS_DUCKDB = f"""
WITH c AS (SELECT rid, unnest(codes) AS code FROM {_DUCK_SETS})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS reports
FROM c a JOIN c b ON a.rid = b.rid AND a.code < b.code GROUP BY 1, 2
"""

APPROX_HEAVY_MOCODES_EXACT_DUCKDB = f"""
SELECT c AS mocode, count(*) AS reports FROM (SELECT unnest(codes) AS c FROM {_DUCK_SETS}) GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {_DUCK_REPORTS})
"""

MOCODE_COMPONENTS_DUCKDB = f"""
WITH RECURSIVE
c AS (SELECT rid, unnest(codes) AS code FROM {_DUCK_SETS}),
links AS (
  SELECT a.code AS src, b.code AS dst FROM c a JOIN c b ON a.rid = b.rid AND a.code < b.code
  GROUP BY 1, 2 HAVING count(*) >= 5
),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
vertices AS (SELECT DISTINCT code FROM c),
reach(code, root) AS (
  SELECT code, code FROM vertices
  UNION
  SELECT e.dst, r.root FROM reach r JOIN edges e ON e.src = r.code
),
comp AS (SELECT code, min(root) AS component FROM reach GROUP BY code)
SELECT code AS mocode, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
