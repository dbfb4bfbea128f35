"""Report hygiene: row counts, repeated report numbers, current state and validation.

Reports arrive as exported: exact repeats, and re-filings that repeat a report number with
a later filing date and a new status. These jobs measure that, merge re-filings into one
current row per report, and split rows that break field rules from those that do not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, valid_time_of_day
from blotter.operators.joins import join
from blotter.operators.ranking import number_rows
from blotter.schemas import REPORT_NAMES, REPORT_SCHEMA, REPORT_TABLES
from blotter.sources.tables import conform_reports, load_reports, load_reports_by_table, load_table, union_all
from blotter.workspace import list_folders, path_exists, rename, run_folder

#: Running numbers that one task writes out for rows that agree in date and number.
NUMBERS_AT_ONCE = 100_000


def report_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats included."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def incidents_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both report tables under one schema, matched by name, with their ``period``."""
    return load_reports(spark, tables_dir, with_period=True)


def duplicate_reports(reports_by_table: DataFrame) -> DataFrame:
    """Report numbers on two or more rows: rows, distinct versions and tables seen in.

    Repeated numbers are found from the number column alone, so only their rows are compared
    in full. The next aggregate collapses exact repeats (all 28 columns equal, NULL equal to
    NULL) and notes each version's tables as bits; the second counts per report number.
    Both aggregate partially before their shuffle, so a report number repeated on a huge
    number of rows still reaches the final stage as one partial row per task.
    """
    table_bits = F.when(F.col("table_name") == list(REPORT_TABLES)[0], 1).otherwise(2)
    numbers = reports_by_table.groupBy(F.col("dr_no").alias("_repeated")).agg(F.count(F.lit(1)).alias("n"))
    repeated = numbers.where(F.col("n") >= 2).select("_repeated")
    candidates = join(reports_by_table, repeated, F.col("dr_no").eqNullSafe(F.col("_repeated")), how="left_semi")
    versions = candidates.groupBy(*REPORT_NAMES).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(table_bits).alias("bits")
    )
    return (
        versions.groupBy("dr_no")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"), F.bit_or("bits").alias("bits"))
        .select("dr_no", "rows", "versions", F.bit_count("bits").cast("int").alias("tables"))
    )


def _filing_order_key() -> Column:
    """Days since epoch of the filing date; unreadable dates sort before every real one."""
    return F.coalesce(F.unix_date(calendar_date("date_rptd")), F.lit(-(2**31)))


def latest_per_report(reports: DataFrame) -> DataFrame:
    """One current row per report number: a row with the latest filing date.

    The pick is the maximum of (filing date, whole row), so ties between different rows
    filed on the same day resolve the same way on every run, and exact repeats collapse.
    ``max`` aggregates partially per task before the shuffle by ``dr_no``.
    """
    ranked = F.struct(_filing_order_key().alias("_filed"), *[F.col(c) for c in REPORT_NAMES])
    return reports.groupBy("dr_no").agg(F.max(ranked).alias("_latest")).select(
        *[F.col("_latest")[c].alias(c) for c in REPORT_NAMES]
    )


def _versions(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the finished versions, oldest first."""
    names = [n for n in list_folders(spark, target) if not n.startswith("_")] if path_exists(spark, target) else []
    if any(not n.startswith("version=") for n in names):
        raise ValueError(f"{target} is not a current-state table")
    return sorted(int(n.split("=", 1)[1]) for n in names)


def _same_number(other: str) -> Column:
    return F.col("dr_no").eqNullSafe(F.col(other))


def _read_versions(spark: SparkSession, target: str, versions: list[int], columns: list[str]) -> DataFrame:
    """``columns`` of the current row of every report number in these versions."""
    if not versions:
        return spark.createDataFrame([], REPORT_SCHEMA).select(*columns)
    read = lambda kind, schema: union_all(*[
        spark.read.schema(schema).parquet(f"{target}/version={v}/{kind}").withColumn("_version", F.lit(v)) for v in versions
    ])
    rows = read("rows", REPORT_SCHEMA).select(*columns, "_version")
    replaced = read("replaced", "dr_no long").groupBy(F.col("dr_no").alias("_replaced")).agg(F.max("_version").alias("_by"))
    if not replaced.isEmpty():
        rows = join(rows, replaced, _same_number("_replaced") & (F.col("_version") < F.col("_by")), how="left_anti")
    return rows.select(*columns)


def upsert_latest(spark: SparkSession, batch: DataFrame, target: str, buckets: int | None = None) -> None:
    """Merge ``batch`` into the current-state table at ``target``, keyed by ``dr_no``.

    Each upsert adds a version: ``version=<n>/rows`` has the current rows that it brought, and
    ``version=<n>/replaced`` the report numbers whose rows in earlier versions no longer count.
    Only report numbers are compared with the table. A report that is new and stands once in the
    batch is written where it was read; whole rows are shuffled only for reports filed again.

    A version is written aside and renamed into place as the last step, and earlier ones are never
    changed: a stop at any point leaves the state before or after the upsert, and applying the same
    batch again gives the same state. Superseded rows stay until whoever owns the table rewrites
    it. One upsert may run at a time.

    With ``buckets`` the version's rows are dealt by report number into that many files; without
    it every task writes its own.
    """
    target = target.rstrip("/")
    versions = _versions(spark, target)
    rows = conform_reports(batch).select(*REPORT_NAMES)
    if rows.isEmpty():
        return
    staging = f"{target}/_staging-{uuid.uuid4().hex}"
    numbers = rows.select("dr_no", F.lit(False).alias("stored")).unionByName(
        _read_versions(spark, target, versions, ["dr_no"]).withColumn("stored", F.lit(True))
    )
    counts = numbers.groupBy("dr_no").agg(F.count(F.lit(1)).alias("rows"), F.min("stored").alias("only_stored"), F.max("stored").alias("stored"))
    counts.where("rows > 1 AND NOT only_stored").select("dr_no", "stored").write.parquet(f"{staging}/_again")
    again = spark.read.schema("dr_no long, stored boolean").parquet(f"{staging}/_again").withColumnRenamed("dr_no", "_again")
    again.where("stored").select(F.col("_again").alias("dr_no")).write.parquet(f"{staging}/replaced")
    refiled = join(rows, again, _same_number("_again"), how="left_semi")
    if not again.where("stored").isEmpty():
        stored = _read_versions(spark, target, versions, REPORT_NAMES)
        refiled = refiled.unionByName(join(stored, again, _same_number("_again"), how="left_semi"))
    current = join(rows, again, _same_number("_again"), how="left_anti").unionByName(latest_per_report(refiled))
    (current.repartition(buckets, "dr_no") if buckets else current).write.parquet(f"{staging}/rows")
    rename(spark, staging, f"{target}/version={max(versions, default=0) + 1}")


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table, in report column order; empty before the first upsert."""
    target = target.rstrip("/")
    return _read_versions(spark, target, _versions(spark, target), REPORT_NAMES)


def latest_report_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per report: the 2010s table is loaded, then the 2020s table upserted."""
    target = run_folder(spark, "latest_report_state")
    for name in REPORT_TABLES:
        upsert_latest(spark, load_table(spark, tables_dir, name), target)
    return read_latest(spark, target)


# Field rules in reporting order; each names the rule and the test a valid row passes.
def validation_rules(max_area: int = 21) -> list[tuple[str, Column]]:
    return [
        ("date_occ", calendar_date("date_occ").isNotNull()),
        ("date_rptd", calendar_date("date_rptd").isNotNull()),
        ("time_occ", valid_time_of_day("time_occ")),
        ("area", F.col("area").between(1, max_area)),
        ("location", F.col("lat").isNotNull() & F.col("lon").isNotNull() & ((F.col("lat") != 0) | (F.col("lon") != 0))),
    ]


def with_reasons(reports: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the failed rules, in rule order (empty when valid)."""
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in validation_rules()]
    return reports.withColumn("reasons", F.array_compact(F.array(*failed)))


def quarantined(reports_by_table: DataFrame) -> DataFrame:
    """Rows that break a field rule, with the rules they break."""
    return with_reasons(reports_by_table).where(F.size("reasons") > 0).select("dr_no", "table_name", "reasons")


def write_validated(reports_by_table: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows and quarantined rows (with reasons) under ``out_dir``.

    ``outcome=valid`` is the validated table and ``outcome=quarantine`` the quarantine table;
    together they read as one dataset partitioned by ``outcome``. Returns both locations. Each is
    written in a pass of its own, so that no task has to sort its rows by outcome first.
    """
    if path_exists(reports_by_table.sparkSession, out_dir):
        raise FileExistsError(f"{out_dir} already exists")
    checked = with_reasons(reports_by_table)
    valid, quarantine = f"{out_dir}/outcome=valid", f"{out_dir}/outcome=quarantine"
    checked.where(F.size("reasons") == 0).write.parquet(valid)
    checked.where(F.size("reasons") > 0).write.parquet(quarantine)
    return valid, quarantine


def incident_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate both report tables, write both outcomes, return the quarantined rows."""
    _, bad = write_validated(load_reports_by_table(spark, tables_dir), run_folder(spark, "incident_quarantine"))
    return spark.read.parquet(bad).select("dr_no", "table_name", "reasons")


def area_name_consistency(reports: DataFrame) -> DataFrame:
    """Each (area, name) pair with its reports and the number of names its area carries."""
    pairs = reports.groupBy("area", "area_name").agg(F.count(F.lit(1)).alias("reports"))
    names = F.count(F.lit(1)).over(Window.partitionBy("area"))
    return pairs.withColumn("names_for_area", names)


def report_numbers_by_area(reports: DataFrame) -> DataFrame:
    """Every report's running number within its area, in filing order.

    Rows go by filing date (unreadable ones last), then by report number. Rows that agree in
    both are counted first, so neither a busy area nor a number filed very often lands in one task.
    """
    filed = reports.select("area", calendar_date("date_rptd").alias("filed"), "dr_no")
    counts = filed.groupBy("area", "filed", "dr_no").agg(F.count(F.lit(1)).alias("rows"))
    numbered = number_rows(counts, ["area"], [F.asc_nulls_last("filed"), F.asc("dr_no")], "last", counts="rows")
    first = F.col("last") - F.col("rows") + 1
    # Long runs are cut up and shared out before they are written out row by row.
    cut = numbered.withColumn("start", F.explode(F.sequence(first, F.col("last"), F.lit(NUMBERS_AT_ONCE)))).repartition("area", "start")
    number = F.explode(F.sequence("start", F.least(F.col("last"), F.col("start") + NUMBERS_AT_ONCE - 1)))
    return cut.select("area", number.alias("number"), "filed", "dr_no")


def report_numbers_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A running number per area for every report."""
    return report_numbers_by_area(load_reports(spark, tables_dir))


def report_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each report table."""
    return report_row_counts({name: load_table(spark, tables_dir, name) for name in REPORT_TABLES})


def duplicate_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers on more than one row."""
    return duplicate_reports(load_reports_by_table(spark, tables_dir))


def area_name_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area numbers and the names they carry."""
    return area_name_consistency(load_reports(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
_DUCK_COLS = ", ".join(REPORT_NAMES)

REPORT_ROW_COUNTS_DUCKDB = """
SELECT 'incidents_2010s' AS table_name, count(*) AS row_count FROM incidents_2010s
UNION ALL SELECT 'incidents_2020s', count(*) FROM incidents_2020s
"""

INCIDENTS_UNION_DUCKDB = """
SELECT *, '2010s' AS period FROM incidents_2010s UNION ALL SELECT *, '2020s' FROM incidents_2020s
"""

DUPLICATE_REPORTS_DUCKDB = f"""
WITH t AS (SELECT *, 1 AS bit FROM incidents_2010s UNION ALL SELECT *, 2 FROM incidents_2020s),
v AS (SELECT {_DUCK_COLS}, count(*) AS n, bit_or(bit) AS bits FROM t GROUP BY ALL)
SELECT dr_no, sum(n)::BIGINT AS rows, count(*) AS versions, CAST(bit_count(bit_or(bits)) AS INTEGER) AS tables
FROM v GROUP BY dr_no HAVING sum(n) >= 2
"""

AREA_NAME_CONSISTENCY_DUCKDB = f"""
SELECT area, area_name, count(*) AS reports, count(*) OVER (PARTITION BY area) AS names_for_area
FROM {_DUCK_REPORTS} GROUP BY area, area_name
"""


REPORT_NUMBERS_BY_AREA_DUCKDB = """
SELECT area, row_number() OVER (PARTITION BY area ORDER BY filed NULLS LAST, dr_no) AS number, filed, dr_no
FROM (SELECT area, dr_no, CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE END AS filed
      FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s))
"""


def _duck_day(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(split_part({col}, ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime(split_part({col}, ' ', 1), '%m/%d/%Y')::DATE END)"
    )


INCIDENT_QUARANTINE_DUCKDB = f"""
SELECT dr_no, table_name, reasons FROM (
  SELECT dr_no, table_name, list_filter([
    CASE WHEN {_duck_day('date_occ')} IS NULL THEN 'date_occ' END,
    CASE WHEN {_duck_day('date_rptd')} IS NULL THEN 'date_rptd' END,
    CASE WHEN time_occ IS NULL OR time_occ < 0 OR time_occ // 100 > 23 OR time_occ % 100 > 59 THEN 'time_occ' END,
    CASE WHEN area NOT BETWEEN 1 AND 21 THEN 'area' END,
    CASE WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) THEN 'location' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT 'incidents_2010s' AS table_name, * FROM incidents_2010s
        UNION ALL SELECT 'incidents_2020s', * FROM incidents_2020s))
WHERE len(reasons) > 0
"""

# The pick of latest_per_report: latest filing date (unreadable dates earliest), then the
# largest row, column by column, with NULL below every value.
LATEST_REPORT_STATE_DUCKDB = f"""
SELECT {_DUCK_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dr_no
    ORDER BY coalesce({_duck_day('date_rptd')}, DATE '0001-01-01') DESC,
             {', '.join(f'{c} DESC NULLS LAST' for c in REPORT_NAMES[1:])}
  ) AS pick
  FROM {_DUCK_REPORTS}
) WHERE pick = 1
"""


def report_status_history(reports: DataFrame) -> DataFrame:
    """The periods for which each report number held a status, by filing date.

    Filings of one date count as one, with the alphabetically first status. A period ends
    where a filing with another status starts the next; the last one stays open (NULL).
    Filings are first reduced to one per report number and date, so a number repeated on
    many rows brings at most one row per calendar date to the ordering.
    """
    filings = (
        reports.select("dr_no", calendar_date("date_rptd").alias("valid_from"), "status")
        .where(F.col("valid_from").isNotNull())
        .groupBy("dr_no", "valid_from")
        .agg(F.min("status").alias("status"))
    )
    in_order = Window.partitionBy("dr_no").orderBy("valid_from")
    starts = (F.row_number().over(in_order) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(in_order))
    return (
        filings.withColumn("_starts", starts)
        .where("_starts")
        .select("dr_no", "status", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))
    )


def report_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status periods of every report number."""
    return report_status_history(load_reports(spark, tables_dir))


# Reference statement for DuckDB: status periods per report number.
REPORT_STATUS_HISTORY_DUCKDB = """
WITH filings AS (
  SELECT dr_no, CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE) AS filed, min(status) AS status
  FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)
  WHERE regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  GROUP BY 1, 2 HAVING filed IS NOT NULL
), marked AS (
  SELECT *, lag(status) OVER w IS DISTINCT FROM status OR row_number() OVER w = 1 AS starts
  FROM filings WINDOW w AS (PARTITION BY dr_no ORDER BY filed)
)
SELECT dr_no, status, filed AS valid_from, lead(filed) OVER (PARTITION BY dr_no ORDER BY filed) AS valid_to
FROM marked WHERE starts
"""
