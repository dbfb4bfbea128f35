"""Current-state merge, validation and quarantine."""

import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.plans import quality
from blotter.schemas import REPORT_NAMES, REPORT_SCHEMA
from blotter.sources.tables import load_reports, load_table
from tests.conftest import assert_same_rows, duck_rows

_FILED = "(CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE END)"


def test_latest_state_keeps_latest_filing(spark, odd_dir):
    state = quality.latest_report_state(spark, odd_dir)
    assert state.columns == REPORT_NAMES
    expected = duck_rows(
        odd_dir,
        f"""SELECT dr_no, max(coalesce({_FILED}, DATE '0001-01-01')) FROM
            (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s) GROUP BY dr_no""",
    )
    got = state.select(
        "dr_no", F.coalesce(F.try_to_date(F.substring_index("date_rptd", " ", 1), "M/d/yyyy"), F.lit("0001-01-01").cast("date"))
    )
    assert_same_rows(got, expected)
    # every kept row is one of the input rows
    assert set(state.collect()) <= set(load_reports(spark, odd_dir).collect())


def test_latest_state_matches_duckdb_pick(spark, odd_dir, small_dir):
    for d in (odd_dir, small_dir):
        assert_same_rows(quality.latest_report_state(spark, d), duck_rows(d, quality.LATEST_REPORT_STATE_DUCKDB))


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    a = load_table(spark, odd_dir, "incidents_2010s")
    b = load_table(spark, odd_dir, "incidents_2020s")
    one, two = tempfile.mkdtemp() + "/state", tempfile.mkdtemp() + "/state"
    quality.upsert_latest(spark, a, one)
    quality.upsert_latest(spark, b, one)
    first = sorted(quality.read_latest(spark, one).collect())
    quality.upsert_latest(spark, b, one)
    assert sorted(quality.read_latest(spark, one).collect()) == first
    quality.upsert_latest(spark, b, two)
    quality.upsert_latest(spark, a, two)
    assert sorted(quality.read_latest(spark, two).collect()) == first


def test_stopped_upserts_leave_the_state_before_them(spark, odd_dir, monkeypatch):
    a = load_table(spark, odd_dir, "incidents_2010s")
    b = load_table(spark, odd_dir, "incidents_2020s")
    whole, stopped = tempfile.mkdtemp() + "/state", tempfile.mkdtemp() + "/state"
    quality.upsert_latest(spark, a, whole)
    before = sorted(quality.read_latest(spark, whole).collect())
    quality.upsert_latest(spark, b, whole)
    after = sorted(quality.read_latest(spark, whole).collect())

    def stop(*_):
        raise InterruptedError

    quality.upsert_latest(spark, a.limit(0), stopped)
    assert quality.read_latest(spark, stopped).count() == 0
    for batch, left, then in ((a, [], before), (b, before, after)):
        with monkeypatch.context() as m, pytest.raises(InterruptedError):
            m.setattr(quality, "rename", stop)
            quality.upsert_latest(spark, batch, stopped, buckets=3)
        assert sorted(quality.read_latest(spark, stopped).collect()) == left
        quality.upsert_latest(spark, batch, stopped)
        assert sorted(quality.read_latest(spark, stopped).collect()) == then


def test_an_upsert_merges_only_reports_filed_again(spark, monkeypatch):
    # Made-up reports: 3 stands twice in the first batch, 5 comes again in the second.
    row = lambda number, day: tuple({"dr_no": number, "date_rptd": f"01/{day:02d}/2020"}.get(n) for n in REPORT_NAMES)
    batches = [[row(n, 1) for n in [*range(100), None]] + [row(3, 2)], [row(n, 3) for n in range(100, 150)] + [row(5, 4)]]
    merged, merge, target = [], quality.latest_per_report, tempfile.mkdtemp() + "/state"
    monkeypatch.setattr(quality, "latest_per_report", lambda df: merged.append(df.count()) or merge(df))
    for rows in batches:
        quality.upsert_latest(spark, spark.createDataFrame(rows, REPORT_SCHEMA), target)
    assert merged == [2, 2]
    state = {r.dr_no: r.date_rptd for r in quality.read_latest(spark, target).collect()}
    assert quality.read_latest(spark, target).count() == len(state) == 151
    assert (state[3], state[5], state[None], state[120]) == ("01/02/2020", "01/04/2020", "01/01/2020", "01/03/2020")


def test_latest_tie_rule(spark):
    # Made-up re-filings of one report: an unreadable date, two rows on the latest day, an exact repeat.
    base = {n: None for n in REPORT_NAMES}
    rows = []
    for date, status in [("bad", "IC"), ("01/02/2020 12:00:00 AM", "AA"), ("1/2/2020", "IC"), ("01/01/2020 12:00:00 AM", "AO")]:
        r = dict(base, dr_no=7, date_rptd=date, status=status)
        rows.append(tuple(r[n] for n in REPORT_NAMES))
    rows.append(rows[1])
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    out = quality.latest_per_report(df).collect()
    assert len(out) == 1 and out[0].date_rptd in ("01/02/2020 12:00:00 AM", "1/2/2020")


def test_quarantine_reasons(spark, odd_dir):
    bad = quality.incident_quarantine(spark, odd_dir)
    assert bad.columns == ["dr_no", "table_name", "reasons"]
    expected = duck_rows(odd_dir, quality.INCIDENT_QUARANTINE_DUCKDB)
    assert_same_rows(bad, expected)


def test_validated_split_is_complete(spark, odd_dir):
    from blotter.sources.tables import load_reports_by_table

    reports = load_reports_by_table(spark, odd_dir)
    good, bad = quality.write_validated(reports, tempfile.mkdtemp() + "/checked")
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == reports.count()
    assert spark.read.parquet(good).where(F.size("reasons") > 0).count() == 0


def test_validated_rows_are_written_without_sorting_by_outcome(spark, odd_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from blotter.sources.tables import load_reports_by_table

    def sorted_write(*_columns):
        raise AssertionError("a partitioned write sorts every task's rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorted_write)
    quality.write_validated(load_reports_by_table(spark, odd_dir), tempfile.mkdtemp() + "/checked")
