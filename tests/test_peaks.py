from pyspark.sql import functions as F

from blotter.plans import peaks
from blotter.sources.tables import load_reports
from tests.conftest import assert_same_rows, duck_rows


def test_peak_months_matches_duckdb(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        df = peaks.peak_months_job(spark, d)
        assert df.columns == ["year", "month", "crime_total", "ranking"]
        assert_same_rows(df, duck_rows(d, peaks.PEAK_MONTHS_DUCKDB))


def test_peak_months_sql_equals_dataframe_form(spark, odd_dir):
    a = peaks.peak_months_sql_job(spark, odd_dir)
    b = peaks.peak_months_job(spark, odd_dir)
    assert a.schema == b.schema
    assert a.collect() == b.collect()


def test_ranking_family_matches_duckdb(spark, odd_dir):
    assert_same_rows(peaks.month_rank_in_year_job(spark, odd_dir), duck_rows(odd_dir, peaks.MONTH_RANK_IN_YEAR_DUCKDB))
    assert_same_rows(peaks.peak_months_by_area_job(spark, odd_dir), duck_rows(odd_dir, peaks.PEAK_MONTHS_BY_AREA_DUCKDB))
    assert_same_rows(
        peaks.top_offences_per_area_job(spark, odd_dir), duck_rows(odd_dir, peaks.TOP_OFFENCES_PER_AREA_DUCKDB)
    )
    assert_same_rows(
        peaks.top_locations_per_area_job(spark, odd_dir), duck_rows(odd_dir, peaks.TOP_LOCATIONS_PER_AREA_DUCKDB)
    )


def test_peak_months_edge_cases(spark):
    rows = [
        ("01/08/2015 12:00:00 AM",), ("1/8/2015",), ("02/30/2015 12:00:00 AM",),
        ("2015-01-08",), ("",), (None,),
        ("02/01/2015 12:00:00 AM",), ("03/01/2015 12:00:00 AM",), ("04/01/2015 12:00:00 AM",),
        ("03/05/2015 12:00:00 AM",), ("04/05/2015 12:00:00 AM",),
    ]
    df = spark.createDataFrame(rows, "date_occ string")
    out = [tuple(r) for r in peaks.peak_months(df).collect()]
    # NULL year gathers ISO, empty and NULL dates; 2015 month 1 has 2, months 2-4 tie at 2 -> 1, 2, 3.
    assert (None, None, 3, 1) in out
    assert [r for r in out if r[0] == 2015] == [(2015, 1, 2, 1), (2015, 2, 2, 2), (2015, 3, 2, 3)]


def test_top_n_plan_limits_before_shuffle(spark, small_dir):
    plan = peaks.peak_months_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    scan = load_reports(spark, small_dir).select(F.col("date_occ"))
    assert "ReadSchema: struct<date_occ:string>" in scan._jdf.queryExecution().executedPlan().toString()
