"""Forecasts, fixed-start hotspots, held-out scores and enriched reports."""

from __future__ import annotations

from tests.conftest import assert_same_rows, duck_rows

from blotter.plans import approximate, enriched, models, quality, trends
from blotter.schemas import REPORT_SCHEMA
from blotter.sources.tables import load_reports


def _reports(spark, rows):
    """Report rows from dictionaries; other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in REPORT_SCHEMA) for r in rows], REPORT_SCHEMA)


def test_forecast_beats_last_year_and_ignores_the_future(spark, small_dir):
    reports = load_reports(spark, small_dir)
    got = {(r.area, r.month): r for r in trends.monthly_area_forecast(reports).collect()}
    assert {m for _, m in got} == set(range(1, 13))
    last = {(r.area, r.month): r.actual for r in trends.monthly_area_forecast(reports, year=2023).collect()}
    error = sum(abs(r.forecast - r.actual) for r in got.values())
    assert error <= sum(abs(last.get(k, 0) - r.actual) for k, r in got.items())
    earlier = reports.where("date_occ NOT LIKE '%/2024 %'")
    assert {(r.area, r.month): r.forecast for r in trends.monthly_area_forecast(earlier).collect()} == {
        k: r.forecast for k, r in got.items()
    }


def test_status_returning_after_another_starts_a_new_period(spark):
    days = [("01/02/2020", "IC"), ("01/03/2020", "IC"), ("01/05/2020", "AA"), ("01/05/2020", "ZZ"), ("02/01/2020", "IC"), ("02/31/2020", "AA")]
    rows = _reports(spark, [{"dr_no": 1, "date_rptd": f"{d} 12:00:00 AM", "status": s} for d, s in days])
    got = quality.report_status_history(rows).orderBy("valid_from").collect()
    assert [(r.status, str(r.valid_from), str(r.valid_to)) for r in got] == [
        ("IC", "2020-01-02", "2020-01-05"), ("AA", "2020-01-05", "2020-02-01"), ("IC", "2020-02-01", "None"),
    ]


def test_status_history_matches_duckdb(spark, small_dir, odd_dir):
    for d in (odd_dir, small_dir):
        assert_same_rows(quality.report_status_history_job(spark, d), duck_rows(d, quality.REPORT_STATUS_HISTORY_DUCKDB))


def test_enriched_reports_match_duckdb(spark, odd_dir):
    got = enriched.reports_enriched_job(spark, odd_dir)
    assert_same_rows(got.drop("distance_km"), duck_rows(odd_dir, enriched.REPORTS_ENRICHED_DUCKDB))
    assert got.where("distance_km IS NULL AND division IS NOT NULL AND lat BETWEEN 1 AND 90 AND lon < 0").count() == 0


def test_hotspots_settle_as_in_a_plain_loop(spark):
    places = [(34.0 + i * 0.01, -118.0 - (i * i % 7) * 0.01) for i in range(30)]
    rows = _reports(spark, [{"lat": a, "lon": o} for a, o in places * 2] + [{"lat": 0.0, "lon": 0.0}, {"lat": 34.0}])
    starts = [(34.0, -118.0, 5), (34.1, -118.05, 2), (50.0, 10.0, 9)]
    stations = spark.createDataFrame(starts, "y double, x double, fid int")
    centres, before = {f: (y, x) for y, x, f in starts}, None
    while True:
        now = [min(((a - y) ** 2 + (o - x) ** 2, f) for f, (y, x) in centres.items())[1] for a, o in places]
        if now == before:
            break
        for f in set(now):
            mine = [p for p, g in zip(places, now) if g == f]
            centres[f] = (sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine))
        before = now
    want = [(f, *c, 2 * before.count(f)) for f, c in centres.items()]
    assert_same_rows(models.hotspots_from_centres(rows, stations), want)


def test_held_out_firearm_scores_rank_well(spark, small_dir):
    scored = models.firearm_held_out_scores_job(spark, small_dir).toPandas()
    assert (scored.dr_no % 5 == 0).all() and scored.score.between(0, 1).all()
    ranks, hits = scored.score.rank(), scored.firearm.sum()
    auc = (ranks[scored.firearm].sum() - hits * (hits + 1) / 2) / (hits * (len(scored) - hits))
    assert auc >= 0.7


def test_sample_has_every_area(spark):
    rows = _reports(spark, [{"dr_no": i, "area": 1 if i < 3000 else i} for i in range(3010)] + [{"dr_no": -1}])
    sample = approximate.stratified_report_sample(rows).collect()
    assert {r.area for r in sample} == {1, None, *range(3000, 3010)}
    assert 10 <= sum(r.area == 1 for r in sample) <= 60
