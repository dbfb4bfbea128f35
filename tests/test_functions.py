"""Column functions and join semantics on small hand-made rows, odd ones included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, month_of, occurrence_timestamp, year_of
from blotter.functions.labels import age_band, day_part, descent_label, is_firearm, weapon_class
from blotter.functions.text import collapse_spaces, first_integer, parse_currency, snake_case
from blotter.operators.joins import is_small, join
from blotter.plans import stations


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {schema}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_date_tokens(spark):
    dates = ["01/08/2015 12:00:00 AM", "1/8/2015", "02/30/2015 12:00:00 AM", "2015-01-08", "", None, "13/45/2015"]
    assert _one(spark, dates, "string", year_of) == [2015, 2015, 2015, None, None, None, 2015]
    assert _one(spark, dates, "string", month_of) == [1, 1, 2, None, None, None, 13]
    days = _one(spark, dates, "string", calendar_date)
    assert [d.isoformat() if d else None for d in days] == ["2015-01-08", "2015-01-08", None, None, None, None, None]


def test_occurrence_timestamp(spark):
    df = spark.createDataFrame(
        [("01/08/2015", 830), ("01/08/2015", 2359), ("01/08/2015", 2400), ("01/08/2015", 1260), ("bad", 830), ("01/08/2015", None)],
        "d string, t int",
    )
    got = [r[0] for r in df.select(occurrence_timestamp("d", "t")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2015-01-08T08:30:00", "2015-01-08T23:59:00", None, None, None, None
    ]


def test_day_parts(spark):
    times = [500, 1159, 1200, 1659, 1700, 2059, 0, 459, 2100, 2359, 2400, -50, None]
    assert _one(spark, times, "int", day_part) == (
        ["Πρωί"] * 2 + ["Απόγευμα"] * 2 + ["Βράδυ"] * 2 + ["Νύχτα"] * 6 + [None]
    )


def test_text_cleaning(spark):
    assert _one(spark, ["$33,887", "---", None, " $1,000 ", "", "12.5"], "string", parse_currency) == [
        Decimal("33887.00"), None, None, Decimal("1000.00"), None, Decimal("12.50")
    ]
    zips = ["90013; 90015:90015", "90013-1234", " 90013 ", "n/a", "", None, "99999999999"]
    assert _one(spark, zips, "string", first_integer) == [90013, 90013, 90013, None, None, None, None]
    assert _one(spark, ["  STREET  ", "A\t B", None], "string", collapse_spaces) == ["STREET", "A B", None]
    assert snake_case("AREA ") == "area" and snake_case("Part 1-2") == "part_1_2" and snake_case("Crm Cd 1") == "crm_cd_1"


def test_labels(spark):
    assert _one(spark, ["W", "X", "O", "-", "w", None], "string", descent_label) == [
        "White", "Unknown", "Other", "Other", "Other", None
    ]
    assert _one(spark, [100, 199, 99, 200, 1000, None], "int", is_firearm) == [True, True, False, False, False, None]
    assert _one(spark, [150, 400, None], "int", weapon_class) == ["firearm", "other", "none"]
    assert _one(spark, [0, -1, None, 1, 17, 18, 34, 35, 54, 55, 99], "int", age_band) == [
        "none", "none", "none", "0-17", "0-17", "18-34", "18-34", "35-54", "35-54", "55+", "55+"
    ]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "sort_merge", "shuffle_hash", "repartition"])
def test_join_semantics_under_every_strategy(spark, strategy):
    reports = spark.createDataFrame([(1, 1), (2, 2), (3, 22), (4, None)], "dr_no long, area int")
    st = spark.createDataFrame(
        [(-118.0, 34.0, 1, "A", "x", 1), (-118.1, 34.1, 2, "B1", "x", 2), (-118.2, 34.2, 3, "B2", "x", 2)],
        "x double, y double, fid int, division string, location string, prec int",
    )
    got = sorted((r.dr_no, r.division) for r in stations.incident_station_pairs(reports, st, strategy).collect())
    assert got == [(1, "A"), (2, "B1"), (2, "B2")]


def test_broadcast_falls_back_to_a_shuffle_over_its_bounds(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    for strategy in ("auto", "broadcast"):
        assert join(small, small, "k", strategy=strategy, max_broadcast_rows=3).count() == 5
    assert is_small(small, 5) and not is_small(small, 4) and not is_small(small, 5, max_bytes=10)
