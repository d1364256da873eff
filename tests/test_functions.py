import datetime as dt

import pytest
from pyspark.sql import functions as F

from standings.functions import columns as c


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tokens_become_null(spark):
    got = _one_col(spark, ["\\N", "NA", "None", "", "nan", "NULL", " NA", "Alder"], c.null_if_token)
    assert got == [None, None, None, None, None, None, " NA", "Alder"]


def test_lenient_numbers(spark):
    values = ["12.5", "1e2", "inf", "-Infinity", " 6 ", "10.0", "-3", ".5", "+4"]
    got = _one_col(spark, values, c.to_number)
    assert got == [12.5, 100.0, float("inf"), float("-inf"), 6.0, 10.0, -3.0, 0.5, 4.0]


def test_junk_numbers_are_null(spark):
    values = ["dnf", "NaN", "nan", "1d", "0x1p3", "1,5", "DSQ", "None", None, "1e", "--1"]
    assert _one_col(spark, values, c.to_number) == [None] * len(values)


def test_numeric_input_maps_nan_to_null(spark):
    got = _one_col(spark, [1.5, float("nan"), None], lambda x: c.to_number(x, is_text=False), "double")
    assert got == [1.5, None, None]


def test_points_problem_reasons(spark):
    values = ["\\N", None, "dnf", "1,5", "-3", "0", " 6 ", "-0"]
    got = _one_col(spark, values, c.points_problem)
    assert got == ["missing", "missing", "not_a_number", "not_a_number", "negative", None, None, None]


def test_offset_dropped_keeps_wall_clock(spark):
    got = _one_col(spark, ["2021-03-31T23:30:00-05:00", "1958-01-19", "2020-02-29"], c.to_local_timestamp)
    assert got == [dt.datetime(2021, 3, 31, 23, 30), dt.datetime(1958, 1, 19), dt.datetime(2020, 2, 29)]
    months = _one_col(spark, ["2021-03-31T23:30:00-05:00", "1958-01-19", "2020-02-29"],
                      lambda x: c.month_start(c.to_local_timestamp(x)))
    assert months == [dt.date(2021, 3, 1), dt.date(1958, 1, 1), dt.date(2020, 2, 1)]


def test_unparseable_date_fails_and_names_value(spark):
    df = spark.createDataFrame([("soon",)], "v string")
    with pytest.raises(Exception, match="soon"):
        df.select(c.to_local_timestamp("v")).collect()


def test_instant_to_wall_clock(spark):
    instant = dt.datetime(2021, 4, 1, 4, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    # 04:30 UTC is 23:30 the evening before in Chicago (CDT, UTC-5).
    got = df.select(c.instant_to_wall_clock("ts", "America/Chicago")).first()[0]
    assert got == dt.datetime(2021, 3, 31, 23, 30)


def test_month_labels_round_trip(spark):
    assert c.parse_month_label("1993-04") == dt.date(1993, 4, 1)
    got = _one_col(spark, [dt.date(1993, 4, 1)], c.month_label, "date")
    assert got == ["1993-04"]
    for bad in ["1993-4", "1993-13", "soon", "", None]:
        with pytest.raises(ValueError):
            c.parse_month_label(bad)


def test_growth(spark):
    df = spark.createDataFrame(
        [(50.0, 25.0), (0.0, 50.0), (8.0, 0.0), (None, 6.0), (6.0, None), (4.0, 8.0)], "cur double, prev double"
    )
    got = [r[0] for r in df.select(c.growth("cur", "prev")).collect()]
    assert got == [1.0, -1.0, None, None, None, -0.5]


def test_session_time_zone_does_not_move_months(spark):
    df = spark.createDataFrame([("2017-10-01T00:30:00-03:00",), ("2021-03-31T23:30:00-05:00",)], "v string")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "America/Asuncion", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([tuple(r) for r in df.select(c.month_start(c.to_local_timestamp("v")),
                                                         c.month_label(c.month_start(c.to_local_timestamp("v"))))
                            .collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0] == [(dt.date(2017, 10, 1), "2017-10"), (dt.date(2021, 3, 1), "2021-03")]
