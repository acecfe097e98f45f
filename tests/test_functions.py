"""Column functions on hand-picked strings, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest

from commitlens.functions import bucketize, city_prefix, date_of, day_histogram, decimal_value, hour_of, location_key

PREFIXES = ["new", "san", "sao", "la"]

LOCATION_CASES = [
    ("New York, NY", "new york"),
    ("san_francisco", "san francisco"),
    ("Berlin, Germany", "berlin"),
    ("Paris,France", "paris,france"),
    ("New York,NY", "new york ny"),
    ("St. Louis", "st."),
    ("San José, CR", "san jos"),
    ("São Paulo", "são"),
    ("Rio de Janeiro", "rio"),
    ("New  York", "new"),
    (" Berlin", ""),
    ("San", "san"),
    ("", ""),
    ("new-york!now", "new york"),
    (None, None),
]


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_location_key_cases(spark):
    df = one_column(spark, [c[0] for c in LOCATION_CASES])
    got = dict(df.select("v", location_key("v", PREFIXES).alias("k")).collect())
    assert got == dict(LOCATION_CASES)


@pytest.mark.parametrize("text,value", [
    ("1e400", None), ("-1e400", None),
    ("150000", 150000.0), (" 2.5e5 ", 250000.0), ("150000.0", 150000.0), (".5", 0.5), ("-3", -3.0),
    ("", None), ("n/a", None), ("nan", None), ("NaN", None), ("Infinity", None), ("1,000", None),
    ("Population", None), ("12d", None), (None, None),
])
def test_decimal_value(spark, text, value):
    assert one_column(spark, [text]).select(decimal_value("v")).first()[0] == value


@pytest.mark.parametrize("text,day", [
    ("2012-03-04 05:06:07", dt.date(2012, 3, 4)), ("2012-3-4 1:2:3", dt.date(2012, 3, 4)),
    ("2012-03-04T05:06:07Z", None), ("2019-02-30 10:00:00", None), ("", None), ("   ", None),
    ("6912-01-03 09:00:00", dt.date(6912, 1, 3)), ("1970-01-01", dt.date(1970, 1, 1)),
    ("  2015-01-11 09:00:00+08:00", dt.date(2015, 1, 11)), (None, None),
])
def test_date_of(spark, text, day):
    assert one_column(spark, [text]).select(date_of("v")).first()[0] == day


def test_hour_text_keeps_what_exists(spark):
    df = one_column(spark, ["2015-01-11 09:00:00+08:00", "2015-01-11T23:00:00Z", "2015-01-11 0", "2015", None])
    assert [r[0] for r in df.select(hour_of("v")).collect()] == ["09", "23", "0", "", None]


def test_bucketize_bounds_inclusive(spark):
    df = one_column(spark, [0, 40, 41, 80, 81, 120, 121, None], "int")
    assert [r[0] for r in df.select(bucketize("v")).collect()] == [1, 1, 2, 2, 3, 3, 4, None]


def test_city_prefix_words(spark):
    df = one_column(spark, ["new york", "  san  jose ", "paris", "", None, "la\tpaz"])
    assert [r[0] for r in df.select(city_prefix("v")).collect()] == ["new", "san", None, None, None, "la"]


def test_lower_cases_non_ascii(spark):
    df = one_column(spark, ["ÉVORA", "ŁÓDŹ"])
    assert [r[0] for r in df.select(location_key("v", [])).collect()] == ["évora", "łódź"]


def test_day_histogram_counts_each_value(spark):
    df = spark.createDataFrame([([3, 1, 3, None, 3],), ([],), (None,)], "v array<int>")
    got = [r[0] for r in df.select(day_histogram("v")).collect()]
    assert got == [{3: 3, 1: 1}, {}, None]
