"""Sources and sinks: positional CSV, the lookup document, and the declared-schema dump scan."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from commitlens.plans import places
from commitlens.sources.dump import scan_accounts_json
from commitlens.sources.gazetteer import read_country_lookup, scan_gazetteer, write_country_lookup
from fixtures import CITY_ROWS, accounts_df, cities_df


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"commitlens-{name}-")


def test_gazetteer_csv_is_read_by_position_with_header_as_a_row(spark):
    path = f"{folder('csv')}/cities"
    # Extra trailing columns and a quoted name with a comma must not shift positions.
    rows = [r + ("extra",) for r in CITY_ROWS] + [("us", "a, b", "A, B", "01", "200000", "1", "2", "extra")]
    spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, h string") \
        .coalesce(1).write.option("header", "false").csv(path)
    got = scan_gazetteer(spark, path)
    assert got.columns == ["country", "city", "accent_city", "region", "population", "latitude", "longitude"]
    assert got.count() == len(CITY_ROWS) + 1
    assert got.where((F.col("country") == "Country") & (F.col("city") == "City")).count() == 1
    large = {(r.country, r.city) for r in places.large_cities(got).collect()}
    assert large == {("us", "new york"), ("us", "berlin"), ("de", "berlin"), ("fr", "paris"), ("us", "a, b")}


def test_country_lookup_document_round_trip(spark):
    lookup = places.country_city_lookup(cities_df(spark))
    path = f"{folder('lookup')}/doc"
    write_country_lookup(lookup, path)
    assert spark.read.text(path).count() == 1
    back = sorted((r.country, list(r.cities)) for r in read_country_lookup(spark, path).collect())
    assert back == sorted((r.country, list(r.cities)) for r in lookup.collect())


def test_declared_schema_scan_fails_fast_on_a_bad_record(spark):
    path = f"{folder('json')}/dump"
    accounts_df(spark).write.json(path)
    assert scan_accounts_json(spark, path).count() == 11
    # A made-up record whose follower count is text.
    spark.createDataFrame([('{"id": 5, "followers": "lots"}',)], "value string").write.mode("append").text(path)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        scan_accounts_json(spark, path).collect()
    inferred = scan_accounts_json(spark, path, infer=True, mode="PERMISSIVE")
    assert "followers" in inferred.columns
