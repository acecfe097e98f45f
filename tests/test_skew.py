"""Reports stay right when one key or one group of copies holds a large share of the rows."""

from __future__ import annotations

import pytest

from commitlens.operators import joins
from commitlens.plans import places
from tests.sql_checks import assert_same_rows, duck_for, scale_dir


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job,sql", [
    (places.location_places_job, places.LOCATION_PLACES_SQL),
    (places.location_languages_job, places.LOCATION_LANGUAGES_SQL),
])
def test_lookups_without_broadcast_split_hot_keys(spark, monkeypatch, job, sql):
    # Limits of zero rows and bytes send every lookup down the skew-split path.
    monkeypatch.setattr(joins.lookup_join, "__defaults__", (0, 0, False))
    folder = scale_dir("sf0.01")
    assert_same_rows(job(spark, folder), duck_for(folder).execute(sql).df())


def test_rows_without_key_stay_in_a_split_left_join(spark):
    probe = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "a")], "i int, k string")
    lookup = spark.createDataFrame([("a", 10), (None, 20)], "k string, v int")
    joined = joins.skew_split_join(probe, lookup, "k", "left", 0.5).select("i", "k", "v")
    assert sorted_rows(joined) == [(1, "a", 10), (2, None, None), (3, "b", None), (4, "a", 10)]
    assert sorted_rows(joins.skew_split_join(probe, lookup, "k", "inner", 0.5).select("i")) == [(1,), (4,)]
