"""Reports on the small built rows, against values worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from commitlens.plans import activity, places
from fixtures import accounts_df, cities_df

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def accounts(spark):
    return accounts_df(spark)


@pytest.fixture(scope="module")
def cities(spark):
    return cities_df(spark)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_commit_hours_and_totals(accounts):
    assert {r.hour: r.n_commits for r in activity.commit_hours(accounts).collect()} == {
        "09": 3, "14": 2, "00": 1, "23": 1}
    assert rows(activity.activity_totals(accounts)) == [(7, 2)]
    assert {r.hour: r.n_commits for r in activity.popular_commit_hours(accounts).collect()} == {"09": 3, "23": 1}


def test_curves(accounts):
    assert rows(activity.popular_commit_curve(accounts)) == [(-1, 1, 2), (10, 2, 2)]
    assert rows(activity.commit_curve(accounts)) == [(-999, 1, 3), (-1, 1, 3), (10, 2, 3)]
    comparison = activity.cohort_curve_comparison(
        {"all": activity.commit_curve(accounts), "popular": activity.popular_commit_curve(accounts)})
    got = {(r.cohort, r.commit_days_since): r.avg_commits for r in comparison.collect()}
    assert got.keys() == {("all", 10), ("popular", 10)}
    assert math.isclose(got[("all", 10)], 2 / 3) and got[("popular", 10)] == 1.0
    offsets = {r.id: list(r.offsets) for r in activity.commit_day_offsets(accounts).collect()}
    assert offsets == {1: [-1, 10], 2: [10], 3: [-999]}


def test_places(accounts, cities):
    assert rows(places.country_city_lookup(cities)) == [("de", ["berlin"]), ("fr", ["paris"]),
                                                        ("us", ["berlin", "new york"])]
    assert rows(places.top_city_prefixes(cities)) == [("la", 1), ("new", 2), ("san", 2)]
    assert rows(places.location_languages(accounts, cities)) == [("de", "Go", 2), ("us", "Python", 2)]
    assert rows(places.ambiguous_city_names(cities)) == [("berlin", ["de", "us"], "de")]
    quality = places.gazetteer_quality(cities).first()
    assert (quality.n_rows, quality.n_header_rows, quality.n_repeated) == (9, 1, 0)
    assert (quality.n_population_missing, quality.n_population_bad, quality.n_large) == (1, 3, 4)
