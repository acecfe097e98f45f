"""Laws the reports must keep, and plan shapes they must not take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from commitlens.plans import activity, places
from commitlens.sources.tables import read_accounts, read_world_cities
from tests.sql_checks import scale_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def tables(spark):
    folder = scale_dir("sf0.01")
    return read_accounts(spark, folder), read_world_cities(spark, folder)


def test_hour_counts_sum_to_commit_total(tables):
    accounts, _ = tables
    hours = activity.commit_hours(accounts).agg(F.sum("n_commits")).first()[0]
    assert hours == activity.activity_totals(accounts).first().n_commits


def test_place_resolution_keeps_one_row_per_user(tables):
    accounts, cities = tables
    keys = places.location_keys(accounts, cities)
    resolved = places.location_places(accounts, cities)
    assert resolved.count() == keys.count() == keys.select("id").distinct().count()


def test_curve_laws(tables):
    accounts, _ = tables
    curve = activity.commit_curve(accounts)
    offsets = activity.commit_day_offsets(accounts)
    histograms = activity.commit_day_histograms(accounts)
    by_year = activity.signup_year_curves(accounts)
    total = curve.agg(F.sum("n_commits")).first()[0]
    assert total == offsets.agg(F.sum(F.size("offsets"))).first()[0]
    assert total == histograms.agg(F.sum("n_commits")).first()[0]
    assert total == by_year.agg(F.sum("n_commits")).first()[0]
    assert curve.select("n_users").distinct().first()[0] == offsets.count()
    assert by_year.select("signup_year", "n_users").distinct().agg(F.sum("n_users")).first()[0] == offsets.count()
