"""Small account, gazetteer and crawl rows built in the tests.

All rows are made up for the tests. Bios are the letter x repeated; a repo
is (language, stars, forks); a commit is (generate_at, commit_at, author,
committer). Odd rows: account 1 appears twice as an identical copy, account
10 has a NULL type, and commit dates include 1970, 6912 and a zone suffix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlens import schemas


def _repos(*items):
    return [None if r is None else {"language": r[0], "stargazers_count": r[1], "forks_count": r[2]} for r in items]


def _commits(*items):
    return [{"generate_at": g, "commit_at": c, "author_id": a, "committer_id": m} for g, c, a, m in items]


def _account(i, login, typ, susp, followers, following, commits, public_repos, hirable, bio_len, location,
             created_at, repos, commit_list):
    bio = None if bio_len is None else "x" * bio_len
    return (i, login, typ, susp, followers, following, commits, public_repos, hirable, bio, location, created_at,
            repos, commit_list)


ACCOUNT_ROWS = [
    _account(1, "a", "User", False, 200, 10, 30, 3, True, 40, "New York, NY", "2012-01-01 23:00:00",
             _repos(("Python", 10, 2), ("Python", 5, 1), (None, 1, 0)),
             _commits(("2012-01-11 09:00:00", "2012-01-11 09:00:00", 1, 1),
                      ("2011-12-31 23:00:00", "2011-12-31 23:00:00", 1, 1),
                      ("6912-01-03 09:00:00", "6912-01-03 09:00:00", 1, 1))),
    _account(2, "b", "User", False, 100, 20, None, 2, None, 41, "Berlin", "2014-12-31 08:00:00",
             _repos(("Go", 4, 4), ("Go", None, None)),
             _commits(("2015-01-10 09:00:00", "2015-01-11 14:00:00", 2, 99),
                      ("2018-01-01 00:00:00", "2018-01-01 00:00:00", 2, 2))),
    _account(3, "c", "User", False, 5, 0, 1, 1, False, 0, "Paris,France", "2008-01-01 08:00:00",
             _repos(("Python", 0, 0)),
             _commits(("2005-04-07 14:00:00", "2005-04-07 14:00:00", 3, 99))),
    _account(4, "d", "User", False, None, 2, 0, 0, True, 121, None, "2013-01-01 08:00:00", [], []),
    _account(5, "e", "User", False, 101, 1, 1, 1, None, None, "Berlin", "2015-01-01 00:00:00",
             _repos(("C", None, 3)),
             _commits(("2015-01-11 09:00:00+08:00", "2015-01-11 09:00:00+08:00", 5, 5))),
    _account(6, "f", "User", False, 0, 0, 0, 0, None, None, None, "2010-01-01 08:00:00", None, None),
    _account(7, "g", "Organization", False, 900, 0, 0, 1, True, 5, "Berlin", "2010-01-01 08:00:00",
             _repos(("Go", 9, 9)), None),
    _account(8, "h", "User", True, 900, 0, 0, 1, True, 5, "Berlin", "2010-01-01 08:00:00",
             _repos(("Go", 9, 9)), None),
    _account(9, "i", "User", None, 900, 0, 0, 1, True, 5, "Berlin", "2010-01-01 08:00:00",
             _repos(("Go", 9, 9)), None),
    _account(10, "j", None, False, 50, 0, 0, 0, None, 3, "Berlin", "2011-01-01 08:00:00",
             _repos(("Rust", 1, 1)), _commits(("1970-01-01 00:00:00", "1970-01-01 00:00:00", 10, 10))),
]
# An identical copy of account 1, as the dump sometimes holds.
ACCOUNT_ROWS.append(ACCOUNT_ROWS[0])

CITY_ROWS = [
    ("Country", "City", "AccentCity", "Region", "Population", "Latitude", "Longitude"),
    ("us", "new york", "New York", "NY", "8000000", "40.71", "-74.00"),
    ("us", "new haven", "New Haven", "CT", "150000", "41.30", "-72.92"),
    ("us", "berlin", "Berlin", "NH", "150001", "44.46", "-71.18"),
    ("de", "berlin", "Berlin", "16", "3400000", "52.52", "13.40"),
    ("fr", "paris", "Paris", "11", "2100000", "48.85", "2.35"),
    ("cr", "san jose", "San José", "08", "", "9.93", "-84.08"),
    ("es", "san roque", "San Roque", "51", "n/a", "36.21", "-5.38"),
    ("bo", "la paz", "La Paz", "04", "nan", "-16.50", "-68.15"),
]

UTC = dt.timezone.utc


def _crawl(i, when, login, followers, location):
    return (i, when, login, "User", False, followers, 0, 0, 0, None, None, location, "2012-01-01 23:00:00")


# Crawls: account 1 grows past the dump twice (the later one wins), account 2
# has only a stale crawl, account 11 is new, and one row is delivered twice.
REFRESH_ROWS = [
    _crawl(1, dt.datetime(2021, 7, 20, 10, tzinfo=UTC), "a", 250, "Boston"),
    _crawl(1, dt.datetime(2021, 8, 1, 10, tzinfo=UTC), "a2", 300, None),
    _crawl(2, dt.datetime(2021, 7, 10, 10, tzinfo=UTC), "b", 50, "Berlin"),
    _crawl(11, dt.datetime(2021, 7, 25, 9, tzinfo=UTC), "k", 7, "Oslo"),
    _crawl(11, dt.datetime(2021, 7, 25, 9, tzinfo=UTC), "k", 7, "Oslo"),
    _crawl(6, dt.datetime(2021, 7, 18, 9, tzinfo=UTC), "f", 120, None),
]


def accounts_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ACCOUNT_ROWS, schemas.ACCOUNT)


def cities_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CITY_ROWS, schemas.GAZETTEER)


def refresh_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REFRESH_ROWS, schemas.REFRESH)
