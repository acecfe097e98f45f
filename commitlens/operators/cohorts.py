"""Choosing accounts: validity, distinct records and the follower cohorts.

Copies of an account record share their id and are identical, so any
projection that keeps ``id`` can be made distinct to count each record once.
Projecting first keeps the dedup shuffle narrow: a report that needs only a
count per account shuffles ``(id, count)``, not the whole nested record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.dates import ESTABLISHED_CUTOFF_DAY, date_of


def is_valid_user() -> Column:
    """Filter for genuine users: type exactly 'User' and flag false.

    A NULL type or flag makes the predicate NULL, which a filter drops. Kept
    as two plain comparisons so both reach the Parquet scan as pushed filters.
    """
    return (F.col("type") == F.lit("User")) & (F.col("is_suspicious") == F.lit(False))


def valid_user_flag() -> Column:
    """The same test as a non-NULL boolean column (false when either field is NULL)."""
    return F.coalesce(is_valid_user(), F.lit(False))


def distinct_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per account record for the given projection (which must keep ``id``)."""
    projected = df.select(*columns) if columns else df
    return projected.distinct()


def valid_users(accounts: DataFrame, *columns: Column | str) -> DataFrame:
    """Distinct valid users with ``id`` and the requested columns or expressions.

    The validity filter reaches the Parquet scan as pushed filters, and the
    projection happens before the dedup shuffle.
    """
    return distinct_records(accounts.where(is_valid_user()), "id", *columns)


def valid_user_profiles(accounts: DataFrame) -> DataFrame:
    """Valid users with their scalar profile columns unchanged."""
    return valid_users(accounts, "login", "followers", "following", "commits", "public_repos",
                       "hirable", "created_at")


def hirable_cohort(hirable: Column | str = "hirable") -> Column:
    """'hirable' for true, 'not_hirable' for NULL, NULL for an explicit false."""
    h = F.col(hirable) if isinstance(hirable, str) else hirable
    return F.when(h, F.lit("hirable")).when(h.isNull(), F.lit("not_hirable"))


def follower_condition(threshold: int = 100, inclusive: bool = True) -> Column:
    f = F.col("followers")
    return (f >= threshold) if inclusive else (f > threshold)


def popular(users: DataFrame, threshold: int = 100, inclusive: bool = True) -> DataFrame:
    """Users at (inclusive) or above the follower threshold; NULL never qualifies."""
    return users.where(follower_condition(threshold, inclusive))


def signup_date(created_at: Column | str = "created_at") -> Column:
    """Sign-up date: the first token of ``created_at`` read as year-month-day."""
    return date_of(created_at)


def established(users: DataFrame, cutoff: str = ESTABLISHED_CUTOFF_DAY) -> DataFrame:
    """Users whose sign-up date is a real date strictly before ``cutoff``."""
    return users.where(signup_date() < F.to_date(F.lit(cutoff)))


def follower_order(extra: Sequence[str] = ("login", "id")) -> list[Column]:
    """Most followed first, NULL followers last, then the tie-breakers ascending."""
    return [F.col("followers").desc_nulls_last()] + [F.col(c).asc() for c in extra]
