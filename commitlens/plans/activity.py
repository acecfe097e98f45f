"""When people commit: by hour, by weekday and month, and by age of the account.

Each account's commits sit in one row, so per-account work (extracting the
hour, clipping dates, computing day offsets) is done with array functions
before the dedup shuffle; only the reduced arrays travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens.functions.arrays import clip_tokens, count_elements, date_tokens, day_offsets, present_dates
from commitlens.functions.dates import (
    CURVE_END_DAY,
    ESTABLISHED_CUTOFF_DAY,
    FIRST_GIT_COMMIT_DAY,
    SNAPSHOT_DAY,
    date_of,
    iso_weekday,
)
from commitlens.functions.text import hour_of
from commitlens.operators.cohorts import signup_date, valid_users
from commitlens.session import new_run_id, work_path
from commitlens.sources.store import append_run, read_runs
from commitlens.sources.tables import read_accounts


def _hours() -> Column:
    return F.transform(F.col("commit_list.commit_at"), lambda s: hour_of(s))


def _hour_counts(users: DataFrame) -> DataFrame:
    return (users.select(F.explode("hours").alias("hour"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n_commits")))


def commit_hours(accounts: DataFrame) -> DataFrame:
    """Commits of valid users per hour text (characters 12-13 of commit_at), no date cleaning."""
    return _hour_counts(valid_users(accounts, _hours().alias("hours")))


def popular_commit_hours(accounts: DataFrame, threshold: int = 100) -> DataFrame:
    """Commits per hour text for valid users with strictly more than ``threshold`` followers."""
    users = valid_users(accounts, "followers", _hours().alias("hours"))
    return _hour_counts(users.where(F.col("followers") > threshold))


def activity_totals(accounts: DataFrame, threshold: int = 100) -> DataFrame:
    """All commits of valid users, and valid users with more than ``threshold`` followers."""
    users = valid_users(accounts, count_elements("commit_list").alias("n"), "followers")
    return users.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_commits"),
        F.count_if(F.col("followers") > threshold).cast("bigint").alias("n_popular_users"),
    )


def curve_users(accounts: DataFrame, threshold: int | None = None, cutoff: str = ESTABLISHED_CUTOFF_DAY,
                start: str = FIRST_GIT_COMMIT_DAY, end: str = CURVE_END_DAY, drop_empty: bool = True) -> DataFrame:
    """Users of an activity curve with the day offsets of their kept commits.

    Valid users signed up before ``cutoff`` (and with at least ``threshold``
    followers when given); a commit is kept when the date token of its
    generate_at lies in [start, end) as text and reads as a real date. Users
    left with no kept commit are dropped, unless ``drop_empty`` is false (then
    their offsets are empty and a consumer that explodes them ignores them).
    Offsets may be negative.
    """
    signup = signup_date("created_at")
    kept = clip_tokens(date_tokens(F.col("commit_list.generate_at")), start, end)
    extra = ["followers"] if threshold is not None else []
    users = valid_users(accounts, *extra, signup.alias("signup_date"), day_offsets(signup, kept).alias("offsets"))
    if threshold is not None:
        users = users.where(F.col("followers") >= threshold)
    users = users.where(F.col("signup_date") < F.to_date(F.lit(cutoff)))
    if drop_empty:
        users = users.where(F.size("offsets") > 0)
    return users.select("id", "signup_date", "offsets")


def _offsets_with_marker() -> Column:
    """A user's offsets plus one NULL that marks the user, when it kept any commit."""
    marker = F.when(F.size("offsets") > 0, F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.concat(F.col("offsets"), marker)


def curve_from_users(users: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Commits per day offset, with the cohort size on every row, in one pass.

    The NULL markers form one extra group whose count is the number of users;
    it is spread over the curve's rows with a window over the aggregated
    curve, which has at most one row per day offset (bounded by the calendar
    span of the commit window), and then dropped.
    """
    keys = by or []
    counts = (users.select(*keys, F.explode(_offsets_with_marker()).alias("commit_days_since"))
              .groupBy(*keys, "commit_days_since").agg(F.count(F.lit(1)).alias("n_commits")))
    size = F.max(F.when(F.col("commit_days_since").isNull(), F.col("n_commits"))).over(Window.partitionBy(*keys))
    return (counts.withColumn("n_users", size).where(F.col("commit_days_since").isNotNull())
            .select(*keys, F.col("commit_days_since").cast("int"), "n_commits", F.col("n_users").cast("bigint")))


def commit_curve(accounts: DataFrame) -> DataFrame:
    """Commits by days since sign-up for all established valid users."""
    return curve_from_users(curve_users(accounts, drop_empty=False))


def popular_commit_curve(accounts: DataFrame, threshold: int = 100) -> DataFrame:
    """Commits by days since sign-up for established valid users with >= ``threshold`` followers."""
    return curve_from_users(curve_users(accounts, threshold=threshold, drop_empty=False))


def commit_day_offsets(accounts: DataFrame) -> DataFrame:
    """Per user of the commit curve, the ascending offsets of every kept commit."""
    return curve_users(accounts).select("id", F.sort_array("offsets").alias("offsets"))


def commit_day_histograms(accounts: DataFrame) -> DataFrame:
    """Per user of the commit curve and offset, the number of kept commits."""
    users = curve_users(accounts)
    return (users.select("id", F.explode("offsets").alias("commit_days_since"))
            .groupBy("id", "commit_days_since").agg(F.count(F.lit(1)).alias("n_commits"))
            .select("id", F.col("commit_days_since").cast("int"), "n_commits"))


def signup_year_curves(accounts: DataFrame) -> DataFrame:
    """The all-users curve split by sign-up year, each year with its own cohort size."""
    users = curve_users(accounts, drop_empty=False).withColumn("signup_year", F.year("signup_date").cast("int"))
    return curve_from_users(users, by=["signup_year"])


def cohort_curve_comparison(curves: dict[str, DataFrame], min_days: int = 10, max_days: int = 365) -> DataFrame:
    """Average commits per user by offset for labelled curves, offsets in [min_days, max_days]."""
    rows = None
    for label, curve in curves.items():
        part = curve.select(F.lit(label).alias("cohort"), "commit_days_since", "n_commits", "n_users")
        rows = part if rows is None else rows.unionByName(part)
    return (rows.where(F.col("commit_days_since").between(min_days, max_days))
            .select("cohort", F.col("commit_days_since").cast("int"),
                    F.try_divide(F.col("n_commits"), F.col("n_users")).cast("double").alias("avg_commits")))


def _commit_dates(accounts: DataFrame) -> DataFrame:
    dates = F.transform(F.col("commit_list.generate_at"), lambda s: date_of(s))
    return valid_users(accounts, dates.alias("dates"))


def commit_weekdays(accounts: DataFrame) -> DataFrame:
    """Commits per ISO weekday (1 = Monday) of their date; unreadable dates skipped."""
    days = _commit_dates(accounts).select(F.explode("dates").alias("d")).where(F.col("d").isNotNull())
    return (days.groupBy(iso_weekday(F.col("d")).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_commits")))


def _in_git_era(d: Column) -> Column:
    return d.between(F.to_date(F.lit(FIRST_GIT_COMMIT_DAY)), F.to_date(F.lit(SNAPSHOT_DAY)))


def monthly_commit_volume(accounts: DataFrame) -> DataFrame:
    """Commits and committing users per month, from the first git commit to the snapshot day."""
    days = (_commit_dates(accounts).select("id", F.explode("dates").alias("d"))
            .where(_in_git_era(F.col("d"))))
    return (days.groupBy(F.trunc("d", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_commits"), F.count_distinct("id").alias("n_users")))


def commit_survival(accounts: DataFrame, threshold: int = 100, silence_days: int = 365) -> DataFrame:
    """Kaplan-Meier curve of how long users keep committing, for all and for popular users.

    A user's span runs from the first to the last commit date. Users whose last
    commit lies more than ``silence_days`` before the snapshot have stopped; the
    others count as at risk for as long as they have been seen. Users are
    counted per span first, so the windows see at most one row per day.
    """
    dates = F.filter(present_dates(F.col("commit_list.generate_at")), _in_git_era)
    users = (valid_users(accounts.withColumn("dates", dates), "followers",
                         F.array_min("dates").alias("first_day"), F.array_max("dates").alias("last_day"))
             .where(F.col("last_day").isNotNull()))
    everyone, popular = F.lit("all"), F.lit("popular")
    cohorts = F.when(F.col("followers") >= threshold, F.array(everyone, popular)).otherwise(F.array(everyone))
    stopped = F.datediff(F.to_date(F.lit(SNAPSHOT_DAY)), "last_day") > silence_days
    spans = (users.select(F.explode(cohorts).alias("cohort"), F.datediff("last_day", "first_day").alias("days"),
                          stopped.alias("stopped"))
             .groupBy("cohort", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("stopped").cast("bigint").alias("n_stopped")))
    at_risk = F.sum("n").over(Window.partitionBy("cohort").orderBy(F.desc("days")))
    so_far = Window.partitionBy("cohort").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("n_at_risk", at_risk).where(F.col("n_stopped") > 0)
            .select("cohort", "days", "n_at_risk", "n_stopped",
                    F.product(1 - F.col("n_stopped") / F.col("n_at_risk")).over(so_far).alias("survival")))


def approx_distinct_committers(accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Commits and approximately how many distinct committers per commit year.

    A HyperLogLog sketch per year keeps memory fixed however many committers
    there are; ``rsd`` is its relative standard deviation.
    """
    pairs = F.transform(F.col("commit_list"), lambda c: F.struct(
        date_of(c["generate_at"]).alias("d"), c["committer_id"].alias("committer_id")))
    users = valid_users(accounts, pairs.alias("pairs"))
    rows = (users.select(F.explode("pairs").alias("p"))
            .select("p.d", "p.committer_id").where(_in_git_era(F.col("d"))))
    return (rows.groupBy(F.year("d").cast("int").alias("commit_year"))
            .agg(F.count(F.lit(1)).alias("n_commits"),
                 F.approx_count_distinct("committer_id", rsd).cast("double").alias("approx_committers")))


def _longest_run(days: Column) -> Column:
    """(length, start) of the earliest longest run of consecutive days in a sorted distinct array."""
    start = F.struct(F.lit(0).alias("best"), F.lit(None).cast("date").alias("best_start"),
                     F.lit(0).alias("run"), F.lit(None).cast("date").alias("run_start"),
                     F.lit(None).cast("date").alias("prev"))

    def step(acc, d):
        continues = acc["prev"].isNotNull() & (F.datediff(d, acc["prev"]) == 1)
        run = F.when(continues, acc["run"] + 1).otherwise(F.lit(1))
        run_start = F.when(continues, acc["run_start"]).otherwise(d)
        better = run > acc["best"]
        return F.struct(F.when(better, run).otherwise(acc["best"]).alias("best"),
                        F.when(better, run_start).otherwise(acc["best_start"]).alias("best_start"),
                        run.alias("run"), run_start.alias("run_start"), d.alias("prev"))

    return F.aggregate(days, start, step)


def commit_streaks(accounts: DataFrame) -> DataFrame:
    """Each valid user's longest run of consecutive days with a commit (git era dates).

    Worked out inside each account row over its sorted distinct commit days,
    so a prolific user costs one row, not a window partition.
    """
    days = F.filter(F.transform(F.col("commit_list.generate_at"), lambda s: date_of(s)),
                    lambda d: _in_git_era(d))
    users = valid_users(accounts, F.sort_array(F.array_distinct(days)).alias("days"))
    runs = users.where(F.size("days") > 0).select("id", _longest_run(F.col("days")).alias("r"))
    return runs.select("id", F.col("r.best").cast("int").alias("longest_streak_days"),
                       F.col("r.best_start").alias("streak_start"))


# Jobs over a folder of input tables.

def _store(spark: SparkSession, store: str | None) -> str:
    return store or work_path(spark, "curve_runs")


def _archive(spark: SparkSession, curve: DataFrame, cohort: str, store: str | None) -> DataFrame:
    """Append a curve run to the store and return that run's rows as stored."""
    run_id = new_run_id()
    root = _store(spark, store)
    append_run(curve, root, cohort, run_id)
    return read_runs(spark, root, [run_id]).select("commit_days_since", "n_commits", "n_users")


def commit_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_hours(read_accounts(spark, data_dir))


def popular_commit_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_commit_hours(read_accounts(spark, data_dir))


def activity_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_totals(read_accounts(spark, data_dir))


def commit_curve_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Compute the all-users curve and append it to the run store under cohort 'all'."""
    return _archive(spark, commit_curve(read_accounts(spark, data_dir)), "all", store)


def popular_commit_curve_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Compute the popular-users curve and append it to the run store under cohort 'popular'."""
    return _archive(spark, popular_commit_curve(read_accounts(spark, data_dir)), "popular", store)


def commit_day_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_day_offsets(read_accounts(spark, data_dir))


def commit_day_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_day_histograms(read_accounts(spark, data_dir))


def signup_year_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_year_curves(read_accounts(spark, data_dir))


def cohort_curve_comparison_job(spark: SparkSession, data_dir: str, run_ids: dict[str, str] | None = None,
                                store: str | None = None) -> DataFrame:
    """Compare 'all' and 'popular'; a cohort with a run id is read from the run store."""
    accounts = read_accounts(spark, data_dir)
    run_ids = run_ids or {}
    computed = {"all": commit_curve, "popular": popular_commit_curve}
    curves = {}
    for cohort, build in computed.items():
        if cohort in run_ids:
            curves[cohort] = read_runs(spark, _store(spark, store), [run_ids[cohort]])
        else:
            curves[cohort] = build(accounts)
    return cohort_curve_comparison(curves)


def curve_run_archive_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run both curves once, append each to the store, and read both runs back."""
    accounts = read_accounts(spark, data_dir)
    root = _store(spark, store)
    run_ids = []
    for cohort, curve in (("all", commit_curve(accounts)), ("popular", popular_commit_curve(accounts))):
        run_id = new_run_id()
        append_run(curve, root, cohort, run_id)
        run_ids.append(run_id)
    return read_runs(spark, root, run_ids)


def commit_weekdays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_weekdays(read_accounts(spark, data_dir))


def monthly_commit_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_commit_volume(read_accounts(spark, data_dir))


def commit_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_survival(read_accounts(spark, data_dir))


def commit_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_streaks(read_accounts(spark, data_dir))


def approx_distinct_committers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_committers(read_accounts(spark, data_dir))


# Check SQL (DuckDB): what the tests expect.
_VALID = "SELECT DISTINCT ON (id) * FROM accounts WHERE type = 'User' AND is_suspicious = false"
_DAY = "try_strptime(regexp_extract({0}, '\\S+'), '%Y-%m-%d')::DATE"

COMMIT_HOURS_SQL = f"""
WITH c AS (SELECT unnest(commit_list) AS c FROM ({_VALID}))
SELECT substring(c.commit_at, 12, 2) AS hour, count(*)::BIGINT AS n_commits FROM c GROUP BY 1
"""

POPULAR_COMMIT_HOURS_SQL = f"""
WITH c AS (SELECT unnest(commit_list) AS c FROM ({_VALID}) WHERE followers > 100)
SELECT substring(c.commit_at, 12, 2) AS hour, count(*)::BIGINT AS n_commits FROM c GROUP BY 1
"""

ACTIVITY_TOTALS_SQL = f"""
SELECT coalesce(sum(coalesce(len(commit_list), 0)), 0)::BIGINT AS n_commits,
       count(*) FILTER (WHERE followers > 100)::BIGINT AS n_popular_users FROM ({_VALID})
"""

_CURVE_ROWS = """
WITH u AS (SELECT id, followers, {signup} AS signup FROM ({valid}) WHERE {signup} < DATE '2015-01-01' {extra}),
c AS (SELECT u.id, u.signup, regexp_extract(x.c.generate_at, '\\S+') AS tok
      FROM u JOIN (SELECT id, unnest(commit_list) AS c FROM ({valid})) x ON u.id = x.id),
k AS (SELECT id, signup, (try_strptime(tok, '%Y-%m-%d')::DATE - signup)::INTEGER AS off FROM c
      WHERE tok >= '2005-04-07' AND tok < '2018-01-01' AND try_strptime(tok, '%Y-%m-%d') IS NOT NULL)
"""


def _curve_sql(extra: str) -> str:
    rows = _CURVE_ROWS.format(signup=_DAY.format("created_at"), valid=_VALID, extra=extra)
    return rows + """
SELECT off AS commit_days_since, count(*)::BIGINT AS n_commits,
       (SELECT count(DISTINCT id) FROM k)::BIGINT AS n_users FROM k GROUP BY off
"""


COMMIT_CURVE_SQL = _curve_sql("")
POPULAR_COMMIT_CURVE_SQL = _curve_sql("AND followers >= 100")

COMMIT_DAY_OFFSETS_SQL = _CURVE_ROWS.format(signup=_DAY.format("created_at"), valid=_VALID, extra="") + """
SELECT id, list_sort(list(off)) AS offsets FROM k GROUP BY id
"""

COMMIT_DAY_HISTOGRAMS_SQL = _CURVE_ROWS.format(signup=_DAY.format("created_at"), valid=_VALID, extra="") + """
SELECT id, off AS commit_days_since, count(*)::BIGINT AS n_commits FROM k GROUP BY id, off
"""

SIGNUP_YEAR_CURVES_SQL = _CURVE_ROWS.format(signup=_DAY.format("created_at"), valid=_VALID, extra="") + """
, y AS (SELECT year(signup)::INTEGER AS signup_year, count(DISTINCT id)::BIGINT AS n_users FROM k GROUP BY 1)
SELECT year(k.signup)::INTEGER AS signup_year, k.off AS commit_days_since, count(*)::BIGINT AS n_commits,
       any_value(y.n_users) AS n_users
FROM k JOIN y ON year(k.signup) = y.signup_year GROUP BY 1, 2
"""

COHORT_CURVE_COMPARISON_SQL = (
    _CURVE_ROWS.format(signup=_DAY.format("created_at"), valid=_VALID, extra="")
    + ", p AS (SELECT k.* FROM k JOIN (SELECT id FROM (" + _VALID + ") WHERE followers >= 100) f ON k.id = f.id)"
    + """
SELECT 'all' AS cohort, off AS commit_days_since,
       (count(*) / (SELECT count(DISTINCT id) FROM k))::DOUBLE AS avg_commits
FROM k WHERE off BETWEEN 10 AND 365 GROUP BY off
UNION ALL
SELECT 'popular', off, (count(*) / (SELECT count(DISTINCT id) FROM p))::DOUBLE
FROM p WHERE off BETWEEN 10 AND 365 GROUP BY off
""")

COMMIT_WEEKDAYS_SQL = f"""
WITH c AS (SELECT {_DAY.format('c.generate_at')} AS d FROM (SELECT unnest(commit_list) AS c FROM ({_VALID})))
SELECT isodow(d)::INTEGER AS weekday, count(*)::BIGINT AS n_commits FROM c WHERE d IS NOT NULL GROUP BY 1
"""

MONTHLY_COMMIT_VOLUME_SQL = f"""
WITH c AS (SELECT id, {_DAY.format('c.generate_at')} AS d FROM (SELECT id, unnest(commit_list) AS c FROM ({_VALID})))
SELECT date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS n_commits, count(DISTINCT id)::BIGINT AS n_users
FROM c WHERE d BETWEEN DATE '2005-04-07' AND DATE '2021-07-17' GROUP BY 1
"""

COMMIT_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT id, {_DAY.format('c.generate_at')} AS day
           FROM (SELECT id, unnest(commit_list) AS c FROM ({_VALID}))),
k AS (SELECT id, day, day - (row_number() OVER (PARTITION BY id ORDER BY day))::INTEGER AS island
      FROM d WHERE day BETWEEN DATE '2005-04-07' AND DATE '2021-07-17'),
runs AS (SELECT id, min(day) AS start_day, count(*) AS len FROM k GROUP BY id, island)
SELECT id, len::INTEGER AS longest_streak_days, start_day AS streak_start
FROM runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY len DESC, start_day) = 1
"""

COMMIT_SURVIVAL_SQL = f"""
WITH c AS (SELECT id, followers, {_DAY.format('c.generate_at')} AS d
           FROM (SELECT id, followers, unnest(commit_list) AS c FROM ({_VALID}))),
u AS (SELECT id, any_value(followers) AS followers, max(d) - min(d) AS days, DATE '2021-07-17' - max(d) > 365 AS stopped
      FROM c WHERE d BETWEEN DATE '2005-04-07' AND DATE '2021-07-17' GROUP BY id),
m AS (SELECT 'all' AS cohort, days, stopped FROM u
      UNION ALL SELECT 'popular', days, stopped FROM u WHERE followers >= 100),
s AS (SELECT cohort, days, count(*) FILTER (WHERE stopped) AS n_stopped,
             sum(count(*)) OVER (PARTITION BY cohort ORDER BY days DESC) AS n_at_risk FROM m GROUP BY cohort, days)
SELECT cohort, days::INTEGER AS days, n_at_risk::BIGINT AS n_at_risk, n_stopped::BIGINT AS n_stopped,
       product(1 - n_stopped / n_at_risk) OVER (PARTITION BY cohort ORDER BY days) AS survival
FROM s WHERE n_stopped > 0
"""
