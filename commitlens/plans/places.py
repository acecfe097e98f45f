"""Where users are: the gazetteer, place keys and reports by resolved place.

A user's free-text location is reduced to a short key (one word, or two after
a common city prefix mined from the gazetteer), and a key that names a large
city is replaced by that city's country code. The resolution is done once per
user, before any repositories or commits are unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens.functions.arrays import count_elements
from commitlens.functions.text import (
    city_prefix,
    decimal_value,
    hour_of,
    location_key_from_tokens,
    location_tokens,
    strip_space,
)
from commitlens.operators.cohorts import valid_users
from commitlens.operators.joins import lookup_join
from commitlens.session import new_run_id, work_path
from commitlens.sources.gazetteer import read_country_lookup, write_country_lookup
from commitlens.sources.store import read_current, replace_table
from commitlens.sources.tables import read_accounts, read_world_cities

MIN_POPULATION = 150_000
PREFIX_COUNT = 50
MIN_PAIR_COUNT = 2
TOP_LANGUAGES = 3


# Gazetteer.

def population_value() -> Column:
    return decimal_value("population")


def is_header_row() -> Column:
    """A repeated header line of the gazetteer file."""
    return F.coalesce((F.col("country") == "Country") & (F.col("city") == "City"), F.lit(False))


def large_cities(cities: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Rows whose population reads as a finite number greater than ``min_population``."""
    return (cities.select("country", "city", population_value().alias("population_value"))
            .where(F.col("population_value") > min_population))


def country_city_lookup(cities: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Per country, its large cities sorted in byte order, repeats kept."""
    return (large_cities(cities, min_population).groupBy("country")
            .agg(F.sort_array(F.collect_list("city")).alias("cities")))


def city_country(cities: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """One row per large-city name with the country it resolves to (the smallest code)."""
    return (large_cities(cities, min_population).groupBy("city")
            .agg(F.min("country").alias("country")))


def ambiguous_city_names(cities: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Large-city names under two or more countries, with the country resolution picks."""
    names = (large_cities(cities, min_population).groupBy("city")
             .agg(F.sort_array(F.collect_set("country")).alias("countries")))
    return (names.where(F.size("countries") >= 2)
            .select("city", "countries", F.get("countries", 0).alias("chosen_country")))


def top_city_prefixes(cities: DataFrame, k: int = PREFIX_COUNT) -> DataFrame:
    """The k commonest first words (as written) of multi-word names, ties by prefix."""
    prefixes = cities.select(city_prefix("city").alias("prefix")).where(F.col("prefix").isNotNull())
    counts = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n_cities"))
    return counts.orderBy(F.col("n_cities").desc(), F.col("prefix").asc()).limit(k)


def city_prefix_vocabulary(cities: DataFrame) -> DataFrame:
    """Distinct lower-cased first words of multi-word names."""
    return (cities.select(F.lower(city_prefix("city")).alias("prefix"))
            .where(F.col("prefix").isNotNull()).distinct())


def gazetteer_quality(cities: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Counts of the gazetteer's defects: headers, repeats and unusable populations."""
    missing = F.col("population").isNull() | (strip_space("population") == "")
    value = population_value()
    row = F.struct(*[F.col(c) for c in cities.columns])
    return cities.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_header_row()).cast("bigint").alias("n_header_rows"),
        (F.count(F.lit(1)) - F.count_distinct(row)).cast("bigint").alias("n_repeated"),
        F.count_if(missing).cast("bigint").alias("n_population_missing"),
        F.count_if(~missing & value.isNull()).cast("bigint").alias("n_population_bad"),
        F.count_if(value > min_population).cast("bigint").alias("n_large"),
    )


def typed_gazetteer(cities: DataFrame) -> DataFrame:
    """Header rows dropped; typed population and coordinates added, text kept as is."""
    return cities.where(~is_header_row()).select(
        "country", "city", "accent_city", "region", "population",
        population_value().alias("population_value"),
        decimal_value("latitude").alias("lat"), decimal_value("longitude").alias("lon"))


# Place keys and resolution.

def with_location_key(users: DataFrame, cities: DataFrame, k: int = PREFIX_COUNT) -> DataFrame:
    """Add ``location_key`` from ``location`` using the k commonest city prefixes.

    The prefix table has at most k rows, so it is broadcast.
    """
    prefixes = top_city_prefixes(cities, k).select(
        F.col("prefix").alias("_cl_first"), F.lit(True).alias("_cl_prefix"))
    tokens = location_tokens("location")
    keyed = users.withColumn("_cl_tokens", tokens).withColumn("_cl_first", F.get("_cl_tokens", 0))
    joined = keyed.join(F.broadcast(prefixes), "_cl_first", "left")
    key = location_key_from_tokens(F.col("_cl_tokens"), F.coalesce(F.col("_cl_prefix"), F.lit(False)))
    return joined.withColumn("location_key", key).drop("_cl_tokens", "_cl_first", "_cl_prefix")


def with_place(keyed: DataFrame, cities: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Add ``place``: the country of a large city named exactly by the key, else the key.

    Also adds ``resolved`` (whether a city matched). The city table has one row
    per name, so the join never multiplies users.
    """
    dim = city_country(cities, min_population).select(
        F.col("city").alias("location_key"), F.col("country").alias("_cl_country"))
    joined = lookup_join(keyed, dim, "location_key", "left")
    return (joined.withColumn("resolved", F.col("_cl_country").isNotNull())
            .withColumn("place", F.coalesce(F.col("_cl_country"), F.col("location_key")))
            .drop("_cl_country"))


def user_places(accounts: DataFrame, cities: DataFrame, *columns: Column | str) -> DataFrame:
    """Distinct valid users with a location, their key, place and the requested columns."""
    users = valid_users(accounts, "location", *columns).where(F.col("location").isNotNull())
    return with_place(with_location_key(users, cities), cities)


def location_keys(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Each valid user's location reduced to a short place key."""
    users = valid_users(accounts, "location").where(F.col("location").isNotNull())
    return with_location_key(users, cities).select("id", "location", "location_key")


def location_places(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Each valid user's place key, replaced by a country code when it names a large city."""
    return user_places(accounts, cities).select("id", "location_key", "place")


def unresolved_locations(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Keys matching no large city, with how many users give each."""
    places = user_places(accounts, cities)
    return (places.where(~F.col("resolved")).groupBy("location_key")
            .agg(F.count(F.lit(1)).alias("n_users")))


def _place_languages(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    users = user_places(accounts, cities, F.col("repo_list.language").alias("languages"))
    return (users.select("place", F.explode("languages").alias("language"))
            .where(F.col("language").isNotNull())
            .groupBy("place", "language").agg(F.count(F.lit(1)).alias("n_repos")))


def location_languages(accounts: DataFrame, cities: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Repositories per (resolved place, language), pairs seen at least ``min_count`` times."""
    counts = _place_languages(accounts, cities).where(F.col("n_repos") >= min_count)
    return counts.select(F.col("place").alias("location"), "language", "n_repos")


def top_languages_per_location(accounts: DataFrame, cities: DataFrame, n: int = TOP_LANGUAGES) -> DataFrame:
    """The n most used languages per location of ``location_languages``, ties by language.

    A rank filter over ``row_number`` lets Spark keep only the top rows per
    location on each side of the shuffle.
    """
    pairs = location_languages(accounts, cities)
    order = Window.partitionBy("location").orderBy(F.col("n_repos").desc(), F.col("language").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("location", "language", "n_repos", F.col("rank").cast("int"))


def place_language_share(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Share of each language among a place's repositories (languages per place are few)."""
    counts = _place_languages(accounts, cities)
    total = F.sum("n_repos").over(Window.partitionBy("place"))
    return counts.select("place", "language", "n_repos", (F.col("n_repos") / total).cast("double").alias("share"))


def place_profile_stats(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Users, average followers, hirable users and listed commits per place."""
    users = user_places(accounts, cities, "followers", "hirable",
                        count_elements("commit_list").alias("n_commit_records"))
    return users.groupBy("place").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("followers").cast("double").alias("avg_followers"),
        F.count_if(F.col("hirable")).cast("bigint").alias("n_hirable"),
        F.sum("n_commit_records").cast("bigint").alias("n_commit_records"),
    )


def commit_hours_by_place(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Commits per hour text for each place (no date cleaning)."""
    hours = F.transform(F.col("commit_list.commit_at"), lambda s: hour_of(s))
    users = user_places(accounts, cities, hours.alias("hours"))
    return (users.select("place", F.explode("hours").alias("hour"))
            .groupBy("place", "hour").agg(F.count(F.lit(1)).alias("n_commits")))


# Jobs over a folder of input tables.

def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_accounts(spark, data_dir), read_world_cities(spark, data_dir)


def large_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_cities(read_world_cities(spark, data_dir))


def country_city_lookup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the lookup, save it as one JSON document, and read the document back."""
    out = out_dir or work_path(spark, "country_city_lookup", new_run_id())
    write_country_lookup(country_city_lookup(read_world_cities(spark, data_dir)), out)
    return read_country_lookup(spark, out)


def ambiguous_city_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous_city_names(read_world_cities(spark, data_dir))


def top_city_prefixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_city_prefixes(read_world_cities(spark, data_dir))


def city_prefix_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_prefix_vocabulary(read_world_cities(spark, data_dir))


def gazetteer_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gazetteer_quality(read_world_cities(spark, data_dir))


def gazetteer_ingest_job(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Type the gazetteer (read by position) and write it as a new table version."""
    root = table_root or work_path(spark, "gazetteer")
    replace_table(typed_gazetteer(read_world_cities(spark, data_dir)), root, new_run_id())
    return read_current(spark, root)


def location_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_keys(*_both(spark, data_dir))


def location_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_places(*_both(spark, data_dir))


def unresolved_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unresolved_locations(*_both(spark, data_dir))


def location_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_languages(*_both(spark, data_dir))


def top_languages_per_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_languages_per_location(*_both(spark, data_dir))


def place_language_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_language_share(*_both(spark, data_dir))


def place_profile_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_profile_stats(*_both(spark, data_dir))


def commit_hours_by_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_hours_by_place(*_both(spark, data_dir))


# Check SQL (DuckDB): what the tests expect.
_VALID = "SELECT DISTINCT ON (id) * FROM accounts WHERE type = 'User' AND is_suspicious = false"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_POP = (f"CASE WHEN regexp_matches(trim(population), '{_NUM}') "
        f"THEN TRY_CAST(trim(population) AS DOUBLE) END")
# Building blocks of the SQL for other reports that resolve places.
POPULATION_VALUE_SQL = _POP

LARGE_CITIES_SQL = f"""
SELECT country, city, {_POP} AS population_value FROM world_cities WHERE {_POP} > 150000
"""

COUNTRY_CITY_LOOKUP_SQL = f"""
SELECT country, list_sort(list(city)) AS cities FROM world_cities WHERE {_POP} > 150000 GROUP BY country
"""

AMBIGUOUS_CITY_NAMES_SQL = f"""
SELECT city, list_sort(list(DISTINCT country)) AS countries, min(country) AS chosen_country
FROM world_cities WHERE {_POP} > 150000 GROUP BY city HAVING count(DISTINCT country) >= 2
"""

_PREFIX = "CASE WHEN len(regexp_extract_all(city, '\\S+')) > 1 THEN regexp_extract_all(city, '\\S+')[1] END"

TOP_CITY_PREFIXES_SQL = f"""
SELECT prefix, count(*)::BIGINT AS n_cities FROM (SELECT {_PREFIX} AS prefix FROM world_cities)
WHERE prefix IS NOT NULL GROUP BY prefix ORDER BY n_cities DESC, prefix LIMIT 50
"""

CITY_PREFIX_VOCABULARY_SQL = f"""
SELECT DISTINCT lower({_PREFIX}) AS prefix FROM world_cities WHERE {_PREFIX} IS NOT NULL
"""

GAZETTEER_QUALITY_SQL = f"""
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE country = 'Country' AND city = 'City')::BIGINT AS n_header_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM world_cities)))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE population IS NULL OR trim(population) = '')::BIGINT AS n_population_missing,
       count(*) FILTER (WHERE NOT (population IS NULL OR trim(population) = '') AND ({_POP}) IS NULL)::BIGINT
         AS n_population_bad,
       count(*) FILTER (WHERE {_POP} > 150000)::BIGINT AS n_large
FROM world_cities
"""

GAZETTEER_INGEST_SQL = f"""
SELECT country, city, accent_city, region, population, {_POP} AS population_value,
       CASE WHEN regexp_matches(trim(latitude), '{_NUM}') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(trim(longitude), '{_NUM}') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
FROM world_cities WHERE NOT coalesce(country = 'Country' AND city = 'City', false)
"""

_PLACES = f"""
WITH prefixes AS ({TOP_CITY_PREFIXES_SQL}),
dim AS (SELECT city, min(country) AS country FROM world_cities WHERE {_POP} > 150000 GROUP BY city),
u AS (SELECT *, string_split_regex(lower(location), ', | |_|-|!') AS tok FROM ({_VALID}) WHERE location IS NOT NULL),
k AS (SELECT u.*, CASE WHEN len(tok) > 1 AND tok[1] IN (SELECT prefix FROM prefixes)
                       THEN array_to_string(regexp_extract_all(tok[1] || ' ' || tok[2], '[a-zA-Z0-9]+'), ' ')
                       ELSE tok[1] END AS location_key FROM u),
p AS (SELECT k.*, coalesce(dim.country, k.location_key) AS place, dim.country IS NOT NULL AS resolved
      FROM k LEFT JOIN dim ON k.location_key = dim.city)
"""

LOCATION_KEYS_SQL = _PLACES + "SELECT id, location, location_key FROM k"
LOCATION_PLACES_SQL = _PLACES + "SELECT id, location_key, place FROM p"
UNRESOLVED_LOCATIONS_SQL = _PLACES + """
SELECT location_key, count(*)::BIGINT AS n_users FROM p WHERE NOT resolved GROUP BY 1
"""
_PAIRS = _PLACES + """, pl AS (
  SELECT place, r.language AS language, count(*)::BIGINT AS n_repos
  FROM (SELECT place, unnest(repo_list) AS r FROM p) WHERE r.language IS NOT NULL GROUP BY 1, 2)
"""
LOCATION_LANGUAGES_SQL = _PAIRS + "SELECT place AS location, language, n_repos FROM pl WHERE n_repos >= 2"
TOP_LANGUAGES_PER_LOCATION_SQL = _PAIRS + """
SELECT location, language, n_repos, rank::INTEGER AS rank FROM (
  SELECT place AS location, language, n_repos,
         row_number() OVER (PARTITION BY place ORDER BY n_repos DESC, language) AS rank
  FROM pl WHERE n_repos >= 2) WHERE rank <= 3
"""
PLACE_LANGUAGE_SHARE_SQL = _PAIRS + """
SELECT place, language, n_repos, (n_repos / sum(n_repos) OVER (PARTITION BY place))::DOUBLE AS share FROM pl
"""
PLACE_PROFILE_STATS_SQL = _PLACES + """
SELECT place, count(*)::BIGINT AS n_users, avg(followers)::DOUBLE AS avg_followers,
       count(*) FILTER (WHERE hirable)::BIGINT AS n_hirable,
       sum(coalesce(len(commit_list), 0))::BIGINT AS n_commit_records FROM p GROUP BY place
"""
COMMIT_HOURS_BY_PLACE_SQL = _PLACES + """
SELECT place, substring(c.commit_at, 12, 2) AS hour, count(*)::BIGINT AS n_commits
FROM (SELECT place, unnest(commit_list) AS c FROM p) GROUP BY 1, 2
"""
