"""Declared schemas of the three inputs.

Reading with a declared schema avoids an inference pass over the dump and
keeps nested-column pruning available to the Parquet reader.
"""

from pyspark.sql import types as T

REPO = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
])

COMMIT = T.StructType([
    T.StructField("generate_at", T.StringType()),
    T.StructField("commit_at", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("committer_id", T.LongType()),
])

# Profile fields shared by the dump and by later crawls, in stored order.
PROFILE_FIELDS = [
    T.StructField("login", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("is_suspicious", T.BooleanType()),
    T.StructField("followers", T.LongType()),
    T.StructField("following", T.LongType()),
    T.StructField("commits", T.LongType()),
    T.StructField("public_repos", T.LongType()),
    T.StructField("hirable", T.BooleanType()),
    T.StructField("bio", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("created_at", T.StringType()),
]
PROFILE_COLUMNS = [f.name for f in PROFILE_FIELDS]

ACCOUNT = T.StructType(
    [T.StructField("id", T.LongType())]
    + PROFILE_FIELDS
    + [
        T.StructField("repo_list", T.ArrayType(REPO)),
        T.StructField("commit_list", T.ArrayType(COMMIT)),
    ]
)
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT.fields]

REFRESH = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("crawled_at", T.TimestampType())]
    + PROFILE_FIELDS
)

# The gazetteer is read by position; these are the names given to columns 0..6.
GAZETTEER_COLUMNS = ["country", "city", "accent_city", "region", "population", "latitude", "longitude"]
GAZETTEER = T.StructType([T.StructField(c, T.StringType()) for c in GAZETTEER_COLUMNS])

MERGED_ACCOUNT = T.StructType(ACCOUNT.fields + [T.StructField("updated_at", T.TimestampType())])
