"""Column -> Column building blocks, all built-in Spark expressions."""

from commitlens.functions.arrays import (
    array_difference,
    clip_tokens,
    contains_value,
    count_elements,
    date_tokens,
    day_histogram,
    day_offsets,
    distinct_present,
    nested_field,
    present_dates,
    sum_present,
)
from commitlens.functions.dates import (
    CURVE_END_DAY,
    DUMP_TIME,
    ESTABLISHED_CUTOFF_DAY,
    FIRST_GIT_COMMIT_DAY,
    SNAPSHOT_DAY,
    date_of,
    date_token,
    days_between,
    dump_time,
    iso_weekday,
    parse_day,
)
from commitlens.functions.text import (
    bucketize,
    city_prefix,
    decimal_value,
    hour_of,
    location_key,
    location_key_from_tokens,
    location_tokens,
    name_words,
    strip_space,
    text_length,
    two_word_key,
)

__all__ = [
    "CURVE_END_DAY", "DUMP_TIME", "ESTABLISHED_CUTOFF_DAY", "FIRST_GIT_COMMIT_DAY", "SNAPSHOT_DAY",
    "array_difference", "bucketize", "city_prefix", "clip_tokens", "contains_value", "count_elements",
    "date_of", "date_token", "date_tokens", "day_histogram", "day_offsets", "days_between", "decimal_value",
    "distinct_present", "dump_time", "hour_of", "iso_weekday", "location_key", "location_key_from_tokens",
    "location_tokens", "name_words", "nested_field", "parse_day", "present_dates", "strip_space",
    "sum_present", "text_length", "two_word_key",
]
