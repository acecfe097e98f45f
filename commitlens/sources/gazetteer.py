"""The world gazetteer: read by column position, and the country lookup document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.schemas import GAZETTEER_COLUMNS


def positional(df: DataFrame) -> DataFrame:
    """Name the first seven columns by position, whatever they were called."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(GAZETTEER_COLUMNS[i])
                       for i, c in enumerate(df.columns[:len(GAZETTEER_COLUMNS)])])


def scan_gazetteer(spark: SparkSession, path: str, fmt: str = "csv", encoding: str = "UTF-8") -> DataFrame:
    """Read the gazetteer by column position with no header handling.

    A CSV file is read without a header, so a header line is an ordinary row.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", "false").option("encoding", encoding)
               .option("escape", '"').csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
    return positional(raw)


def write_country_lookup(lookup: DataFrame, path: str) -> str:
    """Write ``(country, cities)`` rows as one JSON object {country: [city, ...]}.

    The document is one value by definition, so it is assembled in a single
    task; its size is that of the large-city list, not of the gazetteer.
    """
    doc = lookup.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("country", "cities")))).alias("value"))
    doc.coalesce(1).write.mode("error").text(path)
    return path


def read_country_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup document back as ``(country, cities)`` rows."""
    doc = spark.read.text(path)
    entries = doc.select(F.explode(F.from_json("value", "map<string,array<string>>")).alias("country", "cities"))
    return entries.select("country", "cities")
