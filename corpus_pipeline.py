"""Turning a raw document table into a training mix, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written
as Parquet and read again as the next stage's documents, so a lost executor or
a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm import decontamination, language_id, mixing, simhash_dedup, suffix_dedup
from commitlens.llm.tables import read_table
from commitlens.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are far from every language of the corpus or have no letter."""
    return language_id.drop_rejected(docs, language_id.fit(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash_dedup.keep_one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first place of passages of 40 words and more; a column ``n_chars`` follows the text."""
    cut = suffix_dedup.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut.select([F.col(f"`{c}`") for c in docs.columns])


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_leaking(docs, read_table(spark, data_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the final mix, with the number of times each is to be read."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-copy removal", one_of_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_leaks),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
