"""Reading the corpus tables, and adding columns that whole texts are read for."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Java's pattern for one word; every character but space and the control white space belongs to words.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(column: str, parts: int):
    """The crc32 of an id as text, modulo ``parts``; rows without an id fall in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


def whole_row(docs: DataFrame):
    """All columns as one struct ``doc``, so that no column name can clash or be misread."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def with_columns_from(docs: DataFrame, column: str, results: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns ``results`` (a DDL string), which ``compute`` finds from batches of one column.

    Columns of ``docs`` named like a result are replaced.
    """
    added = StructType.fromDDL(results)
    docs = docs.drop(*added.names)

    def find(batches):
        for batch in batches:
            rows = batch.column("doc")
            yield pa.RecordBatch.from_arrays([rows, *compute(rows.field(column))], ["doc", *added.names])

    rows = docs.select(whole_row(docs))
    return rows.mapInArrow(find, StructType([*rows.schema, *added])).select("doc.*", *added.names)
