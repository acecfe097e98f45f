"""The account dump as JSON Lines part files: scanning, sampling and ingest.

The dump is read with its declared schema, never inferred. Records whose
fields do not fit the declared types are not silently nulled: they are sent
to a quarantine with their raw text and a reason, and the clean records are
written once as a columnar table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens import schemas
from commitlens.sources.store import read_current, replace_table
from commitlens.sources.tables import table_path

CORRUPT = "_corrupt_record"


def scan_accounts_json(spark: SparkSession, path: str, infer: bool = False,
                       mode: str = "FAILFAST", path_glob: str | None = None) -> DataFrame:
    """Read a folder (or glob) of JSON Lines account records.

    ``FAILFAST`` makes a record that does not fit the declared schema an error
    instead of a row of NULLs; ``infer=True`` scans the data to guess a schema.
    """
    reader = spark.read.option("mode", mode)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if not infer:
        reader = reader.schema(schemas.ACCOUNT)
    return reader.json(path)


def dump_part_sample(spark: SparkSession, path: str, part_glob: str = "part-00000*") -> DataFrame:
    """One part file, or a pattern of part files, of the dump as a quick sample."""
    return scan_accounts_json(spark, path, path_glob=part_glob)


def dump_lines_sample(lines: DataFrame, parts: str | None = None) -> DataFrame:
    """Records of some part files of a dump kept as ``(part_file, line_no, line)``, damaged lines included.

    ``parts`` is a LIKE pattern of part file names; the first part file by
    default. A line that isn't a fitting record keeps its text in
    ``damaged_line``, and whatever fields could be read. Blank lines are left out.
    """
    chosen = F.col("part_file").like(parts) if parts else F.col("part_file") == lines.agg(F.min("part_file")).scalar()
    record = F.from_json("line", T.StructType([*schemas.ACCOUNT.fields, T.StructField(CORRUPT, T.StringType())]),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return (lines.where(chosen & (F.trim("line") != "")).select("part_file", "line_no", record.alias("r"))
            .select("part_file", "line_no", *[f"r.{c}" for c in schemas.ACCOUNT_COLUMNS], F.col(f"r.{CORRUPT}").alias("damaged_line")))


def dump_part_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first part file of the stored dump lines."""
    return dump_lines_sample(spark.read.parquet(table_path(data_dir, "dump_lines")))


def _field_mismatch_reason() -> F.Column:
    """Names of the top-level fields present in the raw text but unreadable as declared."""
    checks = []
    for field in schemas.ACCOUNT.fields:
        raw = F.get_json_object(F.col(CORRUPT), f"$.{field.name}")
        bad = raw.isNotNull() & F.col(field.name).isNull()
        checks.append(F.when(bad, F.lit(field.name)))
    names = F.array_compact(F.array(*checks))
    is_json = F.from_json(F.col(CORRUPT), "map<string,string>").isNotNull()
    return (F.when(~F.coalesce(is_json, F.lit(False)), F.lit("malformed JSON"))
            .when(F.size(names) > 0, F.concat(F.lit("type mismatch: "), F.array_join(names, ", ")))
            .otherwise(F.lit("does not fit the declared schema")))


def split_dump(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the dump into (clean records, quarantined records with raw text and reason)."""
    with_corrupt = T.StructType(schemas.ACCOUNT.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    clean = parsed.where(F.col(CORRUPT).isNull()).select(*schemas.ACCOUNT_COLUMNS)
    quarantine = parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("raw"), _field_mismatch_reason().alias("reason"))
    return clean, quarantine


def ingest_account_dump(spark: SparkSession, path: str, table_root: str, run_id: str) -> DataFrame:
    """Load the JSON dump, quarantine bad records, collapse copies, write the clean table.

    The clean table and the quarantine are written as new committed versions
    under ``table_root``; a rerun with the same input writes the same rows
    and readers only ever see complete versions. Returns the committed table.
    """
    clean, quarantine = split_dump(spark, path)
    # Identical copies collapse; the full-row distinct keeps exactly the distinct records.
    replace_table(clean.distinct(), f"{table_root}/accounts", run_id)
    replace_table(quarantine, f"{table_root}/quarantine", run_id)
    return read_current(spark, f"{table_root}/accounts")
