"""Scans of the raw inputs: Parquet tables and the CSV exports of the survey platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.plans.schema import STAGED_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` (splits follow its files and row groups)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """The files at ``path`` with their length and time of change; their content is not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def scan_responses(spark: SparkSession, source: str) -> DataFrame:
    """Scan the raw answer table: a Parquet path, or a table name known to the catalog."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def responses_csv_schema() -> T.StructType:
    """Raw answer export schema: the respondent id as bigint, every answer as text."""
    return T.StructType(
        [
            T.StructField(raw, T.LongType() if kind == "id" else T.StringType(), True)
            for raw, _, kind in STAGED_COLUMNS
        ]
    )


# The reader's null marker: an unquoted empty field is null, while a quoted
# empty field ("") stays an empty string; NUL never occurs in exported text.
NO_NULL_TEXT = "\u0000"


def _csv_reader(spark: SparkSession):
    # Quoted fields may hold separators, doubled quotes and line breaks; only an
    # unquoted empty field is null (missing markers such as NA are cleaned later).
    return (
        spark.read.option("header", True)
        .option("nullValue", NO_NULL_TEXT)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )


def load_responses_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Load the answer export CSV as text columns (no type inference).

    Multi-line CSV files cannot be split between tasks, so large exports should
    be converted to Parquet once and scanned from there.
    """
    return _csv_reader(spark).schema(schema or responses_csv_schema()).csv(path)


QUESTION_METADATA_COLUMNS = (
    "column_name",
    "qid",
    "question_type",
    "question_text",
    "item_code",
    "column_position",
)


def load_question_metadata(
    spark: SparkSession, path: str, columns: tuple[str, ...] = QUESTION_METADATA_COLUMNS
) -> DataFrame:
    """Load the question metadata CSV with every field as text; empty unquoted fields are null."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return _csv_reader(spark).schema(schema).csv(path).select(*columns)
