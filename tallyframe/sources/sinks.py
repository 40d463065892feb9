"""Publishing models: temporary views, stored tables and dashboard CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model lazily under ``name``; readers recompute it from its inputs."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, target: str) -> DataFrame:
    """Store a model as Parquet at ``target``, replacing any earlier version, and read it back.

    Overwriting makes a rerun (after a stop or on the same input) leave exactly
    one copy of the rows.
    """
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def publish_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store a model at ``path`` as the catalog table ``name``, replacing any earlier version."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def _format_field(c: str, dtype: T.DataType, decimals: int | None) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("TRUE")).when(~col, F.lit("FALSE"))
    if isinstance(dtype, T.DecimalType):
        return col.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Plain decimal numeral without exponent, e.g. 0.2 or 0.0128.
        scale = 10 if decimals is None else decimals
        as_dec = col.cast(f"decimal(38,{scale})").cast("string")
        if decimals is None:
            trimmed = F.regexp_replace(F.regexp_replace(as_dec, r"0+$", ""), r"\.$", ".0")
            return F.when(col.isNotNull(), trimmed)
        return as_dec
    return col.cast("string")


def export_csv(
    df: DataFrame,
    path: str,
    decimals: dict[str, int] | None = None,
) -> str:
    """Write ``df`` as one UTF-8 CSV file with an upper-case header, and return the folder.

    Booleans are written ``TRUE``/``FALSE``, decimals with their scale, doubles
    as plain numerals (or with a fixed number of ``decimals`` per column), null
    as an empty unquoted field; fields holding a comma, quote or line break are
    quoted with inner quotes doubled.
    """
    decimals = decimals or {}
    fields = [
        _format_field(f.name, f.dataType, decimals.get(f.name)).alias(f.name.upper())
        for f in df.schema.fields
    ]
    (
        # One output file: gather the (aggregate-sized) rows with a small shuffle so the
        # stages that build them keep their parallelism.
        df.select(*fields)
        .repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back with every column as text (empty unquoted fields are null)."""
    from tallyframe.sources.tables import NO_NULL_TEXT

    return (
        spark.read.option("header", True)
        .option("nullValue", NO_NULL_TEXT)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
