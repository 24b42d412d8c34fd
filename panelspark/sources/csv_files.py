"""CSV files that read back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8, comma-separated, header line, quoting where needed; nulls are
    empty fields and empty strings are quoted so they read back as ''."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


#: Marker the CSV parser returns for an unquoted empty field, so that such a
#: field reads as null while a quoted "" reads as an empty string.
_EMPTY_FIELD = "\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by :func:`write_csv` back under a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
