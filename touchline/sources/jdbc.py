"""Writing a table to a relational database and reading it back over JDBC.

Text columns are created wide enough for long payloads, and timestamps keep
microseconds where the database supports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None, properties: dict | None = None) -> None:
    """Replace `table` in the database at `url` with the rows of `df`."""
    writer = df.write.mode("overwrite").option("truncate", False)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read `table` from the database at `url`."""
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_roundtrip(df: DataFrame, url: str, table: str, column_types: str | None = None, properties: dict | None = None) -> DataFrame:
    """Write `df` to `table`, replacing it, and return the table read back."""
    write_jdbc(df, url, table, column_types, properties)
    return read_jdbc(df.sparkSession, url, table, properties)
