"""Data-quality checks. Each returns its violations: no rows means a pass.

Violations are aggregated where they arise (per key value), so a check never
moves more than one row per offending value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(rows: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null values of `column` on two or more rows: table_name, column_name, key_value, n."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "n",
        )
    )


def count_nulls(rows: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: table_name, column_name, n_null = rows where `column` is null."""
    return rows.agg(F.count_if(F.col(column).isNull()).alias("n_null")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "n_null"
    )


def check_not_null(rows: DataFrame, table_name: str, column: str) -> DataFrame:
    """A row with the null count when `column` has nulls; no rows otherwise."""
    return count_nulls(rows, table_name, column).where(F.col("n_null") > 0)


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-null child keys with no equal parent key: column_name, key_value, n child rows.

    Child keys are counted before the anti join, so only distinct keys are shuffled.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("key_value")).distinct()
    return keys.join(parents, "key_value", "left_anti").select(
        F.lit(fk).alias("column_name"), "key_value", "n"
    )


def check_accepted_values(rows: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-null values outside `accepted` (exact comparison): column_name, value, n."""
    return (
        rows.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(column).alias("column_name"), "value", "n")
    )


def check_non_negative(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows where any of `columns` is below zero; nulls pass."""
    negative = F.lit(False)
    for c in columns:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return rows.where(negative).select(key, *columns)
