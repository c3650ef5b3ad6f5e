"""Timestamp and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def instant_from_text(text: Column) -> Column:
    """An ISO-8601 text such as `2024-12-28T15:00:00Z` as an instant; null when unreadable."""
    return text.try_cast("timestamp")


# A timestamp text that ends in an offset from UTC, such as `2024-12-28T15:00:00+02:00`.
OFFSET_TEXT = "T.*[+-][0-9]{2}:[0-9]{2}$"


def strict_wall_clock(text: Column, what: str) -> Column:
    """Timestamp text as the UTC wall clock without zone; text that is not a valid timestamp fails the job.

    Text with an offset is converted to UTC; text without one is UTC already.
    """
    shifted = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), text.try_cast("timestamp").cast("timestamp_ntz")
    )
    value = F.when(text.rlike(OFFSET_TEXT), shifted).otherwise(text.try_cast("timestamp_ntz"))
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a timestamp: "), text)),
    ).otherwise(value)


def strict_date(text: Column, what: str) -> Column:
    """`YYYY-MM-DD` text as a date; text that is not a valid date fails the job, null stays null."""
    value = text.try_cast("date")
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a date: "), text)),
    ).otherwise(value)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from `start` to `end`, floored: one hour early is -1, 47 hours is 1."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def quarter_label(day: Column) -> Column:
    """'Q1' for months 1-3 up to 'Q4' for months 10-12."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(day)
