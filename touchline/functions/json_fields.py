"""Reading JSON leaves that were parsed as text.

Payload fields are always parsed with string leaves and converted afterwards:
a JSON number and a JSON string holding the same digits must give the same
integer, while fractions, other text and objects must give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as text: an optional minus sign followed by digits, and no line break after them.
INTEGER_TEXT = "^-?[0-9]+$(?![^0-9])"


def int_from_text(text: Column, data_type: str = "bigint") -> Column:
    """Integer value of a text leaf, or null when it is not an integer.

    Out-of-range values also give null, since ``try_cast`` does not fail. The text stands in the
    expression once, since Spark would parse a payload again for each further time.
    """
    return F.regexp_extract(text, INTEGER_TEXT, 0).try_cast(data_type)


def strict_int_from_text(text: Column, what: str, data_type: str = "bigint") -> Column:
    """Integer value of a text leaf; a present value that is not an integer fails the job."""
    value = int_from_text(text, data_type)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), text)),
    ).otherwise(value)


def top_level_texts(payload: str, *names: str) -> Column:
    """Several top-level fields of a JSON object as text, from one parse of it.

    A generator: Spark neither splits it into one parse per field nor copies it into
    filters pushed below it. Nested objects come back as their JSON text, to be read
    further with a small `from_json`.
    """
    return F.json_tuple(F.col(payload), *names).alias(*names)
