"""Column expressions for numeric values that may be null, NaN, infinite or unparsed strings.

Spark orders NaN above every other double, so a plain ``x > 40`` is true for NaN. The
predicates here are written as two-sided ranges, which exclude NaN and infinity and can still be
pushed down to a Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Decimal notation only. A plain cast would also accept "NaN", "1.5f" and hexadecimal strings.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def exceeds(value: Column | str, threshold: float) -> Column:
    """Return true if the value is finite and greater than ``threshold``."""
    value = as_column(value)
    return (value > float(threshold)) & (value < math.inf)


def is_finite(value: Column | str) -> Column:
    """Return true if the value is finite, or null if it is null."""
    return exceeds(value, -math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count, such as one from an unmatched row, with zero."""
    return coalesce(count, lit(0))
