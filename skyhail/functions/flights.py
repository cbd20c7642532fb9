"""Column expressions for flight delays and route keys.

The two delay definitions differ at exactly 40 minutes: reports count *long delays* of more than
40 minutes, while the *delay class* used as the model label includes 40.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from skyhail.functions.numbers import as_column, exceeds

DELAY_THRESHOLD_MINUTES = 40.0

# Delay class labels.
ON_TIME = 0.0
DELAYED = 1.0


def is_long_delay(
    delay: Column | str, minutes: float = DELAY_THRESHOLD_MINUTES
) -> Column:
    """Return true if the delay is finite and greater than ``minutes``."""
    return exceeds(delay, minutes)


def has_delay_class(delay: Column | str) -> Column:
    """Return true if the delay is finite and non-negative."""
    delay = as_column(delay)
    return (delay >= 0.0) & (delay < math.inf)


def delay_class(
    delay: Column | str, minutes: float = DELAY_THRESHOLD_MINUTES
) -> Column:
    """Label a delay 1.0 if at least ``minutes``, else 0.0; null if negative or non-finite."""
    delay = as_column(delay)
    return when(has_delay_class(delay), (delay >= float(minutes)).cast("double"))


def known_class(value: Column | str) -> Column:
    """Return the value if it is a valid class label, otherwise null."""
    value = as_column(value)
    return when(value == ON_TIME, ON_TIME).when(value == DELAYED, DELAYED)


def route_key(origin: Column | str = "origin", dest: Column | str = "dest") -> Column:
    """Return the ``origin_dest`` route key, or null if either airport code is null."""
    return concat(origin, lit("_"), dest)
