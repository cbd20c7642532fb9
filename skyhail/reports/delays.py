"""Departure delay reports. NaN and infinite values are treated as missing throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)

from skyhail.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    DELAYED,
    ON_TIME,
    delay_class,
    is_long_delay,
    route_key,
)
from skyhail.functions.numbers import finite_or_null, is_finite
from skyhail.operators.breakdowns import aggregate_by_dimension
from skyhail.operators.ordering import add_descending_rank, get_top_n

DIMENSIONS = ("carrier", "origin", "dest", "route", "dofw", "crsdephour")
MEASURE_COLUMNS = ("dist", "depdelay", "arrdelay", "crselapsedtime")

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def delay_aggregates(*names: str) -> list[Column]:
    """Return the requested departure delay aggregate expressions, aliased by name."""
    definitions = {
        "flight_count": lambda: count("*"),
        "measured": lambda: count(finite_or_null("depdelay")),
        "avg_depdelay": lambda: avg(finite_or_null("depdelay")),
        "over_40": lambda: count_if(is_long_delay("depdelay")),
        "delayed": lambda: count_if(delay_class("depdelay") == DELAYED),
        "not_delayed": lambda: count_if(delay_class("depdelay") == ON_TIME),
    }
    return [definitions[name]().alias(name) for name in names]


def summarize_by_dimension(flights: DataFrame) -> DataFrame:
    """Compute counts and mean delay overall and by carrier, airport, route, weekday and hour."""
    aggregates = delay_aggregates(
        "flight_count", "avg_depdelay", "over_40", "delayed", "not_delayed"
    )
    return aggregate_by_dimension(
        flights.withColumn("route", route_key()), DIMENSIONS, aggregates
    )


def by_carrier(flights: DataFrame) -> DataFrame:
    """Aggregate flights and delays by carrier, ranked by number of long delays."""
    aggregates = delay_aggregates("flight_count", "avg_depdelay", "over_40", "delayed")
    return add_descending_rank(
        flights.groupBy("carrier").agg(*aggregates), "over_40", "over_40_rank"
    )


def summarize_by_weekday(flights: DataFrame) -> DataFrame:
    """Aggregate delays by weekday, ranked by mean delay."""
    aggregates = delay_aggregates("avg_depdelay", "over_40", "delayed")
    return add_descending_rank(
        flights.groupBy("dofw").agg(*aggregates), "avg_depdelay", "avg_rank"
    )


def by_hour(flights: DataFrame) -> DataFrame:
    """Aggregate delays by scheduled departure hour. Hour 24 is not normalized to 0."""
    aggregates = delay_aggregates("measured", "avg_depdelay", "over_40", "delayed")
    return flights.groupBy("crsdephour").agg(*aggregates)


def top_groups_by_delay_count(
    flights: DataFrame,
    group_key: Column | str,
    n: int,
    minutes: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return the top ``n`` groups by number of delays over ``minutes``, named like ``over_40``."""
    delayed_df = flights.where(is_long_delay("depdelay", minutes))
    count_column = f"over_{minutes:.0f}"
    return get_top_n(
        delayed_df.groupBy(group_key).agg(count("*").alias(count_column)),
        n,
        count_column,
    )


def most_delayed_destinations(flights: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` destinations by number of long delays."""
    return top_groups_by_delay_count(flights, "dest", n)


def most_delayed_routes(
    flights: DataFrame, n: int = 5, minutes: float = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Return the top ``n`` routes by number of long delays."""
    return top_groups_by_delay_count(
        flights, route_key().alias("orig_dest"), n, minutes
    )


def longest_delays(flights: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` longest departure delays over 40 minutes."""
    delayed_df = flights.where(is_long_delay("depdelay")).withColumn(
        "dist", finite_or_null("dist")
    )
    report_df = delayed_df.select(
        "carrier", "origin", "dest", "depdelay", "crsdephour", "dist", "dofw"
    )
    return get_top_n(report_df, n, "depdelay")


def count_by_delay_class(
    flights: DataFrame, *keys: str, minutes: float = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Count flights by ``keys`` and delay class, including the null class."""
    grouped = flights.groupBy(*keys, delay_class("depdelay", minutes).alias("delayed"))
    return grouped.agg(*delay_aggregates("flight_count"))


def with_labels(flights: DataFrame) -> DataFrame:
    """Return each flight's id, route key, and departure and arrival delay labels."""
    return flights.select(
        "_id",
        route_key().alias("orig_dest"),
        delay_class("depdelay").alias("dep_label"),
        delay_class("arrdelay").alias("arr_label"),
    )


def describe(flights: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min and max."""
    cleaned_df = flights.select(*(finite_or_null(name).alias(name) for name in columns))
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("stddev_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return cleaned_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def percentiles_by_carrier(flights: DataFrame) -> DataFrame:
    """Approximate each carrier's p50, p90 and p99 departure delay using mergeable sketches."""
    percentiles = percentile_approx("depdelay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        flights.where(is_finite("depdelay"))
        .groupBy("carrier")
        .agg(count("*").alias("measured"), percentiles.alias("p"))
        .selectExpr("carrier", "measured", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )
