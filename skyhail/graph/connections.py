"""Queries for connecting flights and open triads (two-hop paths with no direct return route)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from skyhail.functions.flights import is_long_delay
from skyhail.functions.numbers import is_finite
from skyhail.functions.times import clock_minutes
from skyhail.graph.network import RouteGraph
from skyhail.graph.paths import is_airport, iter_paths_by_length
from skyhail.graph.patterns import Hop, match_ids
from skyhail.operators.joins import fan_out_join, fits_broadcast
from skyhail.operators.lineage import checkpoint
from skyhail.operators.ordering import get_first_n_per_group

# Time that passengers need to change planes.
MIN_LAYOVER_MINUTES = 60

OPEN_TRIAD_PATTERN = (Hop("a", "b"), Hop("b", "c"), Hop("c", "a", forbidden=True))


def direct_flights(graph: RouteGraph, start: str, goal: str) -> DataFrame:
    """Return the direct flights from ``start`` to ``goal``."""
    return graph.legs.where((col("src") == start) & (col("dst") == goal))


def find_first_one_stop_connections(
    graph: RouteGraph, start: str, goal: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` one-stop connections from ``start`` to ``goal`` by flight id.

    Dates are ignored. Only the first ``limit`` flights into and out of each stop can appear in
    the result, so the rest are filtered out before the join.
    """

    def get_top_legs(
        leg: str, endpoint_col: str, airport: str, via_col: str
    ) -> DataFrame:
        leg_cols = [f"{name} AS {leg}_{name}" for name in ("id", "carrier", "fldate")]
        flights = graph.legs.where(col(endpoint_col) == airport).selectExpr(
            f"{via_col} AS via", *leg_cols
        )
        return get_first_n_per_group(flights, ["via"], [f"{leg}_id"], limit).drop(
            "place"
        )

    pairs = get_top_legs("first", "src", start, "dst").join(
        get_top_legs("second", "dst", goal, "src"), "via"
    )
    detail_cols = [
        f"{leg}_{name}" for name in ("carrier", "fldate") for leg in ("first", "second")
    ]
    id_cols = ["first_id", "second_id"]
    return pairs.select(*id_cols, "via", *detail_cols).orderBy(*id_cols).limit(limit)


def late_connections(
    graph: RouteGraph, start: str, goal: str, hub: str | None = None
) -> DataFrame:
    """Find same-day connections, optionally via ``hub``, with both arrivals over 40 minutes late.

    Flight order is checked heuristically: the second flight's scheduled hour plus departure delay
    must exceed the first's scheduled hour plus arrival delay, with no unit conversion.
    """
    arrived_late = is_long_delay("arrdelay")
    conditions = {"first": arrived_late, "second": arrived_late & is_finite("depdelay")}
    if hub is not None:
        conditions["via"] = is_airport(hub)
    pairs = _match_same_day_pairs(graph, start, goal, **conditions)
    return pairs.where(
        "second.crsdephour + second.depdelay > first.crsdephour + first.arrdelay"
    ).selectExpr(
        "first.id AS first_id",
        "second.id AS second_id",
        "first.fldate",
        "first.arrdelay AS first_arrdelay",
        "second.depdelay AS second_depdelay",
        "second.arrdelay AS second_arrdelay",
    )


def find_same_day_connections(
    graph: RouteGraph, start: str, goal: str, true_minutes: bool = False
) -> DataFrame:
    """Find same-day connections via a third airport with a sufficient layover.

    By default the scheduled HHMM times are compared as plain integers, which accepts layovers of
    over 20 minutes if they cross an hour boundary. ``true_minutes`` requires over 60 elapsed
    minutes and a first flight that lands on its departure day.
    """
    arrival = col("first.crsarrtime")
    departure = col("second.crsdeptime")
    if true_minutes:
        within_day = expr("first.crsdeptime BETWEEN 0 AND first.crsarrtime") & (
            departure <= 2400
        )
        is_feasible = within_day & (
            clock_minutes(departure) > clock_minutes(arrival) + MIN_LAYOVER_MINUTES
        )
    else:
        is_feasible = departure.cast("bigint") - arrival > MIN_LAYOVER_MINUTES
    pairs = _match_same_day_pairs(graph, start, goal, via=~col("id").isin(start, goal))
    return pairs.where(is_feasible).selectExpr(
        "first.id AS first_id", "second.id AS second_id", "via", "first.fldate"
    )


def count_connections(graph: RouteGraph) -> DataFrame:
    """Count ``connections`` with a layover of over 60 minutes per ``via`` airport and ``fldate``.

    Round trips and connections from an overnight flight are excluded. To avoid materializing
    pairs, flights are aggregated per minute and departures are multiplied by the running total of
    eligible arrivals. Window partitions hold at most one row per minute of the day, even at a hub.
    """
    events = _get_timed_legs(graph).selectExpr(
        "fldate",
        """stack(2, 'arrival', dst, src, ready, 'departure', src, dst, leaves)
           AS (event, via, other_end, minute)""",
    )
    # Groups with a null other_end count all pairs; the others count the round trips to subtract.
    group_cols = ["via", "fldate", "other_end"]
    counts_per_minute = (
        events.where("minute IS NOT NULL")
        .withColumn("other_end", explode(array(lit(None), "other_end")))
        .groupBy(*group_cols, "minute")
        .agg(
            count_if(col("event") == "arrival").alias("arrivals"),
            count_if(col("event") == "departure").alias("departures"),
        )
    )
    cumulative_arrivals = F.sum("arrivals").over(
        Window.partitionBy(*group_cols).orderBy("minute")
    )
    return (
        counts_per_minute.withColumn("pairs", cumulative_arrivals * col("departures"))
        .groupBy("via", "fldate")
        .agg(expr("sum(IF(other_end IS NULL, pairs, -pairs)) AS connections"))
        .where("connections > 0")
    )


def find_feasible_itineraries(
    graph: RouteGraph,
    start: str,
    max_legs: int,
    layover_minutes: int = MIN_LAYOVER_MINUTES,
) -> DataFrame:
    """Count the feasible itineraries on every shortest path from ``start`` to another airport.

    Returns ``stops``, ``flyable`` and ``flyable_days``. An itinerary is feasible if its flights
    share a date and every layover exceeds ``layover_minutes``; only its last flight may land the
    next day. To avoid materializing itineraries, partial ones are counted per path, date and
    earliest onward departure minute, and departures are multiplied by their running total.
    """
    grouped_legs = _get_timed_legs(graph, layover_minutes).groupBy(
        "src", "dst", "fldate", "leaves", "ready"
    )
    timetable = checkpoint(grouped_legs.agg(count("*").alias("flights")))
    cumulative_trips = F.sum("trips").over(
        Window.partitionBy("stops", "fldate").orderBy("leaves")
    )
    trips, count_dfs = None, []
    for paths in iter_paths_by_length(graph, is_airport(start), max_legs):
        can_broadcast = fits_broadcast(paths)
        departures = fan_out_join(
            timetable, paths.drop("before"), ["src", "dst"], can_broadcast
        )
        if trips is None:
            departures = departures.withColumn("trips", col("flights"))
        else:
            arrivals = trips.where("ready IS NOT NULL").toDF(
                "before", "fldate", "leaves", "trips"
            )
            arrivals = fan_out_join(
                arrivals, paths.select("before", "stops"), ["before"], can_broadcast
            )
            events = departures.unionByName(arrivals, allowMissingColumns=True)
            departures = events.withColumn(
                "trips", cumulative_trips * col("flights")
            ).where("trips > 0")
        trips = departures.groupBy("stops", "fldate", "ready").agg(
            F.sum("trips").alias("trips")
        )
        trips = checkpoint(trips)
        count_dfs += [trips.drop("ready"), paths.selectExpr("stops", "NULL", "0")]
    aggregates = F.sum("trips").alias("flyable"), count_distinct("fldate").alias(
        "flyable_days"
    )
    return reduce(DataFrame.union, count_dfs).groupBy("stops").agg(*aggregates)


def find_open_triads(graph: RouteGraph) -> DataFrame:
    """Find airports (a, b, c) with routes a -> b -> c, where c != a and no route c -> a exists."""
    return match_ids(graph, OPEN_TRIAD_PATTERN).where("a != c").select("a", "b", "c")


def pairs_without_return(graph: RouteGraph) -> DataFrame:
    """Return open triad endpoints (a, c), their cities and the number of ``stops`` linking them."""
    pairs = find_open_triads(graph).groupBy("a", "c").agg(count("*").alias("stops"))
    pairs = graph.with_vertex(graph.with_vertex(pairs, "a", "first"), "c", "last")
    return pairs.selectExpr(
        "a", "c", "first.city AS a_city", "last.city AS c_city", "stops"
    )


def _get_timed_legs(
    graph: RouteGraph, layover_minutes: int = MIN_LAYOVER_MINUTES
) -> DataFrame:
    """Return dated legs with departure (``leaves``) and earliest connection (``ready``) minutes.

    ``ready`` is null for overnight flights, which have no same-day connections.
    """
    legs = graph.legs.where("""src != dst AND fldate IS NOT NULL
           AND crsdeptime BETWEEN 0 AND 2400 AND crsarrtime BETWEEN 0 AND 2400""")
    ready_minute = when(
        col("crsarrtime") >= col("crsdeptime"),
        clock_minutes("crsarrtime") + layover_minutes + 1,
    )
    return legs.withColumns(
        {"ready": ready_minute, "leaves": clock_minutes("crsdeptime")}
    )


def _match_same_day_pairs(
    graph: RouteGraph, start: str, goal: str, **conditions
) -> DataFrame:
    hops = [
        Hop("start", "via", "first", where=col("src") == start),
        Hop("via", "goal", "second", where=col("dst") == goal),
    ]
    return match_ids(graph, hops, conditions, same=["fldate"])
