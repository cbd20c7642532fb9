"""DuckDB reference SQL for the path, connection and pattern searches."""

from skyhail.plans.dataset_sql import edges_between_airports, finite_or_null, pagerank

_LEGS = f"legs AS MATERIALIZED {edges_between_airports('flight_legs')}"
_ROUTES = "routes AS MATERIALIZED (SELECT src, dst, count(*) AS flights FROM legs GROUP BY ALL)"
_LEGS_WITHOUT_CARRIER = f"""legs AS MATERIALIZED (
    SELECT * FROM {edges_between_airports("flight_legs")} WHERE carrier <> 'ZU3')"""

_ONE_STOP_JOIN = (
    "legs x JOIN legs y ON x.dst = y.src AND x.src = 'QLUM' AND y.dst = 'QVEN'"
)

_TRIPS_WITHOUT_RETURN = """(
    SELECT x.src AS a, x.dst AS b, y.dst AS c FROM routes x JOIN routes y ON x.dst = y.src
    WHERE y.dst <> x.src
      AND NOT EXISTS (SELECT 1 FROM routes back WHERE back.src = y.dst AND back.dst = x.src))"""

_SEARCHES = "('QLUM', 'QVEN', 1), ('QLUM', 'QVEN', 2), ('QLUM', 'QCOR', 2)"


def _hhmm_to_minutes(hhmm: str) -> str:
    return f"({hhmm} // 100 * 60 + {hhmm} % 100)"


def _shortest_paths_cte(searches: str) -> str:
    return f"""
        walks (from_id, to_id, max_legs, stops, itineraries) AS (
            SELECT *, [from_id], 1::BIGINT FROM (VALUES {searches}) s (from_id, to_id, max_legs)
            UNION ALL
            SELECT from_id, to_id, max_legs, list_append(stops, dst), itineraries * flights
            FROM walks JOIN routes ON src = stops[-1] WHERE len(stops) <= max_legs),
        ways AS (
            SELECT *, array_to_string(stops, '>') AS path, (len(stops) - 1)::INTEGER AS leg_count
            FROM walks WHERE stops[-1] = to_id
            QUALIFY len(stops) = min(len(stops)) OVER (PARTITION BY from_id, to_id, max_legs))"""


AIRPORT_REACH_AND_RANK = f"""
    WITH RECURSIVE {_LEGS}, {_ROUTES},
    walks (airport, hops) AS (
        SELECT id, 0 FROM airports WHERE id = 'QVEN'
        UNION SELECT src, hops + 1 FROM walks JOIN routes ON dst = airport
        WHERE hops < (SELECT count(*) FROM airports))
    SELECT id, city, (SELECT min(hops) FROM walks WHERE airport = id) AS hops,
           (SELECT count(*) FROM {_TRIPS_WITHOUT_RETURN} WHERE a = id) AS open_trips, pagerank
    FROM airports JOIN {pagerank("legs")} USING (id)"""

TRIPS_WITHOUT_RETURN = f"WITH {_LEGS}, {_ROUTES} SELECT * FROM {_TRIPS_WITHOUT_RETURN}"

PAIRS_WITHOUT_RETURN = f"""
    WITH {_LEGS}, {_ROUTES}
    SELECT a, c, p.city AS a_city, q.city AS c_city, count(*) AS stops
    FROM {_TRIPS_WITHOUT_RETURN} JOIN airports p ON p.id = a JOIN airports q ON q.id = c GROUP BY ALL"""

FIRST_ONE_STOP_ITINERARIES = f"""
    WITH {_LEGS}
    SELECT x.id AS first_id, y.id AS second_id, x.dst AS via, x.carrier AS first_carrier,
           y.carrier AS second_carrier, x.fldate AS first_fldate, y.fldate AS second_fldate
    FROM {_ONE_STOP_JOIN} ORDER BY first_id, second_id LIMIT 4"""

LATE_CONNECTIONS = f"""
    WITH {_LEGS}
    SELECT x.id AS first_id, y.id AS second_id, x.fldate, x.arrdelay AS first_arrdelay,
           y.depdelay AS second_depdelay, y.arrdelay AS second_arrdelay
    FROM {_ONE_STOP_JOIN}
    WHERE x.dst = 'QCOR' AND x.fldate = y.fldate
      AND {finite_or_null("x.arrdelay")} > 40 AND {finite_or_null("y.arrdelay")} > 40
      AND y.crsdephour + {finite_or_null("y.depdelay")} > x.crsdephour + x.arrdelay"""

SAME_DAY_CONNECTIONS = f"""
    WITH {_LEGS_WITHOUT_CARRIER}
    SELECT x.id AS first_id, y.id AS second_id, x.dst AS via, x.fldate FROM {_ONE_STOP_JOIN}
    WHERE x.dst NOT IN ('QLUM', 'QVEN') AND x.fldate = y.fldate
      AND x.crsarrtime < y.crsdeptime::BIGINT - 60"""

TIMED_CONNECTIONS = f"""
    WITH {_LEGS}
    SELECT x.id AS first_id, y.id AS second_id, x.dst AS via, x.fldate FROM {_ONE_STOP_JOIN}
    WHERE x.dst NOT IN ('QLUM', 'QVEN') AND x.fldate = y.fldate
      AND x.crsdeptime >= 0 AND x.crsarrtime >= x.crsdeptime AND y.crsdeptime <= 2400
      AND {_hhmm_to_minutes("y.crsdeptime")} > {_hhmm_to_minutes("x.crsarrtime")} + 60"""

CONNECTION_COUNTS = f"""
    WITH legs AS MATERIALIZED (
        SELECT * FROM {edges_between_airports("flight_legs")}
        WHERE src <> dst AND crsdeptime BETWEEN 0 AND 2400 AND crsarrtime BETWEEN 0 AND 2400)
    SELECT x.dst AS via, x.fldate, count(*) AS connections
    FROM legs x JOIN legs y ON x.dst = y.src AND x.fldate = y.fldate
    WHERE x.crsarrtime >= x.crsdeptime AND y.dst <> x.src
      AND {_hhmm_to_minutes("y.crsdeptime")} > {_hhmm_to_minutes("x.crsarrtime")} + 60
    GROUP BY ALL"""

SHORTEST_WAYS = f"""
    WITH RECURSIVE {_LEGS}, {_ROUTES}, {_shortest_paths_cte(_SEARCHES)}
    SELECT from_id, to_id, max_legs, path, leg_count AS legs, itineraries FROM ways"""

SHORTEST_WAYS_WITHOUT_CARRIER = f"""
    WITH RECURSIVE {_LEGS_WITHOUT_CARRIER}, {_ROUTES}, {_shortest_paths_cte("('QLUM', 'QWIS', 3)")}
    SELECT path, leg_count AS legs, itineraries FROM ways"""

SHORTEST_ITINERARY_FLIGHTS = f"""
    WITH RECURSIVE {_LEGS}, {_ROUTES}, {_shortest_paths_cte(_SEARCHES)},
    choices (from_id, to_id, max_legs, path, stops, ids) AS (
        SELECT from_id, to_id, max_legs, path, stops, []::TEXT[] FROM ways
        UNION ALL
        SELECT from_id, to_id, max_legs, path, stops, list_append(ids, id)
        FROM choices JOIN legs ON src = stops[len(ids) + 1] AND dst = stops[len(ids) + 2]),
    listed AS (
        SELECT * FROM choices WHERE len(ids) = len(stops) - 1
        QUALIFY row_number() OVER (PARTITION BY from_id, to_id, max_legs ORDER BY stops, ids) <= 4)
    SELECT from_id, to_id, max_legs, path, itinerary, leg, legs.*
    FROM (SELECT *, array_to_string(ids, '>') AS itinerary, unnest(ids) AS flight,
                 generate_subscripts(ids, 1)::INTEGER AS leg FROM listed)
    JOIN legs ON id = flight"""

FLYABLE_ITINERARY_COUNTS = f"""
    WITH RECURSIVE {_LEGS_WITHOUT_CARRIER}, {_ROUTES},
    walks (stops) AS (
        SELECT ['QLUM']
        UNION ALL
        SELECT list_append(stops, dst) FROM walks JOIN routes ON src = stops[-1]
        WHERE len(stops) <= 3),
    ways AS (
        SELECT stops FROM walks
        QUALIFY len(stops) = min(len(stops)) OVER (PARTITION BY stops[-1]) AND len(stops) > 1),
    timed AS (
        SELECT * FROM legs WHERE fldate IS NOT NULL
          AND crsdeptime BETWEEN 0 AND 2400 AND crsarrtime BETWEEN 0 AND 2400),
    trips (stops, flown, day, left_at, landed_at) AS (
        SELECT stops, 1, fldate, crsdeptime, crsarrtime
        FROM ways JOIN timed ON src = stops[1] AND dst = stops[2]
        UNION ALL
        SELECT stops, flown + 1, day, crsdeptime, crsarrtime
        FROM trips JOIN timed ON src = stops[flown + 1] AND dst = stops[flown + 2] AND fldate = day
        WHERE landed_at >= left_at AND {_hhmm_to_minutes("crsdeptime")} > {_hhmm_to_minutes("landed_at")} + 60)
    SELECT stops[-1] AS to_id, array_to_string(stops, '>') AS path,
           (len(stops) - 1)::INTEGER AS legs, count(day) AS flyable,
           count(DISTINCT day) AS flyable_days
    FROM ways LEFT JOIN (SELECT * FROM trips WHERE flown = len(stops) - 1) USING (stops)
    GROUP BY stops"""

ONWARD_TRIPS_AFTER_LATE_FLIGHTS = f"""
    WITH {_LEGS}, served AS MATERIALIZED (SELECT DISTINCT src, dst, fldate FROM legs)
    SELECT x.id AS late_id, x.fldate, x.arrdelay, x.src AS home, x.dst AS stop, y.dst AS onward,
           city AS onward_city
    FROM legs x JOIN served y ON y.src = x.dst AND y.fldate = x.fldate
    JOIN airports ON airports.id = y.dst
    WHERE {finite_or_null("x.arrdelay")} > 40 AND y.dst <> x.src
      AND NOT EXISTS (SELECT 1 FROM served z
                      WHERE z.src = x.src AND z.dst = y.dst AND z.fldate = x.fldate)"""
