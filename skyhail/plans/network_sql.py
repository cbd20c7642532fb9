"""DuckDB reference SQL for the expected results of the route network queries."""

from skyhail.plans.dataset_sql import (
    AIRPORT_OBJECTS,
    FLIGHT_EDGES,
    LEGS_AFTER_UPSERT,
    PARSED_FLIGHT_LINES,
    edges_between_airports,
    finite_or_null,
    json_text,
    pagerank,
)

_LEGS = edges_between_airports(FLIGHT_EDGES)
_EDGES_WITH_ENDPOINTS = (
    f"(SELECT * FROM {FLIGHT_EDGES} WHERE src IS NOT NULL AND dst IS NOT NULL)"
)

NETWORK_SIZE = f"""
    SELECT (SELECT count(*) FROM airports) AS airport_count, count(*) AS flight_count,
           (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM {_EDGES_WITH_ENDPOINTS})) AS routes,
           count(*) - (SELECT count(*) FROM {_LEGS}) AS dangling,
           min({finite_or_null("dist")}) AS min_dist, max({finite_or_null("delay")}) AS max_delay,
           count(*) FILTER ({finite_or_null("dist")} > 800) AS over_800,
           count(*) FILTER ({finite_or_null("delay")} > 0) AS with_delay
    FROM {FLIGHT_EDGES}"""

AIRPORT_DEGREES = """
    SELECT id, count(*) FILTER (arrives) AS in_degree, count(*) FILTER (NOT arrives) AS out_degree,
           count(*) AS degree
    FROM (SELECT dest AS id, true AS arrives FROM flights
          UNION ALL SELECT origin, false FROM flights)
    WHERE id IS NOT NULL GROUP BY id"""

BUSIEST_AIRPORTS = """
    SELECT direction,
           (row_number() OVER (PARTITION BY direction ORDER BY count(*) DESC, id))::INT AS place,
           id, count(*) AS flight_count
    FROM (SELECT 'in' AS direction, dest AS id FROM flights
          UNION ALL SELECT 'out', origin FROM flights)
    WHERE id IS NOT NULL GROUP BY direction, id QUALIFY place <= 3"""

FLIGHT_TRIPLETS = f"""
    SELECT e.id, carrier, src, dst, delay, dist,
           a.city AS src_city, a.state AS src_state, a.country AS src_country,
           b.city AS dst_city, b.state AS dst_state, b.country AS dst_country
    FROM {FLIGHT_EDGES} e JOIN airports a ON a.id = src JOIN airports b ON b.id = dst"""

RANKED_ROUTES = f"""
    SELECT src, dst, count(*) AS flight_count,
           row_number() OVER (ORDER BY count(*) DESC, src, dst) AS route_rank
    FROM {_EDGES_WITH_ENDPOINTS} GROUP BY src, dst"""

WORST_LONG_HAUL_DELAYS = f"""
    SELECT id, carrier, src, dst, dist, delay FROM {FLIGHT_EDGES}
    WHERE {finite_or_null("dist")} > 1500 AND isfinite(delay)
    ORDER BY delay DESC, id NULLS LAST, carrier NULLS LAST, src NULLS LAST, dst NULLS LAST, dist
    LIMIT 5"""

LONGEST_ROUTES = f"""
    SELECT src, dst, max(dist) AS max_dist FROM {_EDGES_WITH_ENDPOINTS} WHERE isfinite(dist)
    GROUP BY ALL ORDER BY max_dist DESC, src, dst LIMIT 4"""

WORST_ROUTES = f"""
    SELECT src, dst, avg(delay) AS avg_delay FROM {_EDGES_WITH_ENDPOINTS} WHERE isfinite(delay)
    GROUP BY ALL ORDER BY avg_delay DESC, src, dst LIMIT 5"""

WORST_ROUTE_HOURS = f"""
    SELECT src, dst, crsdephour, avg(delay) AS avg_delay FROM {_EDGES_WITH_ENDPOINTS}
    WHERE isfinite(delay) AND crsdephour IS NOT NULL
    GROUP BY ALL ORDER BY avg_delay DESC, src, dst, crsdephour LIMIT 5"""

LATENESS_BY_DESTINATION = f"""
    SELECT src, dst, avg(delay) AS avg_delay FROM {FLIGHT_EDGES}
    WHERE src = 'QBRE' AND {finite_or_null("delay")} > 1 GROUP BY ALL"""

LATEST_HOURS = f"""
    SELECT crsdephour, avg(delay) AS avg_delay FROM {FLIGHT_EDGES}
    WHERE src = 'QFEN' AND {finite_or_null("delay")} > 1
    GROUP BY ALL ORDER BY avg_delay DESC, crsdephour NULLS LAST LIMIT 5"""

WORST_OUTBOUND_DELAYS = f"""
    SELECT src AS id, avg(delay) AS avg_delay FROM {_LEGS} WHERE isfinite(delay)
    GROUP BY src ORDER BY avg_delay DESC, src LIMIT 5"""

AIRPORT_RANKS = (
    f"SELECT id, city, pagerank FROM airports JOIN {pagerank(_LEGS)} USING (id)"
)

TRANSITION_WEIGHTS = f"""
    SELECT src, dst, count(*) AS flight_count,
           1 / sum(count(*)) OVER (PARTITION BY src) AS edge_weight,
           count(*) / sum(count(*)) OVER (PARTITION BY src) AS route_weight
    FROM {_LEGS} GROUP BY src, dst"""

AIRPORT_TRIANGLES = f"""
    WITH links AS MATERIALIZED (
        SELECT src AS a, dst AS b FROM {_LEGS} WHERE src <> dst
        UNION SELECT dst, src FROM {_LEGS} WHERE src <> dst)
    SELECT id, count(corner) AS triangles
    FROM airports LEFT JOIN (
        SELECT x.a AS corner FROM links x
        JOIN links y ON y.a = x.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
    ) ON corner = id GROUP BY id"""

HOPS_TO_LANDMARKS = f"""
    WITH RECURSIVE routes AS MATERIALIZED (SELECT DISTINCT src, dst FROM {_LEGS}),
    landmarks AS (SELECT id AS landmark FROM airports WHERE id IN ('QFEN', 'QDUN')),
    walks (id, landmark, hops) AS (
        SELECT landmark, landmark, 0 FROM landmarks
        UNION SELECT src, landmark, hops + 1 FROM walks JOIN routes ON dst = id
        WHERE hops < (SELECT count(*) FROM airports))
    SELECT id, landmark, min(hops) AS hops
    FROM (SELECT id, unnest((SELECT list(landmark) FROM landmarks)) AS landmark FROM airports)
    LEFT JOIN walks USING (id, landmark) GROUP BY ALL"""

DELIVERED_AIRPORT_STANDINGS = f"""
    WITH vertices AS MATERIALIZED (
        SELECT DISTINCT {json_text("id")} AS id FROM {AIRPORT_OBJECTS} WHERE id IS NOT NULL),
    edges AS MATERIALIZED (SELECT src, dst, depdelay FROM {PARSED_FLIGHT_LINES}),
    legs AS {edges_between_airports("edges", "vertices")}
    SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
           (SELECT avg(depdelay) FROM legs WHERE src = id) AS avg_delay, pagerank
    FROM {pagerank("legs", "vertices")}"""

RANKS_BEFORE_AND_AFTER_DELIVERY = f"""
    WITH old_legs AS MATERIALIZED {edges_between_airports("flight_legs")},
    new_legs AS MATERIALIZED {edges_between_airports(LEGS_AFTER_UPSERT)}
    SELECT earlier.id,
           (SELECT count(*) FROM old_legs WHERE src = earlier.id) AS departures_before,
           (SELECT count(*) FROM new_legs WHERE src = earlier.id) AS departures_after,
           earlier.pagerank AS pagerank_before, later.pagerank AS pagerank_after
    FROM {pagerank("old_legs")} earlier JOIN {pagerank("new_legs")} later USING (id)"""
