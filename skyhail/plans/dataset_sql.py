"""Shared fragments of the DuckDB reference SQL: parsing expressions and derived relations.

The reference queries define the expected results as directly as possible, using pairwise joins
where needed. They share no code with the Spark jobs and are not meant to scale.
"""

from __future__ import annotations


def finite_or_null(expr: str) -> str:
    """Return SQL that keeps finite values and replaces all others with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def delay_class(delay: str) -> str:
    """Return SQL that labels a finite delay: 1.0 if >= 40 minutes, 0.0 if >= 0, otherwise null."""
    return f"(CASE WHEN {finite_or_null(delay)} >= 40 THEN 1 WHEN {finite_or_null(delay)} >= 0 THEN 0 END)::DOUBLE"


def json_object_or_null(expr: str) -> str:
    """Return SQL that keeps a string if it is a single JSON object and yields null otherwise."""
    valid_json = f"(CASE WHEN json_valid({expr}) THEN {expr} END)"
    return f"(CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {expr} END)"


def json_text(field: str) -> str:
    """Return SQL that extracts a field of the JSON column ``doc`` as a string."""
    return f"json_extract_string(doc, '$.{field}')"


def json_int(field: str) -> str:
    """Return SQL that extracts a field of ``doc``, or null if it is not a 32-bit integer."""
    is_integer = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"(CASE WHEN {is_integer} THEN try_cast({json_text(field)} AS INTEGER) END)"


def json_double(field: str) -> str:
    """Return SQL that extracts a field of ``doc``, or null if it is not a finite number."""
    is_number = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN {number(json_text(field))} END)"


def number(expr: str) -> str:
    """Return SQL that casts a string to a double, or null if it is invalid or non-finite."""
    return finite_or_null(f"try_cast({expr} AS DOUBLE)")


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd HH:mm:ss string as a UTC timestamp."""
    matches_format = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')"
    epoch_seconds = f"epoch(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'))"
    return f"(CASE WHEN {matches_format} THEN to_timestamp({epoch_seconds}) END)"


def utc_date_part(part: str) -> str:
    """Return SQL that extracts the UTC 'hour' or 'day' from the ``dt`` column."""
    return f"{part}(make_timestamp(epoch_us(dt)))::INTEGER"


def with_nearest_center(pickups: str) -> str:
    """Return a subquery that adds the nearest cluster center's cid, clat and clon to each row."""
    return f"""(
        SELECT placed.*, clat, clon
        FROM (SELECT p.*,
                     (SELECT first(cid ORDER BY (p.lat - clat) * (p.lat - clat)
                                              + (p.lon - clon) * (p.lon - clon), cid)
                      FROM centers WHERE isfinite(p.lat) AND isfinite(p.lon)) AS cid
              FROM {pickups} p) placed
        LEFT JOIN centers USING (cid))"""


def edges_between_airports(edges: str, airports: str = "airports") -> str:
    """Return a subquery of the edges whose source and destination are both in ``airports``."""
    return f"""(
        SELECT * FROM {edges}
        WHERE src IN (SELECT id FROM {airports}) AND dst IN (SELECT id FROM {airports}))"""


def pagerank(edges: str, airports: str = "airports", iterations: int = 10) -> str:
    """Return a subquery of (id, pagerank) after the given iterations, normalized to mean 1."""
    iteration_ctes = "".join(f""",
        ranks_{i + 1} AS MATERIALIZED (
            SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(r.rank * s.share), 0) AS rank
            FROM ranks_0 v
            LEFT JOIN shares s ON s.dst = v.id LEFT JOIN ranks_{i} r ON r.id = s.src
            GROUP BY v.id)""" for i in range(iterations))
    return f"""(
        WITH shares AS MATERIALIZED (
            SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
            FROM {edges} GROUP BY src, dst),
        ranks_0 AS MATERIALIZED (SELECT id, 1::DOUBLE AS rank FROM {airports}){iteration_ctes}
        SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks_{iterations})"""


LEG_COLUMNS = """id, fldate, month, dofw, carrier, src, dst, crsdephour, crsdeptime, depdelay,
    crsarrtime, arrdelay, crselapsedtime, dist"""

FLIGHT_OBJECTS = (
    f"(SELECT *, {json_object_or_null('line_text')} AS doc FROM flight_lines)"
)

AIRPORT_OBJECTS = (
    f"(SELECT *, {json_object_or_null('line_text')} AS doc FROM airport_lines)"
)

PARSED_FLIGHT_LINES = f"""(
    SELECT line_no, file_name, line_text, doc IS NOT NULL AS readable,
           {json_text("_id")} AS id,
           {json_text("fldate")} AS fldate,
           {json_int("month")} AS month,
           {json_int("dofW")} AS dofw,
           {json_text("carrier")} AS carrier,
           {json_text("origin")} AS src,
           {json_text("dest")} AS dst,
           {json_int("crsdephour")} AS crsdephour,
           {json_int("crsdeptime")} AS crsdeptime,
           {json_double("depdelay")} AS depdelay,
           {json_int("crsarrtime")} AS crsarrtime,
           {json_double("arrdelay")} AS arrdelay,
           {json_double("crselapsedtime")} AS crselapsedtime,
           {json_double("dist")} AS dist
    FROM {FLIGHT_OBJECTS})"""

INCOMING_LEGS = f"""(
    SELECT {LEG_COLUMNS} FROM {PARSED_FLIGHT_LINES} WHERE id <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id))"""

LEGS_AFTER_UPSERT = f"""(
    WITH delivered AS MATERIALIZED {INCOMING_LEGS}
    SELECT * FROM delivered
    UNION ALL
    SELECT {LEG_COLUMNS} FROM flight_legs WHERE id NOT IN (SELECT id FROM delivered))"""

FLIGHT_EDGES = """(
    SELECT _id AS id, carrier, origin AS src, dest AS dst, crsdephour, depdelay AS delay, dist
    FROM flights)"""

PICKUP_DATA_LINES = """(
    SELECT * FROM pickup_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))"""

PARSED_PICKUP_LINES = f"""(
    SELECT line_no, {parse_timestamp("f[1]")} AS dt, {number("f[2]")} AS lat, {number("f[3]")} AS lon,
           nullif(f[4], '') AS base
    FROM (SELECT line_no,
                 [trim(field, '"') FOR field
                  IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS f
          FROM {PICKUP_DATA_LINES}))"""

PARSED_PICKUP_MESSAGES = f"""(
    SELECT msg_time, msg_partition, msg_offset, value_text, len(f) AS fields,
           {parse_timestamp("f[1]")} AS dt, {number("f[2]")} AS lat, {number("f[3]")} AS lon,
           f[4] AS base, f[5] AS rdt
    FROM (SELECT *, decode(msg_value) AS value_text, string_split(decode(msg_value), ',') AS f
          FROM pickup_messages))"""

VALID_PICKUP_MESSAGES = f"""(
    SELECT * FROM {PARSED_PICKUP_MESSAGES}
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND rdt <> '')"""
