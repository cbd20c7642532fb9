"""DuckDB reference SQL for the parsing, load and export queries."""

from skyhail.plans.dataset_sql import (
    AIRPORT_OBJECTS,
    INCOMING_LEGS,
    FLIGHT_OBJECTS,
    LEG_COLUMNS,
    LEGS_AFTER_UPSERT,
    PARSED_FLIGHT_LINES,
    PARSED_PICKUP_LINES,
    finite_or_null,
)


def _top_level_values(json_objects: str) -> str:
    return f"""(
        SELECT field_name, nullif(json_type(doc, pointer), 'NULL') AS kind,
               json_extract_string(doc, pointer) AS text
        FROM (SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer
              FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM {json_objects})))"""


TYPED_FLIGHT_LINES = (
    f"SELECT line_no, readable, {LEG_COLUMNS} FROM {PARSED_FLIGHT_LINES}"
)

TYPED_PICKUP_LINES = f"""
    SELECT *,
           dt IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND base IS NOT NULL AS complete
    FROM {PARSED_PICKUP_LINES}"""

REJECTED_FLIGHT_LINES = rf"""
    SELECT line_no, file_name,
           CASE WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
                WHEN NOT readable THEN 'not_object' ELSE 'no_id' END AS reason,
           line_text
    FROM {PARSED_FLIGHT_LINES} WHERE coalesce(id, '') = ''"""

FLIGHT_FIELD_CHECKS = f"""
    WITH declared AS (
        SELECT unnest(['_id', 'fldate', 'carrier', 'origin', 'dest']) AS field_name,
               'string' AS declared_type
        UNION ALL SELECT unnest(['month', 'dofW', 'crsdephour', 'crsdeptime', 'crsarrtime']), 'int'
        UNION ALL SELECT unnest(['depdelay', 'arrdelay', 'crselapsedtime', 'dist']), 'double'),
    counted AS (
        SELECT field_name, declared_type, count(kind) AS filled,
               count(*) FILTER (CASE declared_type
                   WHEN 'string' THEN kind = 'VARCHAR'
                   WHEN 'int' THEN kind LIKE '%BIGINT' AND try_cast(text AS INTEGER) IS NOT NULL
                   WHEN 'double' THEN (kind LIKE '%BIGINT' OR kind = 'DOUBLE')
                                      AND isfinite(try_cast(text AS DOUBLE)) END) AS valid
        FROM declared FULL JOIN {_top_level_values(FLIGHT_OBJECTS)} USING (field_name)
        GROUP BY ALL)
    SELECT field_name, declared_type, valid,
           (SELECT count(doc) FROM {FLIGHT_OBJECTS}) - filled AS missing, filled - valid AS invalid
    FROM counted"""

AIRPORT_FIELD_TYPES = f"""
    SELECT field_name,
           CASE WHEN count(kind) = 0 THEN 'string'
                WHEN bool_and(kind LIKE '%BIGINT')
                     AND count(try_cast(text AS BIGINT)) = count(kind) THEN 'bigint'
                WHEN bool_and(kind LIKE '%BIGINT' OR kind = 'DOUBLE') THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                ELSE 'string' END AS inferred_type,
           count(kind) AS filled
    FROM {_top_level_values(AIRPORT_OBJECTS)} GROUP BY field_name"""

LOAD_EFFECTS_BY_FILE = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT accepted) AS rejected,
           count(*) FILTER (accepted AND is_new) AS inserted,
           count(*) FILTER (accepted AND NOT is_new) AS replaced,
           count(*) FILTER (accepted AND is_last) AS surviving
    FROM (SELECT file_name, coalesce(id, '') <> '' AS accepted,
                 id NOT IN (SELECT id FROM flight_legs)
                     AND line_no = min(line_no) OVER (PARTITION BY id) AS is_new,
                 line_no = max(line_no) OVER (PARTITION BY id) AS is_last
          FROM {PARSED_FLIGHT_LINES})
    GROUP BY file_name"""

LOADED_FLIGHT_TABLE = f"SELECT * FROM {LEGS_AFTER_UPSERT}"

PUBLISHED_CONTROL_TOTALS = f"""
    SELECT unnest(['keyed', 'partitioned', 'json']) AS output_name, *
    FROM (SELECT nullif(src, '') AS src, count(*) AS flight_count, min(fldate) AS first_fldate,
                 max(fldate) AS last_fldate, sum(depdelay) AS total_depdelay
          FROM {INCOMING_LEGS} GROUP BY 1)"""

FLIGHTS_IN_KEY_RANGE = """
    SELECT *, row_number() OVER (ORDER BY id) AS key_position
    FROM flight_legs WHERE starts_with(id, 'QALD_QBRE_')"""

FLIGHTS_AFTER_JUNE = "SELECT * FROM flight_legs WHERE month > 6"

FLIGHTS_OF_CHOSEN_ORIGINS = "SELECT * FROM flights WHERE origin IN ('QALD', 'QWIS')"

FLIGHTS_IN_DATE_ORDER = f"""
    SELECT * REPLACE ({finite_or_null("depdelay")} AS depdelay, {finite_or_null("arrdelay")} AS arrdelay,
                      {finite_or_null("crselapsedtime")} AS crselapsedtime, {finite_or_null("dist")} AS dist),
           row_number() OVER (ORDER BY fldate NULLS FIRST, id) AS line_position
    FROM flight_legs"""
