"""DuckDB reference SQL for the output of the streaming jobs once all messages are consumed."""

from skyhail.plans.dataset_sql import (
    VALID_PICKUP_MESSAGES,
    PARSED_PICKUP_MESSAGES,
    with_nearest_center,
    json_double,
    json_int,
    json_object_or_null,
    json_text,
    utc_date_part,
)

_ENRICHED_PICKUPS = f"""(
    SELECT *, cid || '_' || rdt AS _id, {utc_date_part("day")} AS pickup_day,
           {utc_date_part("hour")} AS pickup_hour
    FROM {with_nearest_center(VALID_PICKUP_MESSAGES)})"""

_LATEST_FIRST_ORDER = "msg_time DESC, msg_partition DESC, msg_offset DESC"
_DEDUPLICATED_PICKUPS = f"""(
    SELECT * FROM {_ENRICHED_PICKUPS}
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY {_LATEST_FIRST_ORDER}) = 1)"""

EARLIEST_MESSAGES = """
    SELECT msg_time, msg_partition, msg_offset, decode(msg_key) AS key_text,
           decode(msg_value) AS value_text
    FROM pickup_messages ORDER BY msg_time, msg_partition, msg_offset LIMIT 20"""

DECODED_FLIGHT_MESSAGES = f"""
    SELECT msg_partition, msg_offset, msg_time, doc IS NOT NULL AS readable,
           {json_text("_id")} AS _id,
           {json_int("dofW")} AS dofw,
           {json_text("carrier")} AS carrier,
           {json_text("origin")} AS origin,
           {json_text("dest")} AS dest,
           {json_int("crsdephour")} AS crsdephour,
           {json_double("crsdeptime")} AS crsdeptime,
           {json_double("depdelay")} AS depdelay,
           {json_double("crsarrtime")} AS crsarrtime,
           {json_double("arrdelay")} AS arrdelay,
           {json_double("crselapsedtime")} AS crselapsedtime,
           {json_double("dist")} AS dist
    FROM (SELECT *, {json_object_or_null("decode(msg_value)")} AS doc FROM flight_messages)"""

REJECTED_PICKUP_MESSAGES = f"""
    SELECT msg_partition, msg_offset,
           CASE WHEN value_text IS NULL THEN 'no_value'
                WHEN fields < 5 THEN 'too_few_fields'
                WHEN lat IS NULL OR lon IS NULL THEN 'bad_position'
                WHEN rdt = '' THEN 'no_rdt' END AS reason,
           value_text
    FROM {PARSED_PICKUP_MESSAGES} WHERE reason IS NOT NULL"""

PICKUP_TABLE = (
    f"SELECT _id, dt, lat, lon, base, cid, clat, clon FROM {_DEDUPLICATED_PICKUPS}"
)

PICKUP_TABLE_COUNTS = f"""
    SELECT ['day_hour_cluster', 'hour_cluster', 'cluster', 'all']
               [1 + grouping(pickup_day) + grouping(pickup_hour) + grouping(cid)] AS report,
           pickup_day, pickup_hour, cid, count(*) AS pickup_count
    FROM {_DEDUPLICATED_PICKUPS} GROUP BY ROLLUP (cid, pickup_hour, pickup_day) HAVING count(*) > 0"""

FIRST_CLUSTER_HOURS = f"""
    SELECT pickup_hour, cid, count(*) AS pickup_count
    FROM {_DEDUPLICATED_PICKUPS} WHERE _id <= '1' GROUP BY ALL"""

PICKUP_LOOKUPS = f"""
    WITH kept AS MATERIALIZED ({PICKUP_TABLE})
    (SELECT 'any' AS lookup, * FROM kept ORDER BY _id LIMIT 5)
    UNION ALL (SELECT 'cluster', * FROM kept WHERE cid = 9 ORDER BY _id LIMIT 10)
    UNION ALL (SELECT 'base_and_prefix', * FROM kept
               WHERE base = 'D41385' AND starts_with(_id, '9') ORDER BY _id LIMIT 10)"""

LIVE_PICKUP_COUNTS = f"""
    SELECT CASE WHEN grouping(pickup_day) = 0 THEN 'day_cluster'
                WHEN grouping(base) = 0 THEN 'base_cluster'
                WHEN grouping(cid) = 1 THEN 'hour'
                WHEN grouping(pickup_hour) = 1 THEN 'cluster' ELSE 'hour_cluster' END AS report,
           pickup_day, pickup_hour, base, cid, count(*) AS pickup_count
    FROM {_ENRICHED_PICKUPS}
    GROUP BY GROUPING SETS (cid, pickup_hour, (pickup_hour, cid), (pickup_day, cid), (base, cid))"""

HOURLY_MESSAGE_COUNTS = f"""
    SELECT to_timestamp(floor(epoch(dt) / 3600) * 3600) AS window_start,
           to_timestamp(floor(epoch(dt) / 3600) * 3600 + 3600) AS window_end,
           cid, count(*) AS pickup_count
    FROM {_ENRICHED_PICKUPS} WHERE dt IS NOT NULL GROUP BY ALL"""

COUNTS_AFTER_EACH_INSTALMENT = f"""
    WITH cuts AS (
        SELECT unnest([1, 2, 3]) AS instalment, min(epoch_us(msg_time)) AS earliest,
               max(epoch_us(msg_time)) + 1 - min(epoch_us(msg_time)) AS span
        FROM pickup_messages)
    SELECT instalment, pickup_hour, cid, count(*) AS pickup_count
    FROM (SELECT * FROM {_ENRICHED_PICKUPS}
          JOIN cuts ON epoch_us(msg_time) < earliest + span * instalment // 3
          QUALIFY row_number() OVER (PARTITION BY instalment, _id ORDER BY {_LATEST_FIRST_ORDER}) = 1)
    GROUP BY ALL"""
