"""DuckDB reference SQL for the pickup queries, using the stored cluster centers."""

from skyhail.plans.dataset_sql import with_nearest_center, utc_date_part

_CLUSTERED_PICKUPS = (
    f"(SELECT * FROM {with_nearest_center('pickups')} WHERE cid IS NOT NULL)"
)

BASES = "SELECT DISTINCT base FROM pickups"

PICKUPS_WITH_CLUSTER = f"SELECT * FROM {with_nearest_center('pickups')}"

COUNTS_BY_CLUSTER_AND_BASE = f"""
    SELECT cid, base, count(*) AS pickup_count,
           (sum(count(*)) OVER (PARTITION BY cid))::BIGINT AS cluster_pickups
    FROM {_CLUSTERED_PICKUPS} GROUP BY cid, base"""

COUNTS_BY_HOUR_AND_CLUSTER = f"""
    SELECT *, (sum(pickup_count) OVER (PARTITION BY pickup_hour))::BIGINT AS hour_pickups,
           (rank() OVER (ORDER BY pickup_count DESC))::INTEGER AS busy_rank
    FROM (SELECT {utc_date_part("hour")} AS pickup_hour, cid, count(*) AS pickup_count
          FROM {_CLUSTERED_PICKUPS} GROUP BY ALL)"""

EARLIEST_COUNTS = f"""
    SELECT dt, cid, count(*) AS pickup_count FROM {_CLUSTERED_PICKUPS}
    GROUP BY ALL ORDER BY dt NULLS FIRST, cid LIMIT 100"""

HOURLY_WINDOWS = f"""
    SELECT to_timestamp(floor(epoch(dt) / 3600) * 3600) AS window_start,
           to_timestamp(floor(epoch(dt) / 3600) * 3600 + 3600) AS window_end,
           cid, count(*) AS pickup_count
    FROM {_CLUSTERED_PICKUPS} WHERE dt IS NOT NULL GROUP BY ALL"""

PICKUPS_IN_TIME_ORDER = f"""
    SELECT row_number() OVER (ORDER BY dt NULLS FIRST, lat, lon, base NULLS FIRST) AS line_position,
           dt, lat, lon, base, cid
    FROM {_CLUSTERED_PICKUPS}"""
