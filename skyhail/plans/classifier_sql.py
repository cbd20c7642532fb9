"""DuckDB reference SQL for the classifier's deterministic feature preparation steps."""

from skyhail.plans.dataset_sql import delay_class

VALID_FLIGHTS = f"""
    SELECT *, {delay_class("depdelay")} AS label FROM flights
    WHERE label IS NOT NULL
      AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dofw IS NOT NULL
      AND crsdephour IS NOT NULL AND isfinite(crsdeptime) AND isfinite(crsarrtime)
      AND isfinite(crselapsedtime) AND isfinite(dist)"""


def _category_indexes(flights: str) -> str:
    return f"""
        SELECT feature, category, count(*) AS flight_count,
               (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)
                - 1)::INTEGER AS category_index
        FROM (SELECT unnest(['carrier', 'origin', 'dest', 'dofw', 'orig_dest']) AS feature,
                     unnest([carrier, origin, dest, dofw::TEXT, origin || '_' || dest]) AS category
              FROM {flights})
        WHERE category IS NOT NULL GROUP BY feature, category"""


CATEGORY_INDEXES = _category_indexes("flights")

FEATURE_VECTORS = f"""
    WITH usable AS ({VALID_FLIGHTS}), codes AS ({_category_indexes("usable")})
    SELECT _id, label,
           [c.category_index, d.category_index, o.category_index, w.category_index,
            r.category_index, crsdephour, crsdeptime, crsarrtime, crselapsedtime,
            dist]::DOUBLE[] AS features
    FROM usable
    JOIN codes c ON c.feature = 'carrier' AND c.category = carrier
    JOIN codes d ON d.feature = 'dest' AND d.category = dest
    JOIN codes o ON o.feature = 'origin' AND o.category = origin
    JOIN codes w ON w.feature = 'dofw' AND w.category = dofw::TEXT
    JOIN codes r ON r.feature = 'orig_dest' AND r.category = origin || '_' || dest"""
