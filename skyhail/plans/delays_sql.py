"""DuckDB reference SQL for the delay and forecast queries."""

from skyhail.plans.dataset_sql import PARSED_FLIGHT_LINES, delay_class, finite_or_null

_DELAY = finite_or_null("depdelay")
_LONG_DELAY_COUNTS = f"""count(*) FILTER ({_DELAY} > 40) AS over_40,
    count(*) FILTER ({_DELAY} >= 40) AS delayed"""

_DIMENSIONS = """
    unnest(['all', 'carrier', 'origin', 'dest', 'route', 'dofw', 'crsdephour']) AS dimension,
    unnest(['all', carrier, origin, dest, origin || '_' || dest, dofw::TEXT, crsdephour::TEXT])
        AS dim_value"""

_LABELED_FORECASTS = f"""(
    SELECT * REPLACE (CASE WHEN pred_rf IN (0, 1) THEN pred_rf END AS pred_rf),
           {delay_class("depdelay")} AS label
    FROM flight_forecasts)"""

DELAYS_BY_DIMENSION = f"""
    SELECT dimension, dim_value, count(*) AS flight_count, avg(depdelay) AS avg_depdelay,
           {_LONG_DELAY_COUNTS}, count(*) FILTER (depdelay >= 0 AND depdelay < 40) AS not_delayed
    FROM (SELECT depdelay, {_DIMENSIONS}
          FROM (SELECT *, src AS origin, dst AS dest FROM {PARSED_FLIGHT_LINES} WHERE readable))
    GROUP BY dimension, dim_value"""

DELAYED_FLIGHTS_BY_ROUTE = f"""
    SELECT src AS origin, dst AS dest, count(*) AS delayed_flights
    FROM {PARSED_FLIGHT_LINES} WHERE depdelay >= 40 GROUP BY ALL"""

FLIGHTS_DEPARTING_AT_TEN = "SELECT * FROM flights WHERE crsdephour = 10"

DELAYS_BY_CARRIER = f"""
    SELECT *, (rank() OVER (ORDER BY over_40 DESC))::INTEGER AS over_40_rank
    FROM (SELECT carrier, count(*) AS flight_count, avg({_DELAY}) AS avg_depdelay, {_LONG_DELAY_COUNTS}
          FROM flights GROUP BY carrier)"""

DELAYS_BY_WEEKDAY = f"""
    SELECT *, CASE WHEN avg_depdelay IS NOT NULL
                   THEN rank() OVER (ORDER BY avg_depdelay DESC NULLS LAST) END::INTEGER AS avg_rank
    FROM (SELECT dofw, avg({_DELAY}) AS avg_depdelay, {_LONG_DELAY_COUNTS} FROM flights GROUP BY dofw)"""

DELAYS_BY_HOUR = f"""
    SELECT crsdephour, count({_DELAY}) AS measured, avg({_DELAY}) AS avg_depdelay, {_LONG_DELAY_COUNTS}
    FROM flights GROUP BY crsdephour"""

MOST_DELAYED_DESTINATIONS = f"""
    SELECT dest, count(*) AS over_40 FROM flights WHERE {_DELAY} > 40
    GROUP BY dest ORDER BY over_40 DESC, dest NULLS LAST LIMIT 3"""

MOST_DELAYED_ROUTES = f"""
    SELECT origin || '_' || dest AS orig_dest, count(*) AS over_40 FROM flights WHERE {_DELAY} > 40
    GROUP BY orig_dest ORDER BY over_40 DESC, orig_dest NULLS LAST LIMIT 5"""

LONGEST_DEPARTURE_DELAYS = f"""
    SELECT carrier, origin, dest, depdelay, crsdephour, {finite_or_null("dist")} AS dist, dofw
    FROM flights WHERE {_DELAY} > 40
    ORDER BY 4 DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 5 NULLS LAST, 6 NULLS LAST,
             7 NULLS LAST
    LIMIT 5"""

DELAY_CLASSES_BY_ORIGIN = f"""
    SELECT origin, {delay_class("depdelay")} AS delayed, count(*) AS flight_count
    FROM flights GROUP BY ALL"""

MEASURE_STATISTICS = f"""
    SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           min(x) AS min_value, max(x) AS max_value
    FROM (VALUES ('dist'), ('depdelay'), ('arrdelay'), ('crselapsedtime')) names (measure)
    LEFT JOIN (SELECT measure, {finite_or_null("x")} AS x
               FROM flights UNPIVOT (x FOR measure IN (dist, depdelay, arrdelay, crselapsedtime)))
    USING (measure) GROUP BY measure"""

FLIGHT_LABELS = f"""
    SELECT _id, origin || '_' || dest AS orig_dest, {delay_class("depdelay")} AS dep_label,
           {delay_class("arrdelay")} AS arr_label
    FROM flights"""

FORECASTS_BY_DIMENSION = f"""
    SELECT dimension, dim_value, pred_rf, count(*) AS flight_count, count(pred_rf) AS forecasts
    FROM (SELECT pred_rf, {_DIMENSIONS} FROM {_LABELED_FORECASTS}) GROUP BY ALL"""

FORECAST_CONFUSION = f"""
    SELECT count(*) AS total,
           count(*) FILTER (label = 0) AS label_0, count(*) FILTER (label = 1) AS label_1,
           count(*) FILTER (pred_rf = 0) AS pred_0, count(*) FILTER (pred_rf = 1) AS pred_1,
           count(*) FILTER (label = pred_rf) AS correct,
           count(*) FILTER (label <> pred_rf) AS wrong,
           correct / nullif(total, 0) AS ratio_correct, wrong / nullif(total, 0) AS ratio_wrong,
           count(*) FILTER (pred_rf = 0 AND label = 0) / nullif(total, 0) AS true_pos,
           count(*) FILTER (pred_rf = 1 AND label = 1) / nullif(total, 0) AS true_neg,
           count(*) FILTER (pred_rf = 0 AND label = 1) / nullif(total, 0) AS false_pos,
           count(*) FILTER (pred_rf = 1 AND label = 0) / nullif(total, 0) AS false_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS precision_on_time,
           true_pos / nullif(true_pos + false_neg, 0) AS recall_on_time,
           2 * precision_on_time * recall_on_time
               / nullif(precision_on_time + recall_on_time, 0) AS f1_on_time,
           correct / nullif(correct + wrong, 0) AS accuracy
    FROM {_LABELED_FORECASTS}"""

FORECASTS_AGAINST_OUTCOMES = f"""
    SELECT origin, pred_rf, label, count(pred_rf) AS forecasts, count(label) AS labelled
    FROM {_LABELED_FORECASTS} GROUP BY ALL"""

FORECAST_ROC_AREA = f"""
    SELECT count(*) FILTER (label = 1) AS delayed, count(*) FILTER (label = 0) AS not_delayed,
           (sum(mid_rank) FILTER (label = 1) - delayed * (delayed + 1) / 2)
               / nullif(delayed * not_delayed, 0) AS auc
    FROM (SELECT label, rank() OVER (ORDER BY prob_rf)
                        + (count(*) OVER (PARTITION BY prob_rf) - 1) / 2 AS mid_rank
          FROM {_LABELED_FORECASTS} WHERE isfinite(prob_rf) AND label IS NOT NULL)"""
