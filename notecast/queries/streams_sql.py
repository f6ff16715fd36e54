"""DuckDB SQL for the final output of the ``streams`` queries that do not require HTML parsing."""

from notecast.queries.cadence_sql import CADENCE_VIEW
from notecast.queries.common_sql import CHOSEN_STEPS_CTE, strip_sql

STREAM_LATEST_PAGES = f"""
WITH fetches AS (
    SELECT product, {strip_sql("url")} AS url, snapshot_id, fetched_at, sha256(html) AS sha256
    FROM page_snapshots WHERE html IS NOT NULL
)
SELECT * FROM fetches
QUALIFY row_number() OVER (PARTITION BY product, url ORDER BY fetched_at DESC, snapshot_id DESC) = 1
"""

STREAM_FETCH_WINDOWS = """
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS fetches,
       count(*) - count(html) AS failures,
       count(*) FILTER (received_at > fetched_at + INTERVAL 3600 SECOND) AS late,
       coalesce(sum(strlen(html)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT ON (snapshot_id) * FROM page_snapshots) GROUP BY window_start
"""

STREAM_RELEASE_GAPS = CADENCE_VIEW

STREAM_NEXT_RELEASE = f"""
WITH {CHOSEN_STEPS_CTE}
SELECT product, run_date, time_series_timestamp, target, target_lower, target_upper
FROM candidates WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY product
    ORDER BY run_date DESC, time_series_timestamp DESC, time_series_data DESC,
             prediction_interval_lower_bound DESC, prediction_interval_upper_bound DESC
) = 1
"""

STREAM_RUN_HANDOFFS = """
WITH messages AS (SELECT DISTINCT message_id, topic, published_at FROM run_triggers),
asked AS (
    SELECT t.message_id, t.published_at,
           if(f.message_id IS NULL, 'unanswered', 'answered') AS status,
           f.message_id AS forecast_id,
           (epoch_us(f.published_at) - epoch_us(t.published_at)) / 1e6 AS delay_seconds
    FROM messages t
    LEFT JOIN messages f ON f.topic = 'forecast'
        AND f.published_at BETWEEN t.published_at AND t.published_at + INTERVAL 240 SECOND
    WHERE t.topic = 'timeline'
    QUALIFY row_number() OVER (PARTITION BY t.message_id ORDER BY f.published_at, f.message_id) = 1
)
SELECT * FROM asked
UNION ALL
SELECT m.message_id, m.published_at, 'unprompted', NULL, NULL
FROM messages m ANTI JOIN asked ON m.message_id = forecast_id WHERE topic = 'forecast'
"""

AUDIT_RUN_HANDOFFS = STREAM_RUN_HANDOFFS
