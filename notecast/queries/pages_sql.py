"""DuckDB SQL for the ``pages`` queries that do not require HTML parsing."""

from notecast.queries.common_sql import strip_sql

CRAWL_HEALTH = f"""
WITH fetches AS (
    SELECT product, {strip_sql("url")} AS url, snapshot_id, fetched_at, received_at, html,
           count(*) AS copies
    FROM page_snapshots GROUP BY ALL
), judged AS (
    SELECT *,
           html = lag(html IGNORE NULLS) OVER in_order AS same,
           count(html) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come,
           EXISTS (
               SELECT 1 FROM fetches o
               WHERE o.product = f.product AND o.url = f.url
                 AND o.fetched_at > f.fetched_at AND o.received_at < f.received_at
           ) AS passed
    FROM fetches f
    WINDOW in_order AS (PARTITION BY product, url ORDER BY fetched_at, snapshot_id)
)
SELECT product, url, count(*) AS fetches, count(*) - count(html) AS failures,
       sum(copies - 1)::BIGINT AS redelivered, count(*) FILTER (same) AS unchanged,
       count(*) FILTER (passed) AS overtaken,
       max(fetched_at) FILTER (html IS NOT NULL) AS last_success,
       count(*) FILTER (to_come = 0) AS failing_streak
FROM judged GROUP BY product, url
"""
