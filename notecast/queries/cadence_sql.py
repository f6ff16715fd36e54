"""DuckDB SQL equivalents of the ``cadence`` queries, excluding the approximate ones."""

from notecast.queries.common_sql import CADENCE_CTE, TODAY

_UNTIL_TODAY_CTE = f"""{CADENCE_CTE},
past AS (
    SELECT product, date, CASE WHEN date + gap::INT <= {TODAY} THEN gap END AS gap
    FROM cadence WHERE date <= {TODAY}
)"""

CADENCE_VIEW = f"""
WITH {CADENCE_CTE}
SELECT date, product, releases, gap AS days_until_next_release FROM cadence
"""

ORDERED_DAILY_COUNTS = f"""
WITH {CADENCE_CTE}
SELECT row_number() OVER (ORDER BY date, product) - 1 AS position, date, product, releases
FROM cadence
"""

CADENCE_PROFILE = f"""
WITH {CADENCE_CTE}
SELECT product, sum(releases)::BIGINT AS notes, count(*) AS release_days, min(date) AS first_date,
       max(date) AS last_date, min(gap) AS min_gap, median(gap) AS median_gap, avg(gap) AS mean_gap,
       max(gap) AS max_gap, stddev_pop(gap) AS stddev_gap
FROM cadence GROUP BY product
"""

OVERDUE_PRODUCTS = f"""
WITH {_UNTIL_TODAY_CTE}, ranked AS (
    SELECT *, count(gap) OVER (PARTITION BY product ORDER BY gap) AS no_longer,
           count(gap) OVER (PARTITION BY product) AS total
    FROM past
), waits AS (
    SELECT product, max(date) AS last_release, {TODAY} - max(date) AS waited, count(gap) AS gaps,
           min(gap) FILTER (10 * no_longer >= 9 * total) AS usual_max
    FROM ranked GROUP BY product
)
SELECT *, waited - usual_max AS days_over FROM waits WHERE gaps >= 3 AND waited > usual_max
"""

TYPE_CADENCE = """
SELECT product, release_type, date, count(*) AS releases,
       lead(date) OVER (PARTITION BY product, release_type ORDER BY date) - date
           AS days_until_next_release,
       min(date) OVER (
           PARTITION BY product ORDER BY date
           RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING
       ) - date AS days_until_any_release
FROM release_notes WHERE date IS NOT NULL AND release_type IS NOT NULL
GROUP BY product, release_type, date
"""

ROLLING_RELEASE_RATE = f"""
WITH {CADENCE_CTE}
SELECT product, date, (sum(releases) OVER recent)::BIGINT AS notes_28d,
       count(*) OVER recent AS release_days_28d,
       (sum(releases) OVER longer - sum(releases) OVER recent)::BIGINT AS notes_prior_28d,
       avg(gap) OVER (PARTITION BY product ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS recent_mean_gap
FROM cadence
WINDOW recent AS (PARTITION BY product ORDER BY date RANGE INTERVAL 27 DAY PRECEDING),
       longer AS (PARTITION BY product ORDER BY date RANGE INTERVAL 55 DAY PRECEDING)
"""

RELEASE_BURSTS = f"""
WITH {CADENCE_CTE}, marked AS (
    SELECT *, coalesce(lag(gap) OVER (PARTITION BY product ORDER BY date) > 3, true) AS opens
    FROM cadence
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY product ORDER BY date))::INT AS burst_no
    FROM marked
)
SELECT product, burst_no, min(date) AS first_date, max(date) AS last_date,
       count(*) AS release_days, sum(releases)::BIGINT AS notes,
       lead(min(date)) OVER (PARTITION BY product ORDER BY burst_no) - max(date) AS quiet_days
FROM numbered GROUP BY product, burst_no
"""

WEEKDAY_PROFILE = f"""
WITH {CADENCE_CTE}, weeks AS (
    SELECT product, unnest(range(1, 8))::INT AS weekday FROM (SELECT DISTINCT product FROM cadence)
)
SELECT w.product, weekday, count(date) AS release_days, coalesce(sum(releases), 0)::BIGINT AS notes,
       count(date) / sum(count(date)) OVER (PARTITION BY w.product) AS share, avg(gap) AS mean_gap
FROM weeks w LEFT JOIN cadence c ON c.product = w.product AND isodow(date) = weekday
GROUP BY w.product, weekday
"""

RELEASE_WAIT_CURVE = f"""
WITH {_UNTIL_TODAY_CTE}, lengths AS (
    SELECT product, gap AS days, count(*) AS released FROM past WHERE gap IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT *, (
        SELECT count(*) FROM past
        WHERE past.product = lengths.product AND coalesce(gap, {TODAY} - date) >= days
    ) AS at_risk
    FROM lengths
)
SELECT *, product(1 - released / at_risk) OVER (PARTITION BY product ORDER BY days) AS still_waiting
FROM risks
"""

ISSUE_TO_FIX_LAG = """
WITH days AS (
    SELECT product, release_type, date, count(*) AS notes
    FROM release_notes WHERE date IS NOT NULL GROUP BY ALL
)
SELECT i.product, i.date AS issue_date, i.notes AS issues, f.date AS fix_date,
       coalesce(f.notes, 0) AS fixes, f.date - i.date AS days_to_fix
FROM (FROM days WHERE release_type = 'Issue') i
ASOF LEFT JOIN (FROM days WHERE release_type = 'Fix') f
    ON i.product = f.product AND i.date <= f.date
"""
