"""Shared DuckDB SQL fragments. Each ``*_CTE`` constant is a comma-separated list of CTEs."""


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def target(days: str) -> str:
    """Return SQL that adds ``days`` to a step's timestamp (NULL if ``days`` is out of range)."""
    valid_days = f"CASE WHEN abs({days}) <= 36500 THEN {days} END"
    return f"time_series_timestamp + to_microseconds(round({valid_days} * 86400e6)::BIGINT)"


def add_steps_sql(steps: str) -> str:
    """Return SQL that adds ``steps`` intervals of ``frequency`` to the ``origin`` date."""
    interval = """CASE frequency
        WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
        WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH
        WHEN 'year' THEN INTERVAL 12 MONTH END"""
    return f"(origin + {interval} * ({steps}))::DATE"


TODAY = "DATE '2021-06-10'"

CADENCE_CTE = """
cadence AS (
    SELECT date, product, count(*) AS releases,
           lead(date) OVER (PARTITION BY product ORDER BY date) - date AS gap
    FROM release_notes WHERE date IS NOT NULL GROUP BY date, product
)"""

SPACINGS_CTE = f"""{CADENCE_CTE},
points AS (
    SELECT product, date, gap, date - lag(date) OVER (PARTITION BY product ORDER BY date) AS spacing
    FROM cadence WHERE gap IS NOT NULL
), spacings AS (
    SELECT product, count(*) AS points, min(date) AS origin, median(spacing) AS median_spacing,
           CASE WHEN median_spacing >= 365 THEN 'year' WHEN median_spacing >= 89 THEN 'quarter'
                WHEN median_spacing >= 28 THEN 'month' WHEN median_spacing >= 7 THEN 'week'
                ELSE 'day' END AS frequency
    FROM points GROUP BY product
)"""

GRID_CTE = f"""{SPACINGS_CTE},
filled AS (
    SELECT product,
           CASE frequency WHEN 'day' THEN date - origin WHEN 'week' THEN (date - origin) // 7
                WHEN 'month' THEN date_diff('month', origin, date)
                WHEN 'quarter' THEN date_diff('month', origin, date) // 3
                ELSE date_diff('month', origin, date) // 12 END AS bucket,
           avg(gap) AS value
    FROM points JOIN spacings USING (product) WHERE spacings.points >= 3 GROUP BY ALL
), slots AS (
    SELECT product, unnest(range(max(bucket) + 1))::INT AS bucket FROM filled GROUP BY product
), grid AS (
    SELECT slots.product, slots.bucket, frequency, origin, {add_steps_sql("slots.bucket")} AS step_date,
           CASE WHEN a.bucket = b.bucket THEN a.value
                ELSE a.value + (b.value - a.value)
                     * (slots.bucket - a.bucket) / (b.bucket - a.bucket)
           END AS value,
           a.bucket < b.bucket AS interpolated
    FROM slots
    ASOF JOIN filled a ON slots.product = a.product AND slots.bucket >= a.bucket
    ASOF JOIN filled b ON slots.product = b.product AND slots.bucket <= b.bucket
    JOIN spacings ON spacings.product = slots.product
)"""

CHOSEN_STEPS_CTE = f"""
candidates AS (
    SELECT *, time_series_timestamp::DATE AS match_date,
           {target("time_series_data")} AS target,
           {target("prediction_interval_lower_bound")} AS target_lower,
           {target("prediction_interval_upper_bound")} AS target_upper,
           target IS NOT NULL AND target_lower IS NOT NULL AND target_upper IS NOT NULL AS usable
    FROM forecast_steps
    WHERE time_series_type = 'forecast' AND time_series_timestamp::DATE < run_date + 7
), chosen AS (
    SELECT * FROM candidates
    QUALIFY match_date = max(match_date) OVER (PARTITION BY run_date, product)
), newest AS (SELECT * FROM chosen WHERE run_date = (SELECT max(run_date) FROM forecast_steps))"""
