"""DuckDB SQL for the ``forecasts`` queries that have a closed-form solution."""

from notecast.queries.common_sql import CHOSEN_STEPS_CTE, GRID_CTE, TODAY, add_steps_sql
from notecast.queries.series_sql import FORECAST_SPARSE_SERIES


def _extend_series_sql(series: str, extra_terms: str) -> str:
    """Build SQL that prepends the next value to a newest-first list.

    The new value's d-th difference equals the AR terms plus ``extra_terms``.
    """

    def integration_sql(index: str) -> str:
        lag1, lag2 = (f"coalesce({series}[{index} + {lag}], 0)" for lag in (1, 2))
        return f"CASE d WHEN 0 THEN 0 WHEN 1 THEN {lag1} ELSE 2 * {lag1} - {lag2} END"

    ar_terms = (
        f"[a * (coalesce({series}[i], 0) - {integration_sql('i')}) FOR a, i IN ar]"
    )
    return f"[{integration_sql('0')} + {extra_terms} + coalesce(list_sum({ar_terms}), 0)] || {series}"


_MA_TERMS_SQL = """coalesce(list_sum(
    [m * tail_residuals[h - j] FOR m, j IN ma][h + 1:]
), 0)"""

FORECAST_STORED_MODELS = f"""
WITH RECURSIVE usable AS (
    SELECT * FROM gap_models
    WHERE status = 'ok' AND horizon >= 10 AND d BETWEEN 0 AND 2 AND sigma2 >= 0
      AND frequency IN ('day', 'week', 'month', 'quarter', 'year')
      AND origin IS NOT NULL AND n IS NOT NULL AND seasonal IS NOT NULL
      AND len(ar) = p AND len(ma) = q AND len(tail_values) - d >= p AND len(tail_residuals) >= q
      AND list_bool_and([
          coalesce(isfinite(x), false)
          FOR x IN [constant, sigma2] || ar || ma || seasonal || tail_values || tail_residuals
      ])
), paths AS (
    SELECT product, 0 AS h, list_reverse(tail_values) AS levels, []::DOUBLE[] AS psi FROM usable
    UNION ALL
    SELECT product, h + 1, {_extend_series_sql("levels", "constant + " + _MA_TERMS_SQL)},
           {_extend_series_sql("psi", "if(h = 0, 1, coalesce(ma[h], 0))")}
    FROM paths JOIN usable USING (product) WHERE h < 10
)
SELECT product, h, {add_steps_sql("n - 1 + h")} AS step_date,
       levels[1] + coalesce(seasonal[(n - 1 + h) % nullif(len(seasonal), 0) + 1], 0) AS gap,
       sqrt(sigma2 * list_dot_product(psi, psi)) AS standard_error,
       gap - 1.2815515655 * standard_error AS gap_lower,
       gap + 1.2815515655 * standard_error AS gap_upper
FROM paths JOIN usable USING (product) WHERE h > 0
"""

_CURRENT_STEPS_SQL = f"""
SELECT *, match_date + to_seconds(round(gap * 86400)) AS target,
       match_date + to_seconds(round(gap_lower * 86400)) AS target_lower,
       match_date + to_seconds(round(gap_upper * 86400)) AS target_upper
FROM steps WHERE match_date < {TODAY} + 7 QUALIFY h = max(h) OVER (PARTITION BY product)
"""

NEXT_RELEASE_RANDOM_WALK = f"""
WITH {GRID_CTE}, changes AS (
    SELECT *, value - lag(value) OVER (PARTITION BY product ORDER BY bucket) AS change FROM grid
), walks AS (
    SELECT product, frequency, origin, max(bucket) AS last_bucket, arg_max(value, bucket) AS gap,
           avg(change * change) AS s2, unnest(range(1, 11))::INT AS h
    FROM changes GROUP BY product, frequency, origin
), steps AS (
    SELECT product, h, {add_steps_sql("last_bucket + h")} AS match_date, gap,
           gap - 1.2815515655 * sqrt(h * s2) AS gap_lower,
           gap + 1.2815515655 * sqrt(h * s2) AS gap_upper
    FROM walks
)
{_CURRENT_STEPS_SQL}"""

NEXT_RELEASE_LOCAL_LEVEL = f"""
WITH {GRID_CTE}, steps AS (
    SELECT product, h, {add_steps_sql("last_bucket + h")} AS match_date, gap, gap_lower, gap_upper
    FROM (SELECT product, frequency, origin, max(bucket) AS last_bucket FROM grid GROUP BY ALL)
    JOIN ({FORECAST_SPARSE_SERIES}) USING (product)
)
{_CURRENT_STEPS_SQL}"""

CHOOSE_FORECAST_STEP = f"""
WITH {CHOSEN_STEPS_CTE}
SELECT run_date, product, match_date, time_series_timestamp, target, target_lower, target_upper
FROM chosen
"""

VALIDATE_FORECAST_STEPS = """
WITH steps AS (
    SELECT run_date, product, time_series_type AS kind, time_series_timestamp AS moment,
           time_series_data AS value, prediction_interval_lower_bound AS low,
           prediction_interval_upper_bound AS high,
           coalesce(abs(value) <= 36500 AND abs(low) <= 36500 AND abs(high) <= 36500, false)
               AS usable
    FROM forecast_steps
)
SELECT run_date, product,
       count(*) FILTER (kind = 'history') AS history_rows,
       count(*) FILTER (kind = 'forecast') AS forecast_rows,
       count(*) - history_rows - forecast_rows AS other_rows,
       count(*) - count(DISTINCT row(kind, moment, value, low, high)) AS repeated,
       count(*) FILTER (kind = 'forecast' AND moment IS NULL) AS undated,
       count(*) FILTER (kind = 'forecast' AND NOT usable) AS unusable,
       count(*) FILTER (kind = 'forecast' AND usable AND value NOT BETWEEN low AND high)
           AS disordered,
       CASE WHEN undated = forecast_rows THEN 'no_forecast'
            WHEN min(moment::DATE) FILTER (kind = 'forecast') >= run_date + 7 THEN 'after_cutoff'
            ELSE 'chosen' END AS outcome
FROM steps GROUP BY run_date, product
"""

FORECAST_ACCURACY = f"""
WITH {CHOSEN_STEPS_CTE}, predicted AS (
    SELECT run_date, product, max(target)::DATE AS target_date,
           min(target_lower)::DATE AS lower_date, max(target_upper)::DATE AS upper_date
    FROM chosen WHERE usable GROUP BY run_date, product
), followed AS (
    SELECT *, (
        SELECT min(date) FROM release_notes n WHERE n.product = p.product AND date > run_date
    ) AS actual_date
    FROM predicted p
)
SELECT *, target_date - actual_date AS error_days,
       actual_date BETWEEN lower_date AND upper_date AS covered
FROM followed
"""

FORECAST_REVISIONS = f"""
WITH {CHOSEN_STEPS_CTE}, targets AS (
    SELECT run_date, product, max(target) AS target
    FROM chosen WHERE target IS NOT NULL GROUP BY run_date, product
)
SELECT *, lag(run_date) OVER by_run AS previous_run, lag(target) OVER by_run AS previous_target,
       (epoch_us(target) - epoch_us(previous_target)) / 86400e6 AS shift_days
FROM targets WINDOW by_run AS (PARTITION BY product ORDER BY run_date)
"""

RELEASE_CALENDAR = f"""
WITH {CHOSEN_STEPS_CTE}, days AS (
    SELECT product, target::DATE AS day, true AS is_target FROM newest WHERE usable
    UNION ALL
    SELECT product,
           unnest(generate_series(target_lower::DATE, target_upper::DATE, INTERVAL 1 DAY))::DATE,
           false
    FROM newest WHERE usable
)
SELECT day, count(DISTINCT product) FILTER (is_target) AS expected,
       count(DISTINCT product) FILTER (NOT is_target) AS possible
FROM days GROUP BY day
"""

# The model fits have no closed form, so read them from the table written by a calibrated run.
CALIBRATED_BOUNDS = f"""
WITH described AS (
    SELECT *, least(greatest(gap, 1), 36500) AS pace, 2 ^ round(log2(pace)) AS unit,
           greatest(last_release + round(pace)::INT, run_date + 1) AS due,
           (run_date - last_release) / (pace + 2) AS waited,
           (gap_upper - gap_lower) / 2 / pace AS spread,
           [(waited >= 1)::INT + (waited >= 3)::INT, (spread >= 0.15)::INT + (spread >= 0.6)::INT,
            unit::INT] AS traits
    FROM replayed_forecasts
), pooled AS (
    SELECT *, unnest([traits[:k] FOR k IN range(4)]) AS pool FROM described
), ranked AS (
    SELECT run_date, product, pool, (actual_date - due) / unit AS error, count(*) OVER own AS n,
           cume_dist() OVER (own ORDER BY error) AS at_most,
           cume_dist() OVER (own ORDER BY error DESC) AS at_least
    FROM pooled WHERE actual_date <= {TODAY} AND {TODAY} - run_date >= least(4 * pace, 182)
    WINDOW own AS (PARTITION BY pool) QUALIFY n >= if(len(pool) = 0, 9, 40)
), cut AS (
    SELECT list(depth ORDER BY depth DESC)[least(ceil(0.8 * (count(*) + 1))::INT, count(*))] AS tail
    FROM (
        SELECT arg_max(least(at_most, at_least, 0.5), len(pool)) AS depth
        FROM ranked GROUP BY run_date, product
    )
), bounds AS (
    SELECT pool, n, min(error) FILTER (at_most >= tail) AS lowest,
           max(error) FILTER (at_least >= tail) AS highest
    FROM ranked, cut GROUP BY pool, n
)
SELECT product, greatest(due + ceil(unit * lowest)::INT, run_date + 1) AS lower_date,
       greatest(due + floor(unit * highest)::INT, lower_date) AS upper_date, n AS errors
FROM pooled JOIN bounds USING (pool) WHERE run_date = {TODAY}
QUALIFY len(pool) = max(len(pool)) OVER (PARTITION BY product)
"""
