"""DuckDB SQL for the ``models`` queries that have a closed-form solution."""

from notecast.queries.common_sql import CADENCE_CTE, GRID_CTE

FIT_AUTOREGRESSION = f"""
WITH {GRID_CTE}, pairs AS (
    SELECT product, bucket, lag(value) OVER (PARTITION BY product ORDER BY bucket) AS x, value AS y
    FROM grid QUALIFY bucket > 0
), slopes AS (
    SELECT product, arg_max(y, bucket) AS last_value,
           CASE WHEN var_pop(x) < 1e-9 OR abs(regr_slope(y, x)) >= 0.999999 THEN 0
                ELSE regr_slope(y, x) END AS phi,
           avg(y) - phi * avg(x) AS constant
    FROM pairs GROUP BY product HAVING count(*) >= 4
), steps AS (
    SELECT product, unnest(range(1, 11))::INT AS h, phi, constant, last_value,
           avg(pow(y - constant - phi * x, 2)) AS sigma2
    FROM pairs JOIN slopes USING (product) GROUP BY product, phi, constant, last_value
), paths AS (
    SELECT *,
           constant * list_sum([pow(phi, k) FOR k IN range(h)]) + pow(phi, h) * last_value AS gap,
           1.2815515655 * sqrt(sigma2 * list_sum([pow(phi, 2 * k) FOR k IN range(h)])) AS margin
    FROM steps
)
SELECT product, h, phi, constant, sigma2, gap, gap - margin AS gap_lower, gap + margin AS gap_upper
FROM paths
"""

BACKTEST_BASELINES = f"""
WITH {CADENCE_CTE}, trials AS (
    SELECT product, (lag(gap) OVER in_order - gap)::DOUBLE AS last,
           avg(gap) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - gap AS mean,
           median(gap) OVER (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) - gap AS median7
    FROM cadence WHERE gap IS NOT NULL
    WINDOW in_order AS (PARTITION BY product ORDER BY date)
    QUALIFY row_number() OVER in_order > 3
)
SELECT product, method, count(*) AS trials, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(miss) AS bias
FROM trials UNPIVOT (miss FOR method IN (last, mean, median7)) GROUP BY product, method
"""
