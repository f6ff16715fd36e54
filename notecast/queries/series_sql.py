"""DuckDB SQL for the ``series`` queries."""

from notecast.queries.common_sql import CADENCE_CTE, GRID_CTE, SPACINGS_CTE

INFER_FREQUENCY = f"""
WITH {SPACINGS_CTE}
SELECT product, CASE WHEN s.points >= 3 THEN 'ok' ELSE 'too_short' END AS status,
       coalesce(s.points, 0) AS points,
       CASE WHEN s.points >= 3 THEN median_spacing END AS median_spacing,
       CASE WHEN s.points >= 3 THEN frequency END AS frequency
FROM (SELECT DISTINCT product FROM release_notes) LEFT JOIN spacings s USING (product)
"""

REGULARIZE_SERIES = f"""
WITH {GRID_CTE}
SELECT product, bucket, frequency, step_date, value, interpolated FROM grid
"""

CLEAN_SPIKES = f"""
WITH {GRID_CTE}, distances AS (
    SELECT *, CASE WHEN count(*) OVER near = 7 THEN value - median(value) OVER near ELSE 0 END AS r
    FROM grid
    WINDOW near AS (PARTITION BY product ORDER BY bucket ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT product, bucket, value,
       CASE WHEN abs(r) > 3 * stddev_pop(r) OVER (PARTITION BY product) + 1e-6 THEN r ELSE 0 END
           AS spike,
       value - spike AS cleaned
FROM distances
"""

ADJUST_STEPS = f"""
WITH {GRID_CTE}, deltas AS (
    SELECT *,
           CASE WHEN count(*) OVER earlier + count(*) OVER later = 14
                THEN avg(value) OVER later - avg(value) OVER earlier END AS delta,
           sqrt((var_pop(value) OVER earlier + var_pop(value) OVER later) / 2) AS s
    FROM grid
    WINDOW in_order AS (PARTITION BY product ORDER BY bucket),
           earlier AS (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           later AS (in_order ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
), shifts AS (
    SELECT product, bucket, value,
           CASE WHEN abs(delta) > 5 * s + 1e-6
                 AND coalesce(max(abs(delta)) OVER earlier < abs(delta) - 1e-6, true)
                 AND coalesce(max(abs(delta)) OVER later <= abs(delta) + 1e-6, true)
                THEN delta ELSE 0 END AS step_change
    FROM deltas
    WINDOW in_order AS (PARTITION BY product ORDER BY bucket),
           earlier AS (in_order ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           later AS (in_order ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING)
)
SELECT *, value + sum(step_change) OVER (PARTITION BY product ORDER BY bucket DESC) - step_change
    AS adjusted
FROM shifts
"""

DECOMPOSE_SEASONAL = f"""
WITH {GRID_CTE}, cyclic AS (
    SELECT product, bucket, value,
           CASE frequency WHEN 'day' THEN 7 WHEN 'week' THEN 52 WHEN 'month' THEN 12
                WHEN 'quarter' THEN 4 END AS period
    FROM grid QUALIFY count(*) OVER (PARTITION BY product) >= 3 * period
), trends AS (
    SELECT *, bucket % period AS phase,
           CASE WHEN count(*) OVER near = 2 * (period // 2) + 1 THEN (
               sum(value) OVER near
               - (1 - period % 2) * (first(value) OVER near + last(value) OVER near) / 2
           ) / period END AS trend
    FROM cyclic
    WINDOW near AS (
        PARTITION BY product ORDER BY bucket
        ROWS BETWEEN period // 2 PRECEDING AND period // 2 FOLLOWING
    )
), effects AS (
    SELECT product, phase,
           avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY product) AS effect
    FROM trends GROUP BY product, phase
), seasons AS (
    SELECT product, bucket, trend, effect,
           CASE WHEN var_pop(value - trend) OVER whole < 1e-9 THEN 0 ELSE greatest(
               0, 1 - var_pop(value - trend - effect) OVER whole / var_pop(value - trend) OVER whole
           ) END AS strength
    FROM trends JOIN effects USING (product, phase)
    WINDOW whole AS (PARTITION BY product)
)
SELECT product, bucket, value, trend, CASE WHEN strength >= 0.64 THEN effect ELSE 0 END AS seasonal,
       value - seasonal AS adjusted, strength
FROM grid LEFT JOIN seasons USING (product, bucket)
"""

DIFFERENCING_ORDER = f"""
WITH {GRID_CTE}, variants AS (
    SELECT product, 0 AS times, bucket, value FROM grid
    UNION ALL
    SELECT product, 1, bucket, value - lag(value) OVER (PARTITION BY product ORDER BY bucket)
    FROM grid QUALIFY bucket > 0
), deviations AS (
    SELECT product, times, bucket, value - avg(value) OVER whole AS e, count(*) OVER whole AS m,
           floor(3 * sqrt(m) / 13)::INT AS lags
    FROM variants WINDOW whole AS (PARTITION BY product, times)
), terms AS (
    SELECT *, sum(e) OVER in_order AS running,
           list_reverse(list(e) OVER (in_order ROWS lags PRECEDING)) AS recent
    FROM deviations WINDOW in_order AS (PARTITION BY product, times ORDER BY bucket)
), statistics AS (
    SELECT product, times, m,
           CASE WHEN m < 3 OR avg(e * e) < 1e-9 THEN 0 ELSE sum(running * running) / (m * m * avg(
               e * (2 * list_sum([x * (1 - (i - 1) / (lags + 1)) FOR x, i IN recent]) - e)
           )) END AS kpss
    FROM terms GROUP BY product, times, m
)
SELECT product, max(m)::INT AS n, max(kpss) FILTER (times = 0) AS kpss_level,
       coalesce(max(kpss) FILTER (times = 1), 0) AS kpss_diff,
       CASE WHEN kpss_level <= 0.463 THEN 0 WHEN kpss_diff <= 0.463 THEN 1 ELSE 2 END AS d
FROM statistics GROUP BY product
"""

GAP_AUTOCORRELATION = f"""
WITH RECURSIVE {GRID_CTE}, series AS (
    SELECT product, list(value ORDER BY bucket) AS x, avg(value) AS mean, count(*) AS n,
           var_pop(value) AS variance
    FROM grid GROUP BY product HAVING variance >= 1e-9
), deviations AS (SELECT product, n, variance, [v - mean FOR v IN x] AS e FROM series
), orders AS (
    SELECT product, 0 AS lag, []::DOUBLE[] AS weights, [
        list_dot_product(e[k + 1:], e[:n - k]) / (n * variance) FOR k IN range(1, least(11, n))
    ] AS r
    FROM deviations
    UNION ALL
    SELECT product, lag + 1, [w - pacf * weights[lag + 1 - j] FOR w, j IN weights] || [pacf], r
    FROM (
        SELECT *, (r[lag + 1] - coalesce(list_sum([w * r[lag + 1 - j] FOR w, j IN weights]), 0))
                  / (1 - coalesce(list_sum([w * r[j] FOR w, j IN weights]), 0)) AS pacf
        FROM orders WHERE lag < len(r)
    )
)
SELECT product, lag, r[lag] AS acf, weights[lag] AS pacf FROM orders WHERE lag > 0
"""

ERAS_CTE = f"""{CADENCE_CTE},
gaps AS (
    SELECT product, date, gap, row_number() OVER (PARTITION BY product ORDER BY date) AS place,
           3 * ln(count(*) OVER whole) * var_pop(gap) OVER whole AS penalty
    FROM cadence WHERE gap IS NOT NULL WINDOW whole AS (PARTITION BY product)
), stretches AS (
    SELECT product, 1::BIGINT AS head, max(place) AS tail FROM gaps GROUP BY product
    UNION ALL
    SELECT product, unnest([head, cut + 1]), unnest([cut, tail])
    FROM (
        SELECT product, head, tail, min(place) AS cut
        FROM (
            SELECT * FROM (
                SELECT product, head, tail, place, penalty,
                       (tail - head + 1) * var_pop(gap) OVER whole
                       - (place - head + 1) * var_pop(gap) OVER (whole ORDER BY place)
                       - (tail - place) * var_pop(gap) OVER later AS gain
                FROM stretches JOIN gaps USING (product) WHERE place BETWEEN head AND tail
                WINDOW whole AS (PARTITION BY product, head),
                    later AS (whole ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            )
            WHERE place - head >= 2 AND tail - place >= 3
            WINDOW whole AS (PARTITION BY product, head)
            QUALIFY max(gain) OVER whole > penalty + 1e-6 AND gain >= max(gain) OVER whole - 1e-6
        )
        GROUP BY product, head, tail
    )
), eras AS (
    SELECT gaps.*, (count(head) OVER (PARTITION BY gaps.product ORDER BY place))::INT AS era
    FROM gaps LEFT JOIN (SELECT DISTINCT product, head FROM stretches) starts
        ON starts.product = gaps.product AND head = place
)"""

PACE_ERAS = f"""
WITH RECURSIVE {ERAS_CTE}
SELECT product, era, min(date) AS from_date, max(date + gap::INT) AS to_date, count(*) AS gaps,
       avg(gap) AS mean_gap
FROM eras GROUP BY product, era
"""

LEVEL_PACE_ERAS = f"""
WITH RECURSIVE {ERAS_CTE}
SELECT *, gap / mean_gap * arg_max(mean_gap, date) OVER (PARTITION BY product) AS adjusted
FROM (
    SELECT product, date, gap, era, avg(gap) OVER (PARTITION BY product, era) AS mean_gap FROM eras
)
"""

PEAKS_CTE = f"""{GRID_CTE},
detrended AS (
    SELECT product, frequency, bucket, value, max(bucket) OVER whole + 1 AS n,
           regr_intercept(value, bucket) OVER whole + regr_slope(value, bucket) OVER whole * bucket
               AS line,
           value - line AS e
    FROM grid WHERE NOT interpolated WINDOW whole AS (PARTITION BY product)
), powers AS (
    SELECT product, k,
           (sum(e * cos(2 * pi() * k * bucket / n)) ^ 2
            + sum(e * sin(2 * pi() * k * bucket / n)) ^ 2) / sum(e * e) AS power
    FROM (SELECT *, unnest(range(3, n // 2 + 1))::INT AS k FROM detrended)
    GROUP BY product, k HAVING avg(e * e) >= 1e-9
    QUALIFY power >= max(power) OVER (PARTITION BY product) - 1e-6
), peaks AS (
    SELECT product, frequency, n, observed, cycles, n / cycles AS period, power,
           CASE WHEN power IS NULL THEN false ELSE power > ln(100 * (n // 2 - 2)) END AS periodic
    FROM (SELECT product, frequency, n, count(*)::INT AS observed FROM detrended GROUP BY ALL)
    LEFT JOIN (SELECT product, min(k) AS cycles, arg_min(power, k) AS power FROM powers GROUP BY 1)
        USING (product)
)"""

FIND_RELEASE_CYCLES = f"WITH {PEAKS_CTE} SELECT * FROM peaks"

SEPARATE_RELEASE_CYCLES = f"""
WITH {PEAKS_CTE}, angles AS (
    SELECT product, bucket, value, line, e, period, 2 * pi() * bucket / period AS angle
    FROM detrended LEFT JOIN (SELECT product, period FROM peaks WHERE periodic) USING (product)
), waves AS (
    -- Shifted by this angle, the two waves are orthogonal over the observed buckets.
    SELECT *, atan2(sum(sin(2 * angle)) OVER whole, sum(cos(2 * angle)) OVER whole) / 2 AS shift,
           cos(angle - shift) AS c, sin(angle - shift) AS s
    FROM angles WINDOW whole AS (PARTITION BY product)
)
SELECT product, bucket, value, line, period,
       coalesce(c * sum(e * c) OVER whole / sum(c * c) OVER whole, 0)
       + CASE WHEN sum(s * s) OVER whole > 1e-9
              THEN s * sum(e * s) OVER whole / sum(s * s) OVER whole ELSE 0 END AS cycle,
       value - cycle AS adjusted
FROM waves WINDOW whole AS (PARTITION BY product)
"""

FORECAST_SPARSE_SERIES = f"""
WITH RECURSIVE {GRID_CTE}, seen AS MATERIALIZED (
    SELECT product, value, bucket - lag(bucket) OVER in_order AS g, rank() OVER in_order AS place,
           (count(*) OVER whole)::INT AS observed, var_pop(value) OVER whole < 1e-9 AS is_flat
    FROM filled WINDOW whole AS (PARTITION BY product), in_order AS (whole ORDER BY bucket)
), states AS (
    SELECT product, place, pow(10, j / 10) AS ratio, value AS a, 1::DOUBLE AS p,
           0::DOUBLE AS squares, 0::DOUBLE AS logs
    FROM seen, range(-40, 41) AS tenths(j) WHERE place = 1 AND (j = 0 OR NOT is_flat)
    UNION ALL
    SELECT product, place + 1, ratio, a + (1 - 1 / f) * v, 1 - 1 / f, squares + v * v / f,
           logs + ln(f)
    FROM (
        SELECT states.*, p + g * ratio + 1 AS f, value - a AS v
        FROM states JOIN seen ON seen.product = states.product AND seen.place = states.place + 1
    )
), fits AS (
    SELECT product, observed, ratio, a, p, if(is_flat, 0, squares / (observed - 1)) AS sigma2,
           if(is_flat, NULL, -((observed - 1) * (ln(2 * pi() * sigma2) + 1) + logs) / 2) AS loglik
    FROM states JOIN seen USING (product, place) WHERE place = observed
    QUALIFY is_flat OR loglik >= max(loglik) OVER (PARTITION BY product) - 1e-6
), steps AS (
    SELECT *, 1.2815515655 * sqrt(sigma2 * (p + h * ratio + 1)) AS reach
    FROM fits, range(1, 11) AS ahead(h) QUALIFY ratio = min(ratio) OVER (PARTITION BY product)
)
SELECT product, h::INT AS h, observed, ratio, sigma2, loglik, a AS gap, a - reach AS gap_lower,
       a + reach AS gap_upper
FROM steps
"""
