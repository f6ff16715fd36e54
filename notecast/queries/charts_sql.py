"""DuckDB SQL equivalents of the ``charts`` queries that do not require HTML parsing."""

from notecast.operators.charts import FORECAST_DESCRIPTION, FORECAST_TYPE, HELP_LINK
from notecast.queries.common_sql import CHOSEN_STEPS_CTE

EXPORT_TIMELINE = """
SELECT date, release_type AS release, description AS tip, hyperlink AS url, product, productname,
       colors, strftime(date, '%m/%d/%Y') AS date_pretty
FROM release_notes JOIN product_catalog USING (product) WHERE date IS NOT NULL
"""

EXPORT_FORECAST_POINTS = f"""
WITH {CHOSEN_STEPS_CTE}
SELECT product, productname, colors, '{FORECAST_TYPE}' AS release, '{FORECAST_DESCRIPTION}' AS tip,
       '{HELP_LINK}' AS url, target, target_lower, target_upper,
       strftime(target, '%m/%d/%Y') AS date_pretty_target,
       strftime(target_lower, '%m/%d/%Y') AS date_pretty_lower,
       strftime(target_upper, '%m/%d/%Y') AS date_pretty_upper
FROM newest JOIN product_catalog USING (product)
"""

NEWEST_FIRST = """
SELECT row_number() OVER (ORDER BY date DESC, product, release_type, description, hyperlink) - 1
           AS position,
       date, release_type, description, hyperlink, product
FROM release_notes
"""

TYPE_AXIS = f"""
WITH {CHOSEN_STEPS_CTE}, types AS (
    SELECT row_number() OVER (ORDER BY max(date) DESC, release_type) - 1 AS position,
           release_type, count(*) AS notes, max(date) AS newest_date
    FROM release_notes WHERE date IS NOT NULL AND release_type IS NOT NULL GROUP BY release_type
)
SELECT * FROM types
UNION ALL
SELECT (SELECT count(*) FROM types), '{FORECAST_TYPE}', 0, NULL WHERE EXISTS (FROM newest)
"""

PRODUCT_LEGEND = """
SELECT product, row_number() OVER (ORDER BY max(date) DESC, product) - 1 AS position,
       productname, colors, count(*) AS notes, max(date) AS newest_date
FROM release_notes JOIN product_catalog USING (product) WHERE date IS NOT NULL
GROUP BY product, productname, colors
"""

CHART_RANGES = f"""
WITH {CHOSEN_STEPS_CTE}, opening AS (
    SELECT min(date)::TIMESTAMP AS range_start, max(date)::TIMESTAMP AS range_end
    FROM (SELECT date FROM release_notes WHERE date IS NOT NULL ORDER BY date DESC LIMIT 101)
)
SELECT 'timeline' AS chart, range_start, range_end FROM opening
UNION ALL
SELECT 'forecast', range_start, (SELECT max(target_upper) FROM newest) FROM opening
"""

PRODUCT_TIMELINE = f"""
WITH {CHOSEN_STEPS_CTE}, layers AS (
    SELECT product, 'history' AS layer, release_type AS release, description AS tip,
           date::TIMESTAMP AS shown_at
    FROM release_notes WHERE date IS NOT NULL
    UNION ALL
    SELECT product, 'forecast', '{FORECAST_TYPE}', '{FORECAST_DESCRIPTION}', target FROM newest
)
SELECT *, strftime(shown_at, '%m/%d/%Y') AS date_pretty FROM layers
WHERE product = (
    SELECT product FROM release_notes GROUP BY product ORDER BY count(*) DESC, product LIMIT 1
)
"""

PRODUCT_RECENT_NOTES = """
WITH in_view AS (
    SELECT date, release_type, description, hyperlink, product
    FROM release_notes WHERE date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY product ORDER BY date DESC) <= 101
)
SELECT *, min(date) OVER (PARTITION BY product) AS range_start,
       max(date) OVER (PARTITION BY product) AS range_end
FROM in_view
"""

TIMELINE_OVERVIEW = """
WITH typed AS (
    SELECT date_trunc('month', date)::DATE AS month, release_type, product
    FROM release_notes WHERE date IS NOT NULL AND release_type IS NOT NULL
), calendar AS (
    SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) AS months FROM typed
), cells AS (
    SELECT unnest((SELECT months FROM calendar))::DATE AS month, release_type
    FROM (SELECT DISTINCT release_type FROM typed)
), counted AS (
    SELECT month, release_type, count(product) AS notes, count(DISTINCT product) AS products
    FROM cells LEFT JOIN typed USING (month, release_type) GROUP BY ALL
)
SELECT *, (sum(notes) OVER (PARTITION BY release_type ORDER BY month))::BIGINT AS notes_to_date,
       notes / nullif(sum(notes) OVER (PARTITION BY month), 0) AS share
FROM counted
"""

BUCKETED_TIMELINE = EXPORT_TIMELINE

BUCKETED_PRODUCT_POINTS = f"""
SELECT * FROM ({EXPORT_TIMELINE})
WHERE product = (SELECT product FROM release_notes GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
