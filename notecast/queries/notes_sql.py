"""DuckDB SQL for the ``notes`` queries that do not require HTML parsing."""

from notecast.queries.common_sql import TODAY

_HAS_TEXT = r"regexp_matches(description, '[^ \t\r\n]')"

REPLACE_NOTES_TABLE = """
SELECT date, release_type, description, hyperlink, product
FROM release_notes WHERE COLUMNS(*) IS NOT NULL
"""

AUDIT_STORED_NOTES = f"""
SELECT product, count(*) AS notes,
       count(*) - count(date) AS undated,
       count(*) FILTER (date > {TODAY}) AS future,
       count(*) - count(release_type) AS untyped,
       count(*) FILTER (release_type NOT IN ('Fix', 'Issue', 'Change', 'Feature', 'Announcement'))
           AS unmapped,
       count(*) - count(*) FILTER ({_HAS_TEXT}) AS blank,
       count(*) - count(*) FILTER (contains(hyperlink, '#')) AS unlinked,
       count(*) - count(DISTINCT row(date, release_type, description, hyperlink)) AS repeated
FROM release_notes GROUP BY product
"""

CROSS_POSTED_NOTES = f"""
SELECT date, description, count(DISTINCT product) AS products, count(*) AS notes,
       min(product) AS first_product
FROM release_notes WHERE date IS NOT NULL AND {_HAS_TEXT}
GROUP BY date, description HAVING products > 1
"""

PRODUCT_COVERAGE = """
WITH products AS (
    SELECT product FROM product_catalog UNION SELECT product FROM release_sources
    UNION SELECT product FROM release_notes UNION SELECT product FROM gap_models
    UNION SELECT product FROM forecast_steps
), counted AS (
    SELECT product, product IN (SELECT product FROM product_catalog) AS in_catalog,
           (SELECT count(*) FROM release_sources t WHERE t.product = k.product) AS sources,
           (SELECT count(*) FROM release_notes t WHERE t.product = k.product) AS notes,
           (SELECT count(*) FROM forecast_steps t WHERE t.product = k.product) AS forecast_rows,
           (SELECT status FROM gap_models t WHERE t.product = k.product) AS model_status
    FROM products k
)
SELECT *, notes + forecast_rows > 0 AND NOT in_catalog AS breaks_chart FROM counted
"""
