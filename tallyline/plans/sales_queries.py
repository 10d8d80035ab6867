"""Sales queries over a table folder holding ``shop_sales``.

Each function takes a SparkSession and the folder of Parquet tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over a ``shop_sales`` view; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import forecast, parsing, quality, sales, sales_changes, sales_checks, versions
from tallyline.plans import history
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir
from tallyline.sources import tables

# Shared SQL fragments: exact decimal sums returned as doubles.
_TOTAL = "CAST(SUM(price) AS DOUBLE)"
_YEAR = "substr(date_text, 1, 4)"
_ISO_DATE = (
    "CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(date_text, '%Y-%m-%d')::DATE END"
)


def _sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.shop_sales(spark, sf_dir)


SALES_WITH_YEAR_SQL = f"SELECT *, {_YEAR} AS year FROM shop_sales"


def sales_with_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_with_year(_sales(spark, sf_dir))


SALES_TOTAL_BY_CITY_SQL = (
    f"SELECT city, {_TOTAL} AS total FROM shop_sales GROUP BY city ORDER BY city NULLS FIRST"
)


def sales_total_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_total_by_city(_sales(spark, sf_dir))


SALES_GRAND_TOTAL_SQL = f"SELECT {_TOTAL} AS total FROM shop_sales"


def sales_grand_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_grand_total(_sales(spark, sf_dir))


SALES_TOTAL_BY_YEAR_CITY_SQL = f"""
SELECT {_YEAR} AS year, city, {_TOTAL} AS total FROM shop_sales
GROUP BY 1, 2 ORDER BY year NULLS FIRST, city NULLS FIRST
"""


def sales_total_by_year_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_total_by_year_city(_sales(spark, sf_dir))


SALES_YEAR_SUBTOTALS_SQL = f"""
SELECT year, city, total, is_subtotal FROM (
  SELECT {_YEAR} AS year, city, {_TOTAL} AS total, false AS is_subtotal
  FROM shop_sales GROUP BY 1, 2
  UNION ALL
  SELECT {_YEAR} AS year, NULL AS city, {_TOTAL} AS total, true AS is_subtotal
  FROM shop_sales GROUP BY 1
) ORDER BY year NULLS FIRST, is_subtotal, city NULLS FIRST
"""


def sales_year_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_year_subtotals(_sales(spark, sf_dir))


SALES_ROLLUP_YEAR_CITY_SQL = f"""
SELECT 'year_city' AS level, {_YEAR} AS year, city, {_TOTAL} AS total FROM shop_sales GROUP BY 2, 3
UNION ALL
SELECT 'year', {_YEAR}, NULL, {_TOTAL} FROM shop_sales GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, {_TOTAL} FROM shop_sales
"""


def sales_rollup_year_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_rollup_year_city(_sales(spark, sf_dir))


SALES_TRANSACTION_COUNT_SQL = "SELECT COUNT(*) AS n_sales FROM shop_sales"


def sales_transaction_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_transaction_count(_sales(spark, sf_dir))


SALES_AVERAGE_PRICE_SQL = (
    "SELECT CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_price FROM shop_sales"
)


def sales_average_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_average_price(_sales(spark, sf_dir))


SALES_COUNT_BY_PRODUCT_SQL = (
    "SELECT product, COUNT(*) AS n_sales FROM shop_sales GROUP BY product ORDER BY product NULLS FIRST"
)


def sales_count_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_count_by_product(_sales(spark, sf_dir))


SALES_TOTAL_BY_PRODUCT_SQL = (
    f"SELECT product, {_TOTAL} AS total FROM shop_sales GROUP BY product ORDER BY product NULLS FIRST"
)


def sales_total_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_total_by_product(_sales(spark, sf_dir))


SALES_TOP_CITY_SQL = f"""
SELECT city, CAST(t AS DOUBLE) AS total FROM (
  SELECT city, SUM(price) AS t FROM shop_sales GROUP BY city
) WHERE t IS NOT NULL ORDER BY t DESC, city NULLS FIRST LIMIT 1
"""


def sales_top_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_top_city(_sales(spark, sf_dir))


SALES_BOTTOM_CITY_SQL = f"""
SELECT city, CAST(t AS DOUBLE) AS total FROM (
  SELECT city, SUM(price) AS t FROM shop_sales GROUP BY city
) WHERE t IS NOT NULL ORDER BY t, city NULLS FIRST LIMIT 1
"""


def sales_bottom_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_bottom_city(_sales(spark, sf_dir))


SALES_CITY_PRODUCT_TOTALS_SQL = f"""
SELECT city, product, {_TOTAL} AS total, COUNT(*) AS n_sales FROM shop_sales GROUP BY 1, 2
"""


def sales_city_product_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_city_product_totals(_sales(spark, sf_dir))


SALES_TOP_PRODUCT_PER_CITY_SQL = """
SELECT city, product, CAST(t AS DOUBLE) AS total FROM (
  SELECT city, product, t,
         row_number() OVER (PARTITION BY city ORDER BY t DESC, product NULLS FIRST) AS rn
  FROM (SELECT city, product, SUM(price) AS t FROM shop_sales GROUP BY 1, 2)
  WHERE t IS NOT NULL
) WHERE rn = 1
"""


def sales_top_product_per_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_top_product_per_city(_sales(spark, sf_dir))


SALES_CITY_SHARE_SQL = """
SELECT city, CAST(t AS DOUBLE) AS total,
       CAST(t AS DOUBLE) * 100.0 / NULLIF(CAST((SELECT SUM(price) FROM shop_sales) AS DOUBLE), 0) AS share_pct
FROM (SELECT city, SUM(price) AS t FROM shop_sales GROUP BY city)
"""


def sales_city_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_city_share(_sales(spark, sf_dir))


SALES_PRODUCT_SHARE_SQL = """
SELECT product, CAST(t AS DOUBLE) AS total,
       CAST(t AS DOUBLE) * 100.0 / NULLIF(CAST((SELECT SUM(price) FROM shop_sales) AS DOUBLE), 0) AS share_pct
FROM (SELECT product, SUM(price) AS t FROM shop_sales GROUP BY product)
"""


def sales_product_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_product_share(_sales(spark, sf_dir))


SALES_YEAR_OVER_YEAR_BY_CITY_SQL = f"""
WITH t AS (
  SELECT city, {_YEAR} AS year, SUM(price) AS total FROM shop_sales
  WHERE regexp_full_match({_YEAR}, '[0-9]{{4}}') GROUP BY 1, 2
)
SELECT a.city, a.year, CAST(a.total AS DOUBLE) AS total, CAST(b.total AS DOUBLE) AS prev_total,
       CAST(a.total - b.total AS DOUBLE) * 100.0 / NULLIF(CAST(b.total AS DOUBLE), 0) AS growth_pct
FROM t a LEFT JOIN t b
  ON a.city IS NOT DISTINCT FROM b.city AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1
"""


def sales_year_over_year_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_year_over_year_by_city(_sales(spark, sf_dir))


SALES_PRICE_STATS_BY_PRODUCT_SQL = """
SELECT product, COUNT(*) AS n_sales, COUNT(price) AS n_priced, MIN(price) AS min_price,
       MAX(price) AS max_price, CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS avg_price
FROM shop_sales GROUP BY product
"""


def sales_price_stats_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_price_stats_by_product(_sales(spark, sf_dir))


SALES_REFUNDS_BY_CITY_SQL = """
SELECT city,
       COALESCE(CAST(SUM(price) FILTER (WHERE price > 0) AS DOUBLE), 0.0) AS gross,
       COALESCE(CAST(SUM(price) FILTER (WHERE price < 0) AS DOUBLE), 0.0) AS refunds,
       COUNT(*) FILTER (WHERE price < 0) AS n_refunds
FROM shop_sales GROUP BY city HAVING COUNT(price) > 0
"""


def sales_refunds_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_refunds_by_city(_sales(spark, sf_dir))


SALES_MONTHLY_TOTALS_SQL = f"""
SELECT date_trunc('month', {_ISO_DATE})::DATE AS month, {_TOTAL} AS total, COUNT(*) AS n_sales
FROM shop_sales GROUP BY 1
"""


def sales_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_monthly_totals(_sales(spark, sf_dir))


SALES_DAILY_TOTALS_SQL = f"""
SELECT {_ISO_DATE} AS day, {_TOTAL} AS total, COUNT(*) AS n_sales FROM shop_sales GROUP BY 1
"""


def sales_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_daily_totals(_sales(spark, sf_dir))


# No SQL: DuckDB's nfc_normalize and Python's NFC agree, but its trim and
# lower differ from the documented folding on rare characters.
def sales_normalized_city_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_normalized_city_totals(_sales(spark, sf_dir))


def sales_price_median_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_price_median_by_product(_sales(spark, sf_dir))


def sales_record_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.sales_record_quality(spark, _sales(spark, sf_dir))


SALES_LATE_ENTRIES_SQL = f"""
SELECT date_trunc('month', d)::DATE AS month, COUNT(*) AS n_sales,
       COUNT(*) FILTER (WHERE received_at > d::TIMESTAMPTZ + INTERVAL 30 DAY) AS n_late,
       CAST(COUNT(*) FILTER (WHERE received_at > d::TIMESTAMPTZ + INTERVAL 30 DAY) AS DOUBLE) * 100.0
         / COUNT(*) AS late_pct
FROM (SELECT {_ISO_DATE} AS d, received_at FROM shop_sales) WHERE d IS NOT NULL GROUP BY 1
"""


def sales_late_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales.sales_late_entries(_sales(spark, sf_dir))


_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) AS rn FROM shop_sales
) WHERE rn = 1
"""

SALES_TOTAL_BY_CITY_CURRENT_SQL = f"""
SELECT city, {_TOTAL} AS total, COUNT(*) AS n_sales FROM ({_LATEST_SQL}) GROUP BY city
"""


def sales_total_by_city_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    return versions.sales_total_by_city_current(_sales(spark, sf_dir))


CURRENT_SALES_SQL = _LATEST_SQL


# Names of cities and products with their spelling folded, and exact money sums.
_FOLDED = "nullif(lower(nfc_normalize(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))), '')"
_CURRENT = "(SELECT DISTINCT ON (sale_id) * FROM shop_sales ORDER BY sale_id, received_at DESC)"

SALES_PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT sale_id, {_FOLDED.format("product")} AS product_key, price, abs(price) AS amount FROM {_CURRENT} WHERE price IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY amount) AS place, COUNT(*) OVER (PARTITION BY product_key) AS n FROM priced
), quartiles AS (
  SELECT product_key, MIN(amount) FILTER (WHERE 4 * place >= n) AS q1, MIN(amount) FILTER (WHERE 4 * place >= 3 * n) AS q3 FROM placed GROUP BY 1
)
SELECT p.sale_id, p.product_key, p.price, q.q1, q.q3
FROM priced p JOIN quartiles q ON p.product_key IS NOT DISTINCT FROM q.product_key
WHERE 2 * amount < 2 * q1 - 3 * (q3 - q1) OR 2 * amount > 2 * q3 + 3 * (q3 - q1)
"""


def sales_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sales_checks.sales_price_outliers(versions.current_sales(_sales(spark, sf_dir)))


def sales_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exported text against typed records; lines delivered twice count once."""
    text = parsing.distinct_lines(parsing.sales_parse(tables.sale_text(spark, sf_dir)))
    return sales_checks.sales_reconciliation(text, versions.current_sales(_sales(spark, sf_dir)))


def sales_forecast_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    totals = forecast.monthly_city_totals(versions.current_sales(_sales(spark, sf_dir)))
    return forecast.sales_forecast_by_city(write_table(totals, new_run_dir(spark, "monthly_city_totals")))


SALES_CHANGE_DRIVERS_SQL = f"""
WITH monthly AS (
  SELECT date_trunc('month', {_ISO_DATE})::DATE AS month, {_FOLDED.format("product")} AS product_key,
         COUNT(*) AS n, (SUM(price) * 10000)::HUGEINT AS units
  FROM {_CURRENT} WHERE price IS NOT NULL AND {_ISO_DATE} IS NOT NULL GROUP BY 1, 2
), later AS (
  SELECT (month + INTERVAL 1 YEAR)::DATE AS month, product_key, n, units FROM monthly
), keys AS (
  SELECT month, product_key FROM monthly UNION SELECT month, product_key FROM later
), both_years AS (
  SELECT k.*, coalesce(m.n, 0) AS n, coalesce(l.n, 0) AS pn, coalesce(m.units, 0) AS units, coalesce(l.units, 0) AS prev
  FROM keys k
  LEFT JOIN monthly m ON m.month = k.month AND m.product_key IS NOT DISTINCT FROM k.product_key
  LEFT JOIN later l ON l.month = k.month AND l.product_key IS NOT DISTINCT FROM k.product_key
  WHERE k.month BETWEEN (SELECT MIN(month) FROM later) AND (SELECT MAX(month) FROM monthly)
), split AS (
  SELECT *, CASE WHEN pn = 0 THEN units
    ELSE sign((n - pn) * prev) * ((2 * abs((n - pn) * prev) + pn) // (2 * pn)) END AS volume
  FROM both_years
)
SELECT month, product_key, n AS n_sales, pn AS prev_n_sales, units / 10000 AS total, prev / 10000 AS prev_total,
       volume / 10000 AS volume_effect, (units - prev - volume) / 10000 AS price_effect
FROM split
"""


def sales_change_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Why each product's revenue changed within a year: more sales, or higher prices."""
    totals = sales_changes.monthly_product_totals(versions.current_sales(_sales(spark, sf_dir)))
    return sales_changes.sales_change_drivers(write_table(totals, new_run_dir(spark, "monthly_product_totals")))


SALES_REVISION_TRIANGLE_SQL = f"""
WITH dated AS (
  SELECT DISTINCT sale_id, received_at, price, date_trunc('month', {_ISO_DATE})::DATE AS month FROM shop_sales
), ends AS (
  SELECT month, unnest(generate_series(month + INTERVAL 1 MONTH,
    (SELECT date_trunc('month', MAX(received_at)::TIMESTAMP) + INTERVAL 1 MONTH FROM dated), INTERVAL 1 MONTH))::DATE AS as_of
  FROM (SELECT DISTINCT month FROM dated WHERE month IS NOT NULL)
), known AS (
  SELECT as_of, sale_id, arg_max(struct_pack(price := price, month := month), received_at) AS latest
  FROM dated JOIN (SELECT DISTINCT as_of FROM ends) ON received_at::TIMESTAMP < as_of GROUP BY 1, 2
), totals AS (
  SELECT e.month, e.as_of, COUNT(k.sale_id) AS n_sales, coalesce(SUM(k.latest.price), 0) AS total
  FROM ends e LEFT JOIN known k ON k.as_of = e.as_of AND k.latest.month = e.month GROUP BY 1, 2
)
SELECT *, total - lag(total) OVER (PARTITION BY month ORDER BY as_of) AS change FROM totals
"""


def sales_revision_triangle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How late entries and corrections changed each month's revenue, month end by month end."""
    known = history.with_periods(_sales(spark, sf_dir), "sale_id", "received_at")
    return sales_changes.sales_revision_triangle(write_table(sales_changes.monthly_revisions(known), new_run_dir(spark, "monthly_revisions")))
