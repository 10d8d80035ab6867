"""Sales operators: revenue, counts and rankings over typed sales rows.

Input is any DataFrame with ``date_text, city, product, price`` (price a
decimal), such as the parsed export text or typed sales records. Keys are
compared exactly: case, padding and Unicode form distinguish values, and NULL
is a group of its own. Sums are exact decimal sums, returned as doubles.

Each operator also accepts a *sales summary* (see ``sales_summary``): rows
already aggregated by year, city and product with ``amount`` and ``n_rows``.
Revenue and counts then add up the partial sums, so a report can compute all
its sections from one small aggregate instead of rescanning the sales.

Every keyed aggregate is a hash aggregate with a partial step before the
shuffle, so a city holding a third of all sales costs one row per task, not a
hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import salesformat as sf
from tallyline.operators.common import count_if, share_pct

_SUMMARY_MARK = "n_rows"


def _is_summary(df: DataFrame) -> bool:
    return _SUMMARY_MARK in df.columns


def _exact_sum(df: DataFrame) -> Column:
    """Exact decimal revenue of a group (NULL when no price is known)."""
    return F.sum("amount") if _is_summary(df) else F.sum("price")


def _row_count(df: DataFrame) -> Column:
    if _is_summary(df):
        return F.coalesce(F.sum(_SUMMARY_MARK), F.lit(0)).cast("bigint")
    return F.count("*")


def _with_year(df: DataFrame) -> DataFrame:
    return df if "year" in df.columns else df.withColumn("year", sf.sale_year("date_text"))


def sales_summary(sales: DataFrame) -> DataFrame:
    """Sales aggregated by (year, city, product): amount, n_priced, n_rows.

    The grain every sales report section can be computed from. Its size is the
    number of distinct (year, city, product) triples, not the number of sales.
    """
    return _with_year(sales).groupBy("year", "city", "product").agg(
        F.sum("price").alias("amount"),
        F.count("price").alias("n_priced"),
        F.count("*").alias(_SUMMARY_MARK),
    )


def sales_with_year(sales: DataFrame) -> DataFrame:
    """Every row plus ``year``: the first four characters of date_text, as text."""
    return sales.withColumn("year", sf.sale_year("date_text"))


def _totals_by(sales: DataFrame, keys: list[str], with_count: bool = False) -> DataFrame:
    df = _with_year(sales) if "year" in keys else sales
    aggs = [_exact_sum(df).alias("_exact")]
    if with_count:
        aggs.append(_row_count(df).alias("n_sales"))
    return df.groupBy(*keys).agg(*aggs)


def _finish(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumn("total", F.col("_exact").cast("double")).select(*cols)


def sales_total_by_city(sales: DataFrame) -> DataFrame:
    """Revenue per city (``city, total``), in city order, NULL city first."""
    return _finish(_totals_by(sales, ["city"]), ["city", "total"]).orderBy(F.asc_nulls_first("city"))


def sales_grand_total(sales: DataFrame) -> DataFrame:
    """Sum of all known prices (``total``); NULL when no price is known."""
    return sales.agg(_exact_sum(sales).cast("double").alias("total"))


def sales_total_by_year_city(sales: DataFrame) -> DataFrame:
    """Revenue per (year, city), ordered by year then city."""
    return _finish(_totals_by(sales, ["year", "city"]), ["year", "city", "total"]).orderBy(
        F.asc_nulls_first("year"), F.asc_nulls_first("city")
    )


def sales_year_subtotals(sales: DataFrame) -> DataFrame:
    """Year-and-city revenue, each year followed by its subtotal row.

    ``year, city, total, is_subtotal``; a subtotal has city NULL and
    is_subtotal true. There is no all-years row. One aggregate over two
    grouping sets, not two scans.
    """
    df = _with_year(sales)
    agg = df.groupingSets([["year", "city"], ["year"]], "year", "city").agg(
        _exact_sum(df).alias("_exact"), F.grouping("city").alias("_g")
    )
    return (
        agg.select(
            "year",
            "city",
            F.col("_exact").cast("double").alias("total"),
            (F.col("_g") == 1).alias("is_subtotal"),
        )
        .orderBy(F.asc_nulls_first("year"), "is_subtotal", F.asc_nulls_first("city"))
    )


def sales_rollup_year_city(sales: DataFrame) -> DataFrame:
    """Revenue by year and city, year subtotals and one grand total.

    ``level`` is ``year_city``, ``year`` or ``all``, so NULL keys of the detail
    level are told apart from subtotal rows.
    """
    df = _with_year(sales)
    agg = df.rollup("year", "city").agg(_exact_sum(df).alias("_exact"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("year_city"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "year", "city", F.col("_exact").cast("double").alias("total"))


def sales_transaction_count(sales: DataFrame) -> DataFrame:
    """Number of sales rows, repeats and corrections included (``n_sales``)."""
    return sales.agg(_row_count(sales).alias("n_sales"))


def sales_average_price(sales: DataFrame) -> DataFrame:
    """Grand total divided by the number of rows (``avg_price``).

    Rows without a price count in the divisor. NULL with no rows or no price.
    """
    avg = F.try_divide(_exact_sum(sales).cast("double"), _row_count(sales).cast("double"))
    return sales.agg(avg.alias("avg_price"))


def sales_count_by_product(sales: DataFrame) -> DataFrame:
    """Number of sales per product (``product, n_sales``), in product order."""
    return sales.groupBy("product").agg(_row_count(sales).alias("n_sales")).orderBy(
        F.asc_nulls_first("product")
    )


def sales_total_by_product(sales: DataFrame) -> DataFrame:
    """Revenue per product (``product, total``), in product order."""
    return _finish(_totals_by(sales, ["product"]), ["product", "total"]).orderBy(
        F.asc_nulls_first("product")
    )


def _extreme_city(sales: DataFrame, highest: bool) -> DataFrame:
    totals = _totals_by(sales, ["city"]).where(F.col("_exact").isNotNull())
    first = F.desc("_exact") if highest else F.asc("_exact")
    best = totals.orderBy(first, F.asc_nulls_first("city")).limit(1)
    return _finish(best, ["city", "total"])


def sales_top_city(sales: DataFrame) -> DataFrame:
    """The city with the highest revenue; ties go to the smaller city name."""
    return _extreme_city(sales, highest=True)


def sales_bottom_city(sales: DataFrame) -> DataFrame:
    """The city with the lowest revenue; ties go to the smaller city name."""
    return _extreme_city(sales, highest=False)


def sales_city_product_totals(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per (city, product)."""
    agg = _totals_by(sales, ["city", "product"], with_count=True)
    return _finish(agg, ["city", "product", "total", "n_sales"])


def sales_top_product_per_city(sales: DataFrame) -> DataFrame:
    """For each city, the product with the most revenue (``city, product, total``).

    Cities whose totals are all NULL are left out; ties go to the smaller
    product. Picked with one min_by aggregate per city, so each task keeps a
    single candidate per city before the shuffle.
    """
    pairs = _totals_by(sales, ["city", "product"]).where(F.col("_exact").isNotNull())
    # Smallest (-total, product) is the largest total, then the smaller
    # product name with NULL smallest.
    best = pairs.groupBy("city").agg(
        F.min_by(F.struct("_exact", "product"), F.struct(-F.col("_exact"), F.col("product"))).alias("_best")
    )
    return best.select(
        "city",
        F.col("_best.product").alias("product"),
        F.col("_best._exact").cast("double").alias("total"),
    )


def sales_city_share(sales: DataFrame) -> DataFrame:
    """Each city's revenue and its percentage of all revenue.

    The grand total is a scalar subquery over the city totals, so no row-wise
    cross join and no single-partition window is needed however many cities
    there are.
    """
    by_city = _totals_by(sales, ["city"])
    grand = by_city.select(F.sum("_exact")).scalar()
    return by_city.select(
        "city",
        F.col("_exact").cast("double").alias("total"),
        share_pct(F.col("_exact"), grand).alias("share_pct"),
    )


def sales_product_share(sales: DataFrame) -> DataFrame:
    """Each product's revenue and its percentage of all revenue.

    ``product, total, share_pct``; the grand total is a scalar subquery over
    the product totals.
    """
    by_product = _totals_by(sales, ["product"])
    grand = by_product.select(F.sum("_exact")).scalar()
    return by_product.select(
        "product",
        F.col("_exact").cast("double").alias("total"),
        share_pct(F.col("_exact"), grand).alias("share_pct"),
    )


def sales_year_over_year_by_city(sales: DataFrame) -> DataFrame:
    """Revenue per (city, year) with the previous year's total and the growth.

    Only four-digit years take part; prev_total is the same city's total for
    year - 1, NULL when that year has no rows for the city.
    """
    df = _with_year(sales).where(F.col("year").rlike(r"^[0-9]{4}$"))
    agg = df.groupBy("city", "year").agg(_exact_sum(df).alias("_exact"))
    w = Window.partitionBy("city").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_exact = F.lag("_exact").over(w)
    is_prev = prev_year.cast("int") == F.col("year").cast("int") - 1
    out = agg.select(
        "city",
        "year",
        F.col("_exact").alias("_exact"),
        F.when(is_prev, prev_exact).alias("_prev"),
    )
    growth = F.try_divide(
        (F.col("_exact") - F.col("_prev")).cast("double") * F.lit(100.0), F.col("_prev").cast("double")
    )
    return out.select(
        "city",
        "year",
        F.col("_exact").cast("double").alias("total"),
        F.col("_prev").cast("double").alias("prev_total"),
        growth.alias("growth_pct"),
    )


def sales_price_stats_by_product(sales: DataFrame) -> DataFrame:
    """Per product: n_sales, n_priced, min_price, max_price, avg_price."""
    return sales.groupBy("product").agg(
        F.count("*").alias("n_sales"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.try_divide(F.sum("price").cast("double"), F.count("price").cast("double")).alias("avg_price"),
    )


def sales_refunds_by_city(sales: DataFrame) -> DataFrame:
    """Per city with a known price: gross sales, refunds (negative) and refund count."""
    price = F.col("price")
    agg = sales.groupBy("city").agg(
        F.count("price").alias("_n_priced"),
        F.sum(F.when(price > 0, price)).alias("_gross"),
        F.sum(F.when(price < 0, price)).alias("_refunds"),
        count_if(price < 0).alias("n_refunds"),
    )
    zero = F.lit(0.0)
    return agg.where(F.col("_n_priced") > 0).select(
        "city",
        F.coalesce(F.col("_gross").cast("double"), zero).alias("gross"),
        F.coalesce(F.col("_refunds").cast("double"), zero).alias("refunds"),
        "n_refunds",
    )


def sales_monthly_totals(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per calendar month of a strict yyyy-MM-dd date.

    Rows whose date_text is not such a date (NULL included) form the NULL month.
    """
    df = sales.withColumn("month", sf.sale_month("date_text"))
    return _finish(_totals_by(df, ["month"], with_count=True), ["month", "total", "n_sales"])


def sales_daily_totals(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per calendar day of a strict yyyy-MM-dd date.

    ``day, total, n_sales``; rows whose date_text is not such a date (NULL
    included) form the NULL day.
    """
    df = sales.withColumn("day", sf.iso_date("date_text"))
    return _finish(_totals_by(df, ["day"], with_count=True), ["day", "total", "n_sales"])


def sales_normalized_city_totals(sales: DataFrame) -> DataFrame:
    """Revenue per city with spelling folded (``city_key, total, n_sales``).

    city_key is the city stripped of surrounding whitespace, NFC-normalized and
    lower-cased; NULL or empty is one NULL group. The sales are first reduced
    to one row per exact city spelling, so the Python normalization only sees
    distinct spellings, never the sales rows.
    """
    spellings = sales.groupBy("city").agg(
        _exact_sum(sales).alias("_exact"), _row_count(sales).alias("_n")
    )
    keyed = spellings.withColumn("city_key", sf.nfc_city_key(F.col("city")))
    agg = keyed.groupBy("city_key").agg(
        F.sum("_exact").alias("_exact"), F.sum("_n").cast("bigint").alias("n_sales")
    )
    return _finish(agg, ["city_key", "total", "n_sales"])


def sales_price_median_by_product(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per product (``product, n_priced, median_price``).

    Uses Spark's mergeable quantile summary; the rank error is at most
    1/accuracy of the product's priced rows, and the median is a price that
    occurs in the data.
    """
    priced = sales.where(F.col("price").isNotNull())
    return priced.groupBy("product").agg(
        F.count("*").alias("n_priced"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def sales_late_entries(sales: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Per month of sale: rows, rows entered more than max_delay_days after the sale, share.

    Only rows with a real yyyy-MM-dd date take part; the sale day starts at
    00:00 UTC. Delays are measured on epoch seconds, so the session time zone
    does not matter.
    """
    day = sf.iso_date("date_text")
    df = sales.select(day.alias("_day"), "received_at").where(F.col("_day").isNotNull())
    sale_start_us = F.unix_date("_day").cast("bigint") * F.lit(86_400_000_000)
    limit_us = F.lit(max_delay_days * 86_400_000_000)
    is_late = F.unix_micros("received_at") > sale_start_us + limit_us
    agg = df.groupBy(F.trunc("_day", "month").alias("month")).agg(
        F.count("*").alias("n_sales"), count_if(is_late).alias("n_late")
    )
    return agg.select(
        "month", "n_sales", "n_late", share_pct(F.col("n_late"), F.col("n_sales")).alias("late_pct")
    )
