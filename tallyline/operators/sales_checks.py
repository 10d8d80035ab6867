"""Checks of sales records: unusual prices, and agreement with the exported text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import salesformat as sf

# Prices have four decimals; as whole numbers of their last one they compare exactly.
_UNITS = 10_000
_MONEY = "decimal(28,4)"


def _units(amount: Column) -> Column:
    return (amount * _UNITS).cast("long")


def sales_price_outliers(current: DataFrame) -> DataFrame:
    """Sales far outside the usual prices of their product: ``sale_id, product_key, price, q1, q3``.

    ``current`` has one row per sale. Amounts are prices without their sign. q1
    and q3 are the amounts a quarter and three quarters up the sorted list of
    the product's amounts; a sale is listed if its amount lies more than one and
    a half times their difference below q1 or above q3. Spellings of a product
    that differ in case, padding or Unicode form are one product (null is one,
    too); sales without a price take no part.

    The quartiles are exact. They come from the number of sales per product and
    amount, so what meets in one place are a product's different amounts, not
    its sales.
    """
    priced = current.where(F.col("price").isNotNull()).select("sale_id", "product", "price", _units(F.abs("price")).alias("amount"))
    spelled = priced.groupBy("product", "amount").agg(F.count("*").alias("n"))
    keys = spelled.select("product").distinct().withColumn("product_key", sf.nfc_city_key(F.col("product")))
    counts = _with_key(spelled, keys).groupBy("product_key", "amount").agg(F.sum("n").alias("n"))
    product = Window.partitionBy("product_key")
    placed = counts.withColumn("upto", F.sum("n").over(product.orderBy("amount"))).withColumn("all", F.sum("n").over(product))
    # The first amount whose sales reach a quarter of all: 4 * upto >= all.
    quartile = lambda quarters: F.min(F.when(F.col("upto") * 4 >= F.col("all") * quarters, F.col("amount")))
    quartiles = placed.groupBy("product_key").agg(quartile(1).alias("low"), quartile(3).alias("high")).withColumnRenamed("product_key", "of")
    bounds = keys.join(quartiles, F.col("product_key").eqNullSafe(F.col("of"))).drop("of")
    amount, low, high = F.col("amount"), F.col("low"), F.col("high")
    far = (2 * amount < 2 * low - 3 * (high - low)) | (2 * amount > 2 * high + 3 * (high - low))
    money = lambda units: (units.cast("decimal(20,0)") / _UNITS).cast(sf.PRICE_TYPE)
    return _with_key(priced, bounds).where(far).select("sale_id", "product_key", "price", money(low).alias("q1"), money(high).alias("q3"))


def _with_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``keys`` has for their exact product."""
    named = keys.withColumnRenamed("product", "spelling")
    return rows.join(named, F.col("product").eqNullSafe(F.col("spelling"))).drop("spelling")


def sales_reconciliation(text_sales: DataFrame, current: DataFrame) -> DataFrame:
    """Sales from exported text next to typed records, per month and city.

    ``month, city_key, n_text, n_table, text_total, table_total, difference``.
    Both inputs have one row per sale. Months that can't be read and cities
    that are missing form groups like any other, and groups that agree are
    listed, too. Each side is added up by its own spellings of cities before
    the two are put together, so nothing is joined.
    """

    def side(sales: DataFrame, text: bool) -> DataFrame:
        sums = sales.groupBy(sf.sale_month("date_text").alias("month"), "city").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
        return sums.withColumn("text", F.lit(text))

    both = side(text_sales, True).unionByName(side(current, False)).withColumn("city_key", sf.nfc_city_key(F.col("city")))
    count = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("total"))), F.lit(0)).cast(_MONEY)
    text, table = F.col("text"), ~F.col("text")
    groups = both.groupBy("month", "city_key").agg(
        count(text).alias("n_text"), count(table).alias("n_table"), total(text).alias("text_total"), total(table).alias("table_total")
    )
    return groups.withColumn("difference", (F.col("text_total") - F.col("table_total")).cast(_MONEY))
