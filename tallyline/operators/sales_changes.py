"""What moves revenue figures: volumes and prices against last year, and corrections of past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import salesformat as sf

YEAR = 12
_MONEY = "decimal(28,4)"


def monthly_product_totals(current: DataFrame) -> DataFrame:
    """Sales and revenue per month and product: ``month, product_key, n_sales, total``.

    ``current`` has one row per sale. Products whose spellings differ in case,
    padding or Unicode form are one, and so are all sales without a product.
    Sales without a price or a readable month take no part.
    """
    dated = current.select(sf.sale_month("date_text").alias("month"), "product", "price").where("month is not null and price is not null")
    spelled = dated.groupBy("month", "product").agg(F.count("*").alias("n_sales"), F.sum("price").alias("total"))
    keyed = spelled.withColumn("product_key", sf.nfc_city_key(F.col("product")))
    return keyed.groupBy("month", "product_key").agg(F.sum("n_sales").alias("n_sales"), F.sum("total").cast(_MONEY).alias("total"))


def _volume_effect() -> Column:
    """Last year's mean price times the change in sales, to four decimals, halves away from zero."""
    # In whole ten-thousandths, so that nothing is rounded twice.
    change = "(n_sales - prev_n_sales) * cast(prev_total * 10000 as decimal(32,0))"
    rounded = f"if({change} < 0, -1, 1) * ((2 * abs({change}) + prev_n_sales) div (2 * prev_n_sales))"
    return F.expr(f"cast(cast({rounded} as decimal(28,0)) / 10000 as {_MONEY})")


def sales_change_drivers(totals: DataFrame) -> DataFrame:
    """Each product's revenue change against the same month a year earlier, split in two.

    ``month, product_key, n_sales, prev_n_sales, total, prev_total,
    volume_effect, price_effect``. ``totals`` come from
    ``monthly_product_totals``; they are read twice, so store them first.
    volume_effect is what the change in the number of sales would have brought
    at last year's mean price, or all revenue if there was no sale then;
    price_effect is the rest of the change. Months without a year before them
    are left out.

    Every total is counted for its own month and, as the earlier one, for the
    month a year later, so that one aggregate puts both side by side.
    """
    span = totals.select(F.struct(F.add_months(F.min("month"), YEAR).alias("first"), F.max("month").alias("last"))).scalar()
    none = F.lit(0).cast("long")
    no_money = F.lit(0).cast(_MONEY)
    own = totals.select("month", "product_key", "n_sales", none.alias("prev_n_sales"), "total", no_money.alias("prev_total"))
    earlier = totals.select(
        F.add_months("month", YEAR).alias("month"), "product_key", none.alias("n_sales"), F.col("n_sales").alias("prev_n_sales"),
        no_money.alias("total"), F.col("total").alias("prev_total"),
    )
    counts, sums = ["n_sales", "prev_n_sales"], ["total", "prev_total"]
    both = own.unionByName(earlier).where((F.col("month") >= span["first"]) & (F.col("month") <= span["last"]))
    both = both.groupBy("month", "product_key").agg(*[F.sum(c).alias(c) for c in counts], *[F.sum(c).cast(_MONEY).alias(c) for c in sums])
    split = both.withColumn("volume_effect", F.when(F.col("prev_n_sales") > 0, _volume_effect()).otherwise(F.col("total")))
    return split.withColumn("price_effect", (F.col("total") - F.col("prev_total") - F.col("volume_effect")).cast(_MONEY))


def _next_month(moment: str) -> Column:
    """First day (UTC) of the month after the one of a timestamp."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def monthly_revisions(history: DataFrame) -> DataFrame:
    """What each month's revenue gained or lost by the next month end: ``month, as_of, n_sales, total``.

    ``history`` has every version of each sale with valid_from and valid_to. A
    version counts from the first month end after it came until the first one
    after its successor came. Rows with null for ``month`` are for versions
    without a readable date.
    """
    came, went = _next_month("valid_from"), _next_month("valid_to")
    change = lambda as_of, sign: F.struct(
        as_of.alias("as_of"), F.lit(sign).alias("n"), (F.coalesce("price", F.lit(0)) * sign).cast("decimal(20,4)").alias("amount")
    )
    # A version without a successor never goes.
    steps = history.select(sf.sale_month("date_text").alias("month"), F.inline(F.array(change(came, 1), change(went, -1))))
    return steps.where("as_of is not null").groupBy("month", "as_of").agg(
        F.sum("n").cast("long").alias("n_sales"), F.sum("amount").cast(_MONEY).alias("total")
    )


def sales_revision_triangle(revisions: DataFrame) -> DataFrame:
    """Each sales month's revenue as it was known at every later month end.

    ``month, as_of, n_sales, total, change``. ``revisions`` come from
    ``monthly_revisions``; they are read three times, so store them first.
    ``as_of`` runs over the first days (UTC) of the months after ``month``, up
    to the first one by which all versions had come. ``change`` is the
    difference from the figure a month earlier, null in a month's first row.
    """
    last = revisions.select(F.max("as_of")).scalar()
    dated = revisions.where("month is not null")
    after = F.add_months("month", 1)
    # Sales entered ahead of their date first count at the end of their month.
    known = dated.withColumn("as_of", F.greatest("as_of", after))
    ends = F.when(after <= last, F.sequence(after, last, F.expr("interval 1 month")))
    grid = dated.select("month").distinct().select("month", F.explode(ends).alias("as_of"))
    every = known.where(F.col("as_of") <= last).unionByName(
        grid.select("month", "as_of", F.lit(0).cast("long").alias("n_sales"), F.lit(0).cast(_MONEY).alias("total"))
    )
    steps = every.groupBy("month", "as_of").agg(F.sum("n_sales").alias("n"), F.sum("total").cast(_MONEY).alias("step"))
    month = Window.partitionBy("month").orderBy("as_of")
    return steps.select(
        "month", "as_of", F.sum("n").over(month).alias("n_sales"), F.sum("step").over(month).cast(_MONEY).alias("total"),
        F.when(F.row_number().over(month) > 1, F.col("step")).alias("change"),
    )
