"""Forecasts of monthly revenue, with past forecasts to judge them by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import salesformat as sf

PAST_MONTHS = 12
YEAR = 12


def monthly_city_totals(current: DataFrame) -> DataFrame:
    """Revenue per city and month: ``city_key, month, total``; ``current`` has one row per sale.

    Cities whose spellings differ in case, padding or Unicode form are one.
    Missing cities and unreadable months are groups like any other.
    """
    spelled = current.groupBy(sf.sale_month("date_text").alias("month"), "city").agg(F.sum("price").alias("total"))
    keyed = spelled.withColumn("city_key", sf.nfc_city_key(F.col("city")))
    return keyed.groupBy("city_key", "month").agg(F.coalesce(F.sum("total").cast("double"), F.lit(0.0)).alias("total"))


def sales_forecast_by_city(totals: DataFrame, past_months: int = PAST_MONTHS) -> DataFrame:
    """Each city's expected revenue per month: ``city_key, month, forecast, actual``.

    ``totals`` come from ``monthly_city_totals``; they are read several times, so
    store them first. The months are the last ``past_months`` that the sales
    reach, and the one after them, whose actual revenue is null. Sales without
    a readable month or a city take no part.

    Four simple forecasts compete: the city's mean month so far, its mean over
    the last year, over the last quarter, and the same month a year before. For
    every month, the one with the least squared error in all earlier months and
    cities is used, so no forecast knows anything of its own month or later.
    """
    totals = totals.where("month is not null and city_key is not null")
    span = totals.select(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    first, last = span["first"], span["last"]
    from_month, coming = F.add_months(last, 1 - past_months), F.add_months(last, 1)

    every = F.explode(F.sequence(F.least(first, from_month), coming, F.expr("interval 1 month"))).alias("month")
    grid = totals.select("city_key").distinct().select("city_key", every).join(totals, ["city_key", "month"], "left")
    known = F.when((F.col("month") >= first) & (F.col("month") <= last), F.coalesce("total", F.lit(0.0)))
    city = Window.partitionBy("city_key").orderBy("month")
    mean = lambda months: F.coalesce(F.avg("known").over(city.rowsBetween(-months, -1)), F.lit(0.0))
    forecasts = {
        "so_far": F.coalesce(F.avg("known").over(city.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "year": mean(YEAR), "quarter": mean(3), "year_before": F.coalesce(F.lag("known", YEAR).over(city), F.lit(0.0)),
    }
    tried = grid.withColumn("known", known).select("city_key", "month", "known", *[f.alias(name) for name, f in forecasts.items()])

    # One row per month from here on. Months of the first year have no year before them to compare.
    comparable = (F.col("month") >= F.add_months(first, YEAR)) & (F.col("month") <= last)
    errors = tried.groupBy("month").agg(*[F.sum(F.when(comparable, (F.col(f) - F.col("known")) ** 2)).alias(f) for f in forecasts])
    earlier = Window.partitionBy().orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    ranked = F.array_sort(F.array(*[F.struct(F.coalesce(F.sum(f).over(earlier), F.lit(0.0)), F.lit(i), F.lit(f).alias("name")) for i, f in enumerate(forecasts)]))
    best = errors.select("month", ranked[0]["name"].alias("best"))
    chosen = F.coalesce(*[F.when(F.col("best") == f, F.col(f)) for f in forecasts])
    rows = tried.where(F.col("month") >= from_month).join(best, "month")
    return rows.select("city_key", "month", chosen.alias("forecast"), F.col("known").alias("actual"))
