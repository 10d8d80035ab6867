"""Data-quality checks of typed sales records.

``sales_record_quality`` counts the rows failing each check so a bad feed is
caught before reports are built from it. Every check is an aggregate that
Spark computes with partial steps; the Unicode check runs on distinct
(city, product) pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import salesformat as sf

CHECKS = [
    "null_price",
    "null_city",
    "null_product",
    "bad_date",
    "padded_city",
    "not_nfc",
    "repeated_row",
    "superseded",
]


def _per_row_counts(sales: DataFrame) -> DataFrame:
    """One row with the counts of the checks that look at single rows."""
    city = F.col("city")
    return sales.agg(
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(city.isNull()).alias("null_city"),
        F.count_if(F.col("product").isNull()).alias("null_product"),
        F.count_if(sf.iso_date("date_text").isNull()).alias("bad_date"),
        F.count_if(city != sf.strip_space(city)).alias("padded_city"),
    )


def _not_nfc(sales: DataFrame) -> DataFrame:
    pairs = sales.groupBy("city", "product").agg(F.count("*").alias("_n"))
    bad = ~F.coalesce(sf.is_nfc(F.col("city")), F.lit(True)) | ~F.coalesce(
        sf.is_nfc(F.col("product")), F.lit(True)
    )
    return pairs.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias("not_nfc"))


def _repeated_rows(sales: DataFrame) -> DataFrame:
    groups = sales.groupBy(*sales.columns).agg(F.count("*").alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))


def _superseded(sales: DataFrame) -> DataFrame:
    versions = sales.groupBy("sale_id", "received_at").agg(F.count("*").alias("_n"))
    per_sale = versions.groupBy("sale_id").agg(
        (F.sum("_n") - F.max_by("_n", "received_at")).alias("_old")
    )
    return per_sale.agg(F.coalesce(F.sum("_old"), F.lit(0)).alias("superseded"))


def sales_record_quality(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """``check, n_rows``: one row per check, always all eight.

    null_price, null_city, null_product; bad_date (not a real yyyy-MM-dd
    date); padded_city (surrounding whitespace); not_nfc (city or product not
    in Unicode NFC form); repeated_row (copies beyond the first of identical
    rows); superseded (rows whose sale has a later version).
    Each count is a scalar subquery, so the eight values are gathered into one
    small row without joining the aggregates.
    """
    per_row = _per_row_counts(sales).select(F.struct("*").alias("_c")).scalar()
    values = {name: per_row.getField(name) for name in CHECKS[:5]}
    values["not_nfc"] = _not_nfc(sales).scalar()
    values["repeated_row"] = _repeated_rows(sales).scalar()
    values["superseded"] = _superseded(sales).scalar()
    stacked = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("check"),
                    F.coalesce(values[name].cast("bigint"), F.lit(0).cast("bigint")).alias("n_rows"),
                )
                for name in CHECKS
            )
        )
    )
    return spark.range(1).select(stacked)
