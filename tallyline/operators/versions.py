"""Current versions of records that are corrected by later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.sales import _finish, _totals_by


def latest_version(records: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows with equal key and version are identical, so any of them is kept.
    Columns of the latest row are taken as they are (NULLs are not filled from
    older versions). A ``max_by`` aggregate keeps one candidate per key in each
    task before the shuffle, so a sale corrected many times costs no more than
    one row per task.
    """
    cols = records.columns
    best = records.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return best.select(*(F.col("_row")[c].alias(c) for c in cols))


def current_sales(sales: DataFrame) -> DataFrame:
    """The latest version of each sale (by sale_id and received_at)."""
    return latest_version(sales, "sale_id", "received_at")


def sales_total_by_city_current(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per city over the current version of each sale."""
    current = current_sales(sales)
    return _finish(_totals_by(current, ["city"], with_count=True), ["city", "total", "n_sales"])
