"""Keep every version of each record with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans import versioned, workspace
from tallyline.sources import tables

PERIOD = ["valid_from", "valid_to"]


def with_periods(versions: DataFrame, key: str, version: str) -> DataFrame:
    """``versions``, each once, with valid_from (its ``version`` time) and valid_to (the next one's, null for the latest)."""
    following = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    return versions.dropDuplicates([key, version]).withColumns({"valid_from": F.col(version), "valid_to": following}).drop(version)


def merge_history(spark: SparkSession, table_dir: str, updates: DataFrame, key: str, version: str) -> DataFrame:
    """Merge versions of records into the history table in ``table_dir``; return the new table.

    A version that arrives ends the period of the one before it. One that
    arrives late splits the period it falls into. Versions that the table has
    already change nothing, so batches may be merged again and in any order.
    Periods are only worked out anew for records that ``updates`` holds. The
    table is a folder of numbered versions (see ``versioned``).
    """
    newest = versioned.newest_version(spark, table_dir)
    if newest is None:
        merged = with_periods(updates, key, version)
    else:
        stored = versioned.read_version(spark, table_dir, newest)
        touched = updates.select(key).distinct()
        known = stored.join(touched, key, "left_semi").withColumnRenamed("valid_from", version).drop("valid_to")
        merged = with_periods(known.unionByName(updates), key, version)
        merged = stored.join(touched, key, "left_anti").unionByName(merged)
    return versioned.write_version(merged, table_dir, (newest or 0) + 1)


def valid_at(history: DataFrame, moment) -> DataFrame:
    """The version of each record that was valid at ``moment`` (a timestamp), without its period."""
    open_ended = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return history.where((F.col("valid_from") <= F.lit(moment)) & open_ended).drop(*PERIOD)


SALES_VERSION_HISTORY_SQL = """
SELECT sale_id, date_text, city, product, price, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY sale_id ORDER BY received_at) AS valid_to
FROM (SELECT DISTINCT * FROM shop_sales)
"""


def sales_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the sales record feed into a new history table; return it."""
    table_dir = workspace.new_run_dir(spark, "sales_history")
    return merge_history(spark, table_dir, tables.shop_sales(spark, sf_dir), "sale_id", "received_at")
