"""Keep a current table that holds the latest version of each record.

The table is a folder of numbered versions (see ``versioned``). A merge reads
the newest complete version, adds the incoming rows, keeps the latest row per
key and writes the result as the next version. Merging the same rows again, or
the same rows in several batches in any order, gives the same content, because
the latest row per key does not depend on arrival order (rows with equal key
and version are identical).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.versions import latest_version
from tallyline.plans import versioned, workspace
from tallyline.sources import tables


def merge_latest(
    spark: SparkSession, table_dir: str, updates: DataFrame, key: str, version: str
) -> DataFrame:
    """Merge ``updates`` into the current table by ``key``; return the new version.

    A row replaces the stored row of its key only when its ``version`` column is
    greater; NULL columns of the newest row stay NULL. The merge is one
    aggregate over the stored and the incoming rows, with a partial step that
    keeps one candidate per key and task.
    """
    newest = versioned.newest_version(spark, table_dir)
    rows = updates
    if newest is not None:
        current = versioned.read_version(spark, table_dir, newest)
        rows = current.unionByName(updates.select(*current.columns))
    merged = latest_version(rows, key, version)
    return versioned.write_version(merged, table_dir, (newest or 0) + 1)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current table, or None when nothing was merged yet."""
    return versioned.read_latest(spark, table_dir)


def shop_sales_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the sales record feed into a new current-sales table; return it."""
    table_dir = workspace.new_run_dir(spark, "current_sales")
    return merge_latest(spark, table_dir, tables.shop_sales(spark, sf_dir), "sale_id", "received_at")
