"""Readers for the Parquet tables the jobs work on.

A table folder holds one ``<name>.parquet`` per table. Reading is lazy: column
pruning and filters of later operators reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = "access_lines"
SALE_TEXT = "sale_text"
SHOP_SALES = "shop_sales"
WEB_REQUESTS = "web_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw access-log lines: file_path, line_no, received_at, value."""
    return read_table(spark, root, ACCESS_LINES)


def sale_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales export lines: file_path, line_no, received_at, value."""
    return read_table(spark, root, SALE_TEXT)


def shop_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales records with corrections: sale_id, date_text, city, product, price, received_at."""
    return read_table(spark, root, SHOP_SALES)


def web_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests: request_id, ip, time_text, method, resource, status, size_bytes, received_at."""
    return read_table(spark, root, WEB_REQUESTS)
