"""Report jobs run over a folder of tables.

Each function takes a SparkSession and the folder of Parquet tables, writes
its report below a fresh run folder of the shared checkpoint location and
returns the report read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import reports, workspace
from tallyline.sources import tables


def sales_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = workspace.new_run_dir(spark, "sales_report")
    return reports.sales_report_job(tables.sale_text(spark, sf_dir), out)


def log_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = workspace.new_run_dir(spark, "log_report")
    return reports.log_report_job(tables.access_lines(spark, sf_dir), out)


def sales_report_from_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = workspace.new_run_dir(spark, "sales_report")
    return reports.sales_report_from_table(tables.shop_sales(spark, sf_dir), out)


def log_report_from_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = workspace.new_run_dir(spark, "log_report")
    return reports.log_report_from_table(tables.web_requests(spark, sf_dir), out)


def all_reports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales job then log job, each independent; both reports with a ``job`` column."""
    out = workspace.new_run_dir(spark, "all_reports")
    result, _ = reports.run_all_reports(
        spark, tables.sale_text(spark, sf_dir), tables.access_lines(spark, sf_dir), out
    )
    return result
