"""Batch jobs that turn delivered text into tables and quarantine what they reject.

Each job makes a single pass over the input text and a single write: the
accepted and the rejected rows go to one table partitioned by ``outcome``, so
``outcome=valid`` and ``outcome=quarantine`` are two tables that Spark reads
with partition pruning. Results are returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions import logformat as lf
from tallyline.operators import parsing
from tallyline.plans.outputs import read_table, write_table

VALID = "valid"
QUARANTINE = "quarantine"

SALES_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def _outcome(reason: str) -> F.Column:
    return F.when(F.col(reason).isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("outcome")


def split_sales_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse sales text into ``out_dir``; return (valid sales, quarantined lines).

    Valid rows have ``file_path, line_no, date_text, city, product, price``;
    quarantined rows ``file_path, line_no, value, reason``. Every input row is
    kept as delivered (repeats stay repeated).
    """
    classified = parsing.sales_classify(lines)
    rows = classified.select(
        "file_path", "line_no", *parsing.SALE_FIELDS,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        _outcome("reason"),
    )
    write_table(rows, out_dir, partition_by=["outcome"])
    stored = read_table(lines.sparkSession, out_dir, SALES_LINE_SCHEMA)
    valid = stored.where(F.col("outcome") == VALID).select(
        "file_path", "line_no", *parsing.SALE_FIELDS
    )
    quarantine = stored.where(F.col("outcome") == QUARANTINE).select(
        "file_path", "line_no", "value", "reason"
    )
    return valid, quarantine


def quarantine_table(rejected: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected lines as a quarantine table and return it read back."""
    return write_table(rejected, out_dir)


def archive_requests_by_day(requests: DataFrame, archive_dir: str, run_id: str) -> DataFrame:
    """Write requests into ``archive_dir`` partitioned by UTC request day.

    Only the days present in ``requests`` are replaced (dynamic partition
    overwrite); other days already in the folder stay untouched. Rows whose
    time cannot be read go to the partition of NULL days. Every row carries
    ``run_id``, so the returned ``day, n_requests`` counts exactly the rows this
    run wrote, read back from the archive.

    Rows are first rebalanced by day: small days share a task and a large one is
    split over several, so the number of files follows the size of the data.
    """
    day = lf.utc_day(lf.event_time("time_text")).alias("day")
    rows = requests.select("*", F.lit(run_id).alias("run_id"), day)
    (
        rows.hint("rebalance", "day")
        .sortWithinPartitions("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(archive_dir)
    )
    stored = read_archive(requests, archive_dir)
    written = stored.where(F.col("run_id") == run_id)
    return written.groupBy(F.col("day").cast("date").alias("day")).agg(F.count("*").alias("n_requests"))


def read_archive(requests: DataFrame, archive_dir: str) -> DataFrame:
    """The archive folder with ``day`` read as a date."""
    schema = T.StructType(
        requests.schema.fields
        + [T.StructField("run_id", T.StringType()), T.StructField("day", T.DateType())]
    )
    return read_table(requests.sparkSession, archive_dir, schema)
