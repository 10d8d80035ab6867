"""Continuous ingestion of delivered text lines.

Lines arrive as Parquet files in a landing folder (``file_path, line_no,
received_at, value``), read by Spark's file stream source in arrival order.
Each job removes repeated deliveries of a line, parses what it can and writes
every line once to a table partitioned by ``outcome``: ``valid`` rows are the
ingested table, ``quarantine`` rows the lines it set aside.

Exactly once: the Parquet file sink records each committed batch in its
``_spark_metadata`` log, and the checkpoint records the source offsets and the
de-duplication state. After a stop, a restart from the same checkpoint
continues where the last committed batch ended, so no line is lost or written
twice. Readers must read the table root (``read_ingested``), which honours the
sink log, never a partition folder directly.

Nothing is too late: a line counts whenever it is delivered, and a copy is
dropped however long after the first it comes. For that, the key of every line
stays in the state store; for long histories use the disk-backed RocksDB
provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions import logformat as lf
from tallyline.operators import parsing

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

VALID = "valid"
QUARANTINE = "quarantine"


def read_deliveries(
    spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing below ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# Copies of a key are first removed within each of this many groups of input
# partitions, so a key delivered very many times is spread over that many
# state tasks; the second pass then sees at most this many copies per key.
DEDUP_SPREAD = 16


def distinct_in_stream(rows: DataFrame, keys: list[str], spread: int = DEDUP_SPREAD) -> DataFrame:
    """Each key once, whatever the order and delay in which copies arrive.

    Two de-duplication passes: by key and input-partition group, then by key.
    The group is taken from the input partition, which a replayed micro-batch
    reads the same way, so replays give the same result.
    """
    marked = rows.withColumn("_spread", F.pmod(F.spark_partition_id(), F.lit(spread)))
    return marked.dropDuplicates([*keys, "_spread"]).dropDuplicates(keys).drop("_spread")


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return distinct_in_stream(lines, parsing.LINE_KEY)


def _start(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def log_lines_outcome(lines: DataFrame) -> DataFrame:
    """Lines as request rows (valid) or kept text (quarantine), with ``outcome``."""
    ok = lf.matches_log_format("value")
    fields = [F.when(ok, lf.log_field(name)).alias(name) for name in parsing.REQUEST_FIELDS]
    return lines.select(
        *parsing.LINE_KEY,
        *fields,
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
    )


def start_log_ingest(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting access-log lines from ``landing`` into ``out_dir``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger`` (default:
    process what is available, then stop).
    """
    lines = read_deliveries(spark, landing, LINE_SCHEMA, max_files_per_trigger)
    rows = log_lines_outcome(_distinct_lines(lines))
    return _start(rows, out_dir, checkpoint, trigger)


def sales_lines_outcome(lines: DataFrame) -> DataFrame:
    """Sales lines parsed (valid) or kept with their reject reason (quarantine)."""
    classified = parsing.sales_classify(lines)
    valid = F.col("reason").isNull()
    return classified.select(
        *parsing.LINE_KEY,
        *parsing.SALE_FIELDS,
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
        F.when(valid, F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
    )


def start_sales_ingest(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting sales export lines from ``landing`` into ``out_dir``."""
    lines = read_deliveries(spark, landing, LINE_SCHEMA, max_files_per_trigger)
    rows = sales_lines_outcome(_distinct_lines(lines))
    return _start(rows, out_dir, checkpoint, trigger)


def read_ingested(spark: SparkSession, out_dir: str, outcome: str = VALID) -> DataFrame:
    """Committed rows of an ingestion table with the given outcome."""
    return spark.read.parquet(out_dir).where(F.col("outcome") == outcome).drop("outcome")


def ingested_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The request table: line key plus the six parsed request columns."""
    return read_ingested(spark, out_dir).select(*parsing.LINE_KEY, *parsing.REQUEST_FIELDS)


def ingested_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sales table: line key plus the parsed sales columns."""
    return read_ingested(spark, out_dir).select(*parsing.LINE_KEY, *parsing.SALE_FIELDS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines set aside by an ingestion job, with their text."""
    return read_ingested(spark, out_dir, QUARANTINE)
