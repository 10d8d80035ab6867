"""Writing result tables and reading them back.

A job that writes a table returns the table as read back from storage, so
later steps start from the written files instead of re-running the job's
lineage, and a lost executor only costs the tasks of the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return it read back.

    An existing folder is an error unless ``replace`` is set; only a caller
    rewriting a folder it made itself (a retried stream batch) sets it.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table folder; with a schema, an empty folder reads as no rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
