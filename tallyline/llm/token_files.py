"""Token ids of a corpus as ORC files in document order.

Documents are dealt to tasks by ranges of doc_id, so every file holds a
contiguous range in ascending order. ORC stores the ids with run-length and
bit packing, cuts each file into stripes that separate tasks can read, and
keeps minimum, maximum and a Bloom filter of doc_id per group of rows, so a
lookup of some documents skips the stripes and rows without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm import tokens

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000
# monotonically_increasing_id keeps the partition above this many bits.
_PARTITION_SHIFT = 33


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) into a new folder of ORC files.

    Each row holds doc_id, position (ascending over the whole corpus) and ids,
    which end with the end id. A null text is an empty one; null doc_ids come
    first; rows that share a doc_id are kept and lie side by side. Other
    columns of ``docs`` are ignored. An empty table gives a folder without rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokens.read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shipped.value)
        for batch in batches:
            ids, offsets = encoder.encode(batch.column("text"))
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view("i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "ids"])

    # The hash spreads rows that share one doc_id over several ranges.
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("h"))
        .repartitionByRange("doc_id", "h")
        .sortWithinPartitions("doc_id", "h")
    )
    (
        ordered.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")
        .select("doc_id", F.monotonically_increasing_id().alias("position"), "ids")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.stripe.size", STRIPE_BYTES)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, position and ids as written; a filter on doc_id reaches the files' indexes."""
    return spark.read.schema("doc_id long, position long, ids array<int>").orc(path)


def token_spans(files: DataFrame) -> DataFrame:
    """Where each document's ids lie in the corpus: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. It is summed per
    written partition and then over the partitions' totals, so no task sees
    more than one partition's rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.values.to_numpy(), lists.offsets.to_pylist()
            sums = [tokens.checksum(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            counts = [b - a for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("position"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "position", "n_tokens", "ids_crc32"],
            )

    rows = files.mapInArrow(digest, "doc_id long, position long, n_tokens long, ids_crc32 long").withColumn(
        "part", F.shiftright("position", _PARTITION_SHIFT)
    )
    within = rows.withColumn(
        "in_part", F.coalesce(F.sum("n_tokens").over(_preceding(Window.partitionBy("part"), "position")), F.lit(0))
    )
    totals = files.groupBy(F.shiftright("position", _PARTITION_SHIFT).alias("part")).agg(F.sum(F.size("ids")).alias("n"))
    parts = totals.select(
        "part", F.coalesce(F.sum("n").over(_preceding(Window.partitionBy(), "part")), F.lit(0)).alias("before_part")
    )
    return within.join(parts, "part").select(
        "doc_id", (F.col("before_part") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def _preceding(window, order: str):
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
