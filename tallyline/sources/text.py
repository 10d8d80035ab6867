"""Distributed reading of UTF-8 text files into lines.

``scan_text_lines`` gives one row per line, blank lines included, with the
file it came from (relative to the folder read) and its 1-based position in
that file. ``read_text_lines`` gives the lines alone, for jobs that need no
positions. Lines are split on LF only; one CR right before the LF is removed,
any other character is kept, except that Spark's reader drops a byte-order
mark at the start of a file.

A small file is read whole by one task, which numbers its lines. Large files are
split across tasks: their lines are stored with each line's file block and
place, and the place of every block (one row per 128 MB or so of text) is sent to
all tasks, which turn it into positions in the file. The text itself is never
shuffled, however much there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir


# Files up to this size are read whole.
WHOLE_BYTES = 32 << 20
_BYTE_ORDER_MARK = "\ufeff"


def _root_path(spark: SparkSession, root: str) -> str:
    """The URI path of ``root`` as Spark reports it for files below it (percent-encoded)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"


def _relative(uri: F.Column, root_path: str) -> F.Column:
    """Path of a file URI below the root, decoded from its URI form."""
    start = F.instr(uri, root_path)
    rel = F.substring(uri, start + F.lit(len(root_path)), F.lit(1 << 20))
    # A '+' is literal in a URI path; protect it from form decoding.
    return F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))


def _read(spark: SparkSession, root: str, pattern: str, whole: bool = False) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return reader.text(root, wholetext=True) if whole else reader.text(root, lineSep="\n")


def _line() -> F.Column:
    return F.regexp_replace("value", r"\r\z", "").alias("value")


def _small_file_lines(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """uri, line_no and value of the lines of all small files."""
    # Spark applies this filter to the list of files, so large ones are never opened.
    files = _read(spark, root, pattern, whole=True).where(F.col("_metadata.file_size") <= WHOLE_BYTES)
    text = F.when(F.startswith("value", F.lit(_BYTE_ORDER_MARK)), F.substring("value", 2, (1 << 31) - 1)).otherwise(F.col("value"))
    texts = files.select(F.col("_metadata.file_path").alias("uri"), text.alias("text")).where("text <> ''")
    # The last line feed ends the last line and begins none.
    ended = F.when(F.endswith("text", F.lit("\n")), F.substring("text", F.lit(1), F.char_length("text") - 1)).otherwise(F.col("text"))
    lines = texts.select("uri", F.posexplode(F.split(ended, "\n")).alias("at", "value"))
    return lines.select("uri", (F.col("at") + 1).cast("long").alias("line_no"), _line())


def _large_file_lines(spark: SparkSession, root: str, pattern: str) -> DataFrame | None:
    """uri, line_no and value of the lines of all large files, if there are any; stored on the way."""
    files = _read(spark, root, pattern).where(F.col("_metadata.file_size") > WHOLE_BYTES)
    if files.isEmpty():
        return None
    uri, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    numbered = files.select(uri.alias("uri"), F.xxhash64(uri, block).alias("part"), block.alias("block"), F.monotonically_increasing_id().alias("place"), _line())
    lines = write_table(numbered, new_run_dir(spark, "text-lines"))
    # Lines of one file block are read in order by one task, so their places are
    # consecutive; the first place and the count of every block locate its lines.
    blocks = lines.groupBy("uri", "part", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Three numbers for each block of a large file: some 20 MB for 100 TB of text.
    shifts = blocks.select("part", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(shifts), ["part", "block"]).select("uri", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def read_text_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every line of the text files under ``root`` as ``value``, without positions, in one lazy pass."""
    return _read(spark, root, pattern).select(_line())


def scan_text_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every line of the text files under ``root`` as (file_path, line_no, value).

    ``pattern`` selects files recursively below ``root`` (default: all).
    Compressed files (gzip, bzip2) are read transparently. Lines of large files
    are written once to the session's shared folder and numbered from there, so
    how Spark splits the files never matters to a later read.
    """
    root_path = _root_path(spark, root)
    lines, large = _small_file_lines(spark, root, pattern), _large_file_lines(spark, root, pattern)
    if large is not None:
        lines = lines.union(large)
    return lines.select(_relative(F.col("uri"), root_path).alias("file_path"), "line_no", "value")
