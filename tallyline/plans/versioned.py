"""Tables kept as a folder of numbered versions.

Each version is a complete Parquet table in ``<root>/<prefix><number>``. A
version counts once its ``_SUCCESS`` marker exists, so a write that dies
half-way is never read. Writing version N again replaces it, which makes
re-running a step (a retried stream batch, a repeated merge) idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.outputs import read_table, write_table


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def version_path(root: str, number: int, prefix: str = "version=") -> str:
    return f"{root}/{prefix}{number:09d}"


def _newest(spark: SparkSession, root: str, prefix: str, below: float = float("inf")) -> int | None:
    """The newest complete version under ``below``: one listing, and a check of the newest few only."""
    fs, hroot, jvm = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()]
    for number in sorted((int(n[len(prefix):]) for n in names if n.startswith(prefix)), reverse=True):
        if number < below and fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, number, prefix), "_SUCCESS")):
            return number
    return None


def newest_version(spark: SparkSession, root: str, prefix: str = "version=") -> int | None:
    """The newest complete version, if any."""
    return _newest(spark, root, prefix)


def latest_before(spark: SparkSession, root: str, number: int, prefix: str = "version=") -> int | None:
    """The newest complete version below ``number``, if any."""
    return _newest(spark, root, prefix, number)


def read_version(spark: SparkSession, root: str, number: int, prefix: str = "version=") -> DataFrame:
    return read_table(spark, version_path(root, number, prefix))


def read_latest(spark: SparkSession, root: str, prefix: str = "version=") -> DataFrame | None:
    """The newest complete version, or None when nothing was written yet."""
    newest = _newest(spark, root, prefix)
    return None if newest is None else read_version(spark, root, newest, prefix)


def write_version(df: DataFrame, root: str, number: int, prefix: str = "version=") -> DataFrame:
    """Write ``df`` as version ``number`` and return it read back.

    An unfinished earlier attempt at the same version (a retried stream batch)
    is replaced; a complete version is never rewritten with other content,
    because a retried batch recomputes the same rows.
    """
    return write_table(df, version_path(root, number, prefix), replace=True)


class Versions:
    """Writes versions one after the other and removes its own old ones.

    Only versions that this object wrote are removed, and the newest ``keep``
    stay, so a reader of the current version has time to finish.
    """

    def __init__(self, root: str, keep: int = 10):
        self._root, self._keep, self._written = root, keep, []

    def write(self, df: DataFrame, number: int) -> DataFrame:
        stored = write_version(df, self._root, number)
        if number not in self._written:
            self._written.append(number)
        while len(self._written) > self._keep:
            fs, path, _ = _hadoop_fs(df.sparkSession, version_path(self._root, self._written.pop(0)))
            fs.delete(path, True)
        return stored
