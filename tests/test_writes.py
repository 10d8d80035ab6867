"""Jobs that write tables: merges, archives and quarantines."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import functions as F

from table_support import rows_equal, table_dir
from tallyline.operators import parsing
from tallyline.operators.versions import current_sales
from tallyline.plans import ingest, upsert, versioned
from tallyline.sources import tables


def _same(left, right):
    ok, msg = rows_equal(left.collect(), right.collect())
    assert ok, msg


def test_merge_keeps_latest_and_is_idempotent(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    table = tempfile.mkdtemp(prefix="current-") + "/sales"
    expected = current_sales(shop)
    first = upsert.merge_latest(spark, table, shop, "sale_id", "received_at")
    _same(first, expected)
    again = upsert.merge_latest(spark, table, shop, "sale_id", "received_at")
    _same(again, expected)
    assert versioned.newest_version(spark, table) == 2


def test_merge_in_batches_in_any_order(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    table = tempfile.mkdtemp(prefix="current-") + "/sales"
    late, early = shop.where(F.col("sale_id") % 3 == 0), shop.where(F.col("sale_id") % 3 != 0)
    newest = shop.where(F.col("received_at") >= F.lit("2024-06-01"))
    older = shop.where(F.col("received_at") < F.lit("2024-06-01"))
    for batch in (newest, late, older, early):
        upsert.merge_latest(spark, table, batch, "sale_id", "received_at")
    _same(upsert.read_current(spark, table), current_sales(shop))


def test_unfinished_version_is_ignored(spark):
    table = tempfile.mkdtemp(prefix="current-") + "/t"
    spark.range(3).write.parquet(versioned.version_path(table, 1))
    spark.range(5).write.parquet(versioned.version_path(table, 2))
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(versioned.version_path(table, 2) + "/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert versioned.read_latest(spark, table).count() == 3


def test_archive_replaces_only_days_present(spark):
    lines = tables.access_lines(spark, table_dir("odd"))
    requests = parsing.distinct_lines(parsing.log_parse(lines, keep=parsing.LINE_KEY))
    archive = tempfile.mkdtemp(prefix="archive-") + "/requests"
    first = ingest.archive_requests_by_day(requests, archive, uuid.uuid4().hex)
    counts = {r.day: r.n_requests for r in first.collect()}
    assert sum(counts.values()) == requests.count()
    some_day = sorted(d for d in counts if d is not None)[3]
    one_day = requests.where(F.col("time_text").startswith(some_day.strftime("%d/%b/%Y")))
    second = {r.day: r.n_requests for r in ingest.archive_requests_by_day(one_day, archive, "rerun").collect()}
    assert set(second) <= {some_day, some_day.replace(day=some_day.day - 1), some_day.replace(day=some_day.day + 1)}
    stored = ingest.read_archive(requests, archive)
    after = {r.day: r.n for r in stored.groupBy("day").agg(F.count("*").alias("n")).collect()}
    for day, n in counts.items():
        if day not in second:
            assert after[day] == n
        else:
            assert after[day] == second[day]


def test_split_sales_lines_covers_every_row(spark):
    lines = tables.sale_text(spark, table_dir("odd"))
    out = tempfile.mkdtemp(prefix="lines-") + "/lines"
    valid, quarantine = ingest.split_sales_lines(lines, out)
    assert valid.count() + quarantine.count() == lines.count()
    _same(valid, parsing.sales_parse(lines))


def test_archive_keeps_unreadable_times(spark):
    # Made-up requests: one with a readable time, one without.
    rows = [("a", 1, "1.2.3.4", "01/Jan/2025:00:00:01 +0100", "GET", "/", 200, 5),
            ("a", 2, "1.2.3.4", "soon", "GET", "/", 200, 5)]
    requests = spark.createDataFrame(
        rows,
        "file_path string, line_no bigint, ip string, time_text string, method string, "
        "resource string, status int, size_bytes bigint",
    )
    archive = tempfile.mkdtemp(prefix="archive-") + "/requests"
    got = {r.day: r.n_requests for r in ingest.archive_requests_by_day(requests, archive, "r1").collect()}
    assert got == {None: 1, date(2024, 12, 31): 1}
