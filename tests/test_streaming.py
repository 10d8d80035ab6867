"""Streaming jobs: after a stop and a restart, the final tables equal the batch answers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_support import rows_equal, table_dir
from tallyline.functions import logformat as lf
from tallyline.operators import parsing, weblog
from tallyline.operators.versions import sales_total_by_city_current
from tallyline.sources import tables
from tallyline.streaming import aggregates, ingest

FOLDER = "odd"


def _deliver_and_run(spark, table, start_job, n=4):
    """Land n slices of ``table``, the newest first; run the job after half and after all."""
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, checkpoint = f"{run}/landing", f"{run}/out", f"{run}/checkpoint"
    # Slices hold consecutive received_at values; equal values share a slice.
    t = F.unix_micros("received_at").cast("double")
    bounds = table.select(t.alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    parts = [table.where((t >= F.lit(lo)) & (t < F.lit(hi))) for lo, hi in zip(edges[:-1], edges[1:])]
    parts = parts[::-1]  # a backfill: nothing may be dropped for being old
    for i in range(n // 2):
        parts[i].write.parquet(f"{landing}/d{i:03d}")
    query = start_job(spark, f"{landing}/*", out, checkpoint)
    query.awaitTermination()
    assert query.exception() is None
    for i in range(n // 2, n):
        parts[i].write.parquet(f"{landing}/d{i:03d}")
    query = start_job(spark, f"{landing}/*", out, checkpoint)
    query.awaitTermination()
    assert query.exception() is None
    return out


def _same(left, right):
    ok, msg = rows_equal(left.collect(), right.collect())
    assert ok, msg


@pytest.fixture(scope="module")
def requests(spark):
    return tables.web_requests(spark, table_dir(FOLDER))


@pytest.fixture(scope="module")
def distinct_requests(requests):
    return requests.dropDuplicates(["request_id"])


def test_log_ingest(spark):
    lines = tables.access_lines(spark, table_dir(FOLDER))
    out = _deliver_and_run(spark, lines, ingest.start_log_ingest)
    expected = parsing.distinct_lines(parsing.log_parse(lines, keep=parsing.LINE_KEY))
    _same(ingest.ingested_requests(spark, out), expected)
    quarantined = ingest.quarantined_lines(spark, out).select("file_path", "line_no", "value")
    _same(quarantined, parsing.log_malformed_lines(lines))


def test_sales_ingest(spark):
    lines = tables.sale_text(spark, table_dir(FOLDER))
    out = _deliver_and_run(spark, lines, ingest.start_sales_ingest)
    _same(ingest.ingested_sales(spark, out), parsing.distinct_lines(parsing.sales_parse(lines)))
    quarantined = ingest.quarantined_lines(spark, out).select("file_path", "line_no", "value", "reason")
    _same(quarantined, parsing.sales_malformed_lines(lines))


def test_error_rate(spark, requests, distinct_requests):
    out = _deliver_and_run(spark, requests, aggregates.start_error_rate)
    _same(aggregates.read_result(spark, out), weblog.log_error_rate(distinct_requests))


def test_status_counts(spark, requests, distinct_requests):
    out = _deliver_and_run(spark, requests, aggregates.start_status_counts)
    _same(aggregates.read_result(spark, out), weblog.log_status_distribution(distinct_requests))


def test_top_ips(spark, requests, distinct_requests):
    out = _deliver_and_run(spark, requests, aggregates.start_top_ips)
    result = aggregates.read_result(spark, out).orderBy("rank")
    assert [tuple(r) for r in result.collect()] == [tuple(r) for r in weblog.log_top_ips(distinct_requests).collect()]


def test_hourly_counts(spark, requests, distinct_requests):
    out = _deliver_and_run(spark, requests, aggregates.start_hourly_counts)
    t = lf.event_time("time_text")
    on_time = distinct_requests.where(
        t.isNotNull() & (F.unix_micros("received_at") - F.unix_micros(t) <= F.lit(8 * 86400 * 1_000_000))
    )
    _same(aggregates.read_result(spark, out), weblog.log_requests_by_hour(on_time))


def test_city_totals_apply_corrections(spark):
    sales = tables.shop_sales(spark, table_dir(FOLDER))
    out = _deliver_and_run(spark, sales, aggregates.start_city_totals)
    _same(aggregates.read_city_totals(spark, out), sales_total_by_city_current(sales))
