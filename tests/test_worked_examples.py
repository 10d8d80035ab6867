"""Results worked out by hand on a few rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.functions.logformat import referring_page
from tallyline.functions.salesformat import parse_price
from tallyline.operators import parsing, weblog

REQUESTS = "request_id long, ip string, time_text string, method string, resource string, status int, size_bytes long, received_at timestamp"


def _requests(spark, rows):
    """Requests made up for the test: (id, ip, day of January 2025, resource, status, bytes)."""
    full = [(i, ip, f"{day:02d}/Jan/2025:10:00:00 +0000", "GET", path, status, size, datetime(2025, 1, day, 12)) for i, ip, day, path, status, size in rows]
    return spark.createDataFrame(full, REQUESTS)


@pytest.mark.parametrize(
    "text, price",
    [
        ("1e-2147483640", Decimal(0)), ("1e-60000000", Decimal(0)), ("0e400", Decimal(0)), ("-0.0e99999999999", Decimal(0)),
        ("1e400", None), ("1e99999999999", None), ("12.5e1", Decimal(125)), ("0.00005", Decimal("0.0001")), ("1,5", None), ("-3.25", Decimal("-3.25")),
        ("1" + "0" * 40 + "e-40", Decimal(1)),
    ],
)
def test_price_with_any_exponent(spark, text, price):
    assert spark.createDataFrame([(text,)], "t string").select(parse_price(F.col("t"))).first()[0] == price


def test_fastest_growing_paths(spark):
    # Events run from Thursday 2 to Tuesday 14 January: weeks of 4, 7 and 2 days.
    rows = [(1, "a", 2, "/x?q=1", 200, 1)] + [(i, "a", 3, "/x", 200, 1) for i in range(2, 5)]
    rows += [(i, "a", 7, "/x?q=2", 200, 1) for i in range(10, 24)] + [(30, "a", 8, "/y", 200, 1), (30, "a", 8, "/y", 200, 1)]
    rows += [(i, "a", 14, "/y", 200, 1) for i in range(40, 44)] + [(50, "a", 13, "/x", 200, 1)]
    got = [tuple(r) for r in weblog.log_fastest_growing_paths(_requests(spark, rows)).orderBy("week", "rank").collect()]
    assert got == [
        (date(2025, 1, 6), 1, "/x", 1.0, 2.0, 1.0),
        (date(2025, 1, 6), 2, "/y", 0.0, 1 / 7, 1 / 7),
        (date(2025, 1, 13), 1, "/y", 1 / 7, 2.0, 2.0 - 1 / 7),
    ]


def test_equal_rises_go_to_the_smaller_path(spark):
    # Two whole weeks: /b rises from 1 to 3 requests a week, /a from 3 to 5. As fractions both rise by 2/7.
    days = {"/b": [6, 13, 14, 15], "/a": [6, 7, 12, 13, 14, 15, 16, 19]}
    rows = [(100 * len(path) + i + ord(path[1]) * 1000, "c", day, path, 200, 1) for path, at in days.items() for i, day in enumerate(at)]
    got = weblog.log_fastest_growing_paths(_requests(spark, rows)).where("rank <= 2").orderBy("rank").collect()
    assert [(r["rank"], r["path"]) for r in got] == [(1, "/a"), (2, "/b")]


def test_heavy_clients(spark):
    rows = [(i, "busy", 2, "/", 500 if i == 0 else 200, 1) for i in range(197)] + [(200 + i, f"c{i}", 2, "/", 200, 1) for i in range(3)]
    got = weblog.log_heavy_clients(_requests(spark, rows)).collect()
    assert [(r["ip"], r["n_requests"]) for r in got] == [("busy", 197)]


def test_top_error_clients(spark):
    rows = [(1, "b", 2, "/", 404, 1), (2, "a", 2, "/", 500, 1), (3, "c", 2, "/", 200, 1), (4, "b", 2, "/", 499, 1)]
    assert [(r["rank"], r["ip"]) for r in weblog.log_top_error_ips(_requests(spark, rows)).orderBy("rank").collect()] == [(1, "b"), (2, "a")]


def test_broken_links(spark):
    # Log lines made up for the test: what follows the target of each request.
    ends = ['404 - "http://a/p" "agent"', '404 12 "http://a/p"', '200 12 "http://a/p"', '404 12 "-"', '404 12 " "', '404 12 ""', "404 12", '404 12  "http://a/q"', '404 12 "http://a/cut']
    lines = [(f'1.2.3.4 - - [0{i + 1}/Jan/2025:10:00:00 +0100] "GET /gone?x=1 HTTP/1.1" {end}',) for i, end in enumerate(ends)]
    text = spark.createDataFrame(lines, "value string").withColumn("page", referring_page("value"))
    links = weblog.log_broken_links(parsing.log_parse(text, keep=["page"]))
    got = links.select("page", "resource", "n_requests", F.unix_seconds("last_seen")).collect()
    assert [tuple(r) for r in got] == [("http://a/p", "/gone?x=1", 2, 1735808400)]
