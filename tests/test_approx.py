"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_support import table_dir
from tallyline.operators import approx, sales, weblog
from tallyline.sources import tables

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def requests(spark, request):
    return tables.web_requests(spark, table_dir(request.param))


def _within(estimate: float, exact: int, rel: float = 0.05) -> bool:
    return abs(estimate - exact) <= rel * exact


def test_distinct_ips(requests):
    exact = requests.select("ip").distinct().count()
    assert _within(approx.log_approx_distinct_ips(requests).first().approx_ips, exact)


def test_distinct_resources(requests):
    exact = requests.select("resource").distinct().count()
    assert _within(approx.log_approx_distinct_resources(requests).first().approx_resources, exact)


def test_distinct_ips_by_day(requests):
    got = {r.day: r for r in approx.log_approx_distinct_ips_by_day(requests).collect()}
    exact = weblog.with_event_time(requests).groupBy(
        F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")).alias("day")
    ).agg(F.count_distinct("ip").alias("n_ips"), F.count("*").alias("n"))
    rows = exact.collect()
    assert set(got) == {r.day for r in rows}
    for r in rows:
        assert got[r.day].n_requests == r.n
        assert _within(got[r.day].approx_ips, r.n_ips)


def test_top_ips_heavy_hitters(requests):
    n = requests.count()
    counts = {r.ip: r.n_requests for r in weblog.log_requests_by_ip(requests).collect()}
    c5 = sorted(counts.values(), reverse=True)[4]
    got = approx.log_approx_top_ips(requests).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 5
    ips = {r.ip for r in got}
    for ip, c in counts.items():
        if c > c5 + 0.001 * n:
            assert ip in ips
        if c < c5 - 0.001 * n:
            assert ip not in ips
    for r in got:
        assert abs(r.est_requests - counts[r.ip]) <= 0.001 * n


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return v in values and at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_size_percentiles(requests):
    sizes = [r.size_bytes for r in requests.where("size_bytes IS NOT NULL").select("size_bytes").collect()]
    got = approx.log_size_percentiles(requests).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(sizes, v, q)


def test_size_percentiles_empty(spark):
    empty = spark.createDataFrame([], "size_bytes bigint")
    assert tuple(approx.log_size_percentiles(empty).first()) == (None, None, None)


def test_price_median_by_product(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    prices: dict = {}
    for r in shop.where("price IS NOT NULL").select("product", "price").collect():
        prices.setdefault(r.product, []).append(r.price)
    got = sales.sales_price_median_by_product(shop).collect()
    assert {r.product for r in got} == set(prices)
    for r in got:
        assert r.n_priced == len(prices[r.product])
        assert _rank_ok(prices[r.product], r.median_price, 0.5)


def test_sample_is_bernoulli_and_repeatable(requests):
    n = requests.count()
    a = approx.log_sample_requests(requests)
    b = approx.log_sample_requests(requests)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.subtract(requests).count() == 0
