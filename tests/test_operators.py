"""Operator semantics on small made-up tables: ties, NULL groups, empty input."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyline.operators import sales, weblog

SALES_SCHEMA = "date_text string, city string, product string, price decimal(18,4)"
REQUEST_SCHEMA = "ip string, time_text string, method string, resource string, status int, size_bytes bigint"


def _sales(spark, rows):
    return spark.createDataFrame([(d, c, p, None if x is None else Decimal(x)) for d, c, p, x in rows], SALES_SCHEMA)


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_ties_go_to_smaller_key(spark):
    df = _sales(spark, [("2024-01-01", "lyon", "a", "7"), ("2024-01-02", "Lyon", "b", "7"), ("2024-01-03", "Oslo", "a", "9")])
    assert tuple(sales.sales_bottom_city(df).first()) == ("Lyon", 7.0)
    assert tuple(sales.sales_top_city(df).first()) == ("Oslo", 9.0)


def test_null_city_is_a_group_and_sorts_first(spark):
    df = _sales(spark, [("2024-01-01", None, "a", "1"), ("2024-01-01", "B", "a", "2"), ("2024-01-01", "A", None, None)])
    assert [tuple(r) for r in sales.sales_total_by_city(df).collect()] == [(None, 1.0), ("A", None), ("B", 2.0)]
    assert tuple(sales.sales_bottom_city(df).first()) == (None, 1.0)


def test_subtotals_follow_each_year(spark):
    df = _sales(spark, [("2024-01-01", "B", "a", "1"), ("2023-05-01", "A", "a", "2"), ("2024-02-01", "A", "a", "3")])
    rows = [tuple(r) for r in sales.sales_year_subtotals(df).collect()]
    assert rows == [
        ("2023", "A", 2.0, False),
        ("2023", None, 2.0, True),
        ("2024", "A", 3.0, False),
        ("2024", "B", 1.0, False),
        ("2024", None, 4.0, True),
    ]


def test_empty_input(spark):
    df = _sales(spark, [])
    assert sales.sales_grand_total(df).first().total is None
    assert sales.sales_transaction_count(df).first().n_sales == 0
    assert sales.sales_average_price(df).first().avg_price is None
    assert sales.sales_top_city(df).count() == 0
    req = _requests(spark, [])
    assert tuple(weblog.log_error_rate(req).first()) == (0, 0, None)
    assert weblog.log_top_ips(req).count() == 0


def test_top_ips_ranks_without_extending_ties(spark):
    ips = ["b", "a", "c", "d", "e", "f", "a", "b"]
    df = _requests(spark, [(ip, None, "GET", "/", 200, 1) for ip in ips])
    rows = [tuple(r) for r in weblog.log_top_ips(df, k=3).collect()]
    assert rows == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_fewer_keys_than_k(spark):
    df = _requests(spark, [("x", None, "GET", "/a", 200, 1)])
    assert [tuple(r) for r in weblog.log_top_resources(df).collect()] == [(1, "/a", 1)]


def test_status_class_and_errors(spark):
    codes = [0, 99, 101, 200, 299, 300, 399, 400, 499, 500, 599, 600, 999]
    df = _requests(spark, [("x", None, "GET", "/", c, None) for c in codes])
    labels = {r.status: r.status_class for r in weblog.log_with_status_class(df).collect()}
    assert labels[99] == "Autre" and labels[101] == "Autre" and labels[600] == "Autre"
    assert labels[200] == "Succès" and labels[399] == "Redirection"
    assert labels[400] == "Erreur client" and labels[599] == "Erreur serveur"
    assert weblog.log_error_count(df).first().n_errors == 6


def test_event_time_honours_offset(spark):
    df = _requests(
        spark,
        [
            ("x", "01/Jan/2025:04:09:25 +0530", "GET", "/", 200, 1),
            ("x", "31/Dec/2024:23:30:00 -0500", "GET", "/", 500, 1),
            ("x", "garbage", "GET", "/", 200, 1),
        ],
    )
    by_hour = sorted((str(r.hour), r.n_requests, r.n_errors) for r in weblog.log_requests_by_hour(df).collect())
    assert by_hour == [("2024-12-31 22:00:00", 1, 0), ("2025-01-01 04:00:00", 1, 1), ("None", 1, 0)]


def test_path_and_client_folding(spark):
    df = _requests(
        spark,
        [
            ("2001:DB8::1", None, "GET", "/a?x=1", 200, 1),
            (" 2001:db8::1 ", None, "GET", "/a?y=2", 404, 1),
            ("Host.Example", None, "GET", "/A", 200, 1),
        ],
    )
    paths = {r.path: r.n_requests for r in weblog.log_path_counts(df).collect()}
    assert paths == {"/a": 2, "/A": 1}
    clients = {r.client: (r.n_requests, r.n_errors) for r in weblog.log_requests_by_client(df).collect()}
    assert clients == {"2001:db8::1": (2, 1), "host.example": (1, 0)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    df = _sales(spark, [("2024-01-%02d" % (i % 28 + 1), "c%d" % (i % 5), "p%d" % (i % 3), str(i)) for i in range(200)])
    base = sorted(map(tuple, sales.sales_city_product_totals(df).collect()))
    assert sorted(map(tuple, sales.sales_city_product_totals(df.repartition(partitions)).collect())) == base
