"""Laws that tie the queries together: totals add up, shares sum to 100, counts cover every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_support import table_dir
from tallyline.operators import parsing, sales, weblog
from tallyline.operators.versions import current_sales, sales_total_by_city_current
from tallyline.sources import tables

FOLDERS = ["odd", "sf0.01"]


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


@pytest.fixture(scope="module", params=FOLDERS)
def shop(spark, request):
    return tables.shop_sales(spark, table_dir(request.param))


@pytest.fixture(scope="module", params=FOLDERS)
def requests(spark, request):
    return tables.web_requests(spark, table_dir(request.param))


def test_revenue_adds_up(shop):
    grand = sales.sales_grand_total(shop).first().total
    for part in (
        sales.sales_total_by_city(shop),
        sales.sales_total_by_product(shop),
        sales.sales_total_by_year_city(shop),
        sales.sales_monthly_totals(shop),
        sales.sales_daily_totals(shop),
        sales.sales_city_product_totals(shop),
    ):
        assert _sum(part, "total") == pytest.approx(grand, rel=1e-12)
    rollup = sales.sales_rollup_year_city(shop).where("level = 'all'").first().total
    assert rollup == pytest.approx(grand, rel=1e-12)


def test_subtotals_equal_their_details(shop):
    rows = sales.sales_year_subtotals(shop).collect()
    details, subtotals = {}, {}
    for r in rows:
        target = subtotals if r.is_subtotal else details
        if r.total is not None:
            target[r.year] = target.get(r.year, 0.0) + r.total
    assert details.keys() == subtotals.keys()
    for year, total in subtotals.items():
        assert details[year] == pytest.approx(total, rel=1e-12)


def test_counts_cover_every_row(shop, requests):
    n_sales = sales.sales_transaction_count(shop).first().n_sales
    assert _sum(sales.sales_count_by_product(shop), "n_sales") == n_sales
    assert _sum(sales.sales_normalized_city_totals(shop), "n_sales") == n_sales
    n = weblog.log_request_count(requests).first().n_requests
    for part in (
        weblog.log_requests_by_ip(requests),
        weblog.log_requests_by_resource(requests),
        weblog.log_requests_by_status(requests),
        weblog.log_status_class_counts(requests),
        weblog.log_method_counts(requests),
        weblog.log_requests_by_client(requests),
    ):
        assert _sum(part, "n_requests") == n


def test_shares_add_up_to_100(shop, requests):
    assert _sum(weblog.log_status_distribution(requests), "pct") == pytest.approx(100.0)
    assert _sum(weblog.log_status_class_counts(requests), "pct") == pytest.approx(100.0)
    assert _sum(sales.sales_city_share(shop).where("total IS NOT NULL"), "share_pct") == pytest.approx(100.0)
    assert _sum(sales.sales_product_share(shop).where("total IS NOT NULL"), "share_pct") == pytest.approx(100.0)


def test_refunds_and_gross_make_the_total(shop):
    by_city = {r.city: r.total for r in sales.sales_total_by_city(shop).collect()}
    for r in sales.sales_refunds_by_city(shop).collect():
        assert r.gross + r.refunds == pytest.approx(by_city[r.city], rel=1e-12, abs=1e-6)
        assert r.refunds <= 0


def test_current_versions(shop):
    current = current_sales(shop)
    assert current.count() == shop.select("sale_id").distinct().count()
    assert _sum(sales_total_by_city_current(shop), "n_sales") == current.count()


def test_unique_clients_never_exceed_requests(requests):
    assert weblog.log_unique_clients_by_path(requests).where("n_clients > n_requests").count() == 0


def test_on_malformed_choice(spark):
    lines = tables.sale_text(spark, table_dir("odd"))
    assert parsing.sales_parse(lines, on_malformed="drop").count() == parsing.sales_parse(lines).count()
    with pytest.raises(Exception, match="malformed sales line"):
        parsing.sales_parse(lines, on_malformed="fail").count()
    with pytest.raises(ValueError):
        parsing.sales_parse(lines, on_malformed="skip")
