"""Report tables: every section equals its operator, displays follow the printed format."""

from __future__ import annotations

import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from table_support import table_dir
from tallyline.operators import parsing, sales, weblog
from tallyline.plans import reports
from tallyline.sources import tables


def _half_up(x: float) -> str:
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _label(v) -> str:
    return "null" if v is None else str(v)


@pytest.fixture(scope="module")
def shop(spark):
    return tables.shop_sales(spark, table_dir("odd"))


@pytest.fixture(scope="module")
def sales_report(spark, shop):
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    return {(r.section, r.label): r for r in reports.sales_report_from_table(shop, out).collect()}


def test_sales_sections_equal_operators(shop, sales_report):
    expected = {}
    for r in sales.sales_total_by_city(shop).collect():
        expected[("sales_total_by_city", _label(r.city))] = r.total
    for r in sales.sales_total_by_product(shop).collect():
        expected[("sales_total_by_product", _label(r.product))] = r.total
    for r in sales.sales_total_by_year_city(shop).collect():
        expected[("sales_total_by_year_city", f"{_label(r.year)} {_label(r.city)}")] = r.total
    for r in sales.sales_year_subtotals(shop).where("is_subtotal").collect():
        expected[("sales_year_subtotals", _label(r.year))] = r.total
    for r in sales.sales_count_by_product(shop).collect():
        expected[("sales_count_by_product", _label(r.product))] = float(r.n_sales)
    top = sales.sales_top_city(shop).first()
    bottom = sales.sales_bottom_city(shop).first()
    expected[("sales_top_city", _label(top.city))] = top.total
    expected[("sales_bottom_city", _label(bottom.city))] = bottom.total
    expected[("sales_grand_total", "all")] = sales.sales_grand_total(shop).first().total
    expected[("sales_transaction_count", "all")] = float(sales.sales_transaction_count(shop).first().n_sales)
    expected[("sales_average_price", "all")] = sales.sales_average_price(shop).first().avg_price
    assert set(sales_report) == set(expected)
    for key, value in expected.items():
        got = sales_report[key].value
        assert (got is None and value is None) or got == pytest.approx(value, rel=1e-12), key


def test_sales_displays(sales_report):
    for (section, _), r in sales_report.items():
        if r.value is None:
            assert r.display is None
        elif section == "sales_transaction_count":
            assert r.display == str(int(r.value))
        elif section == "sales_count_by_product":
            assert r.display == f"{int(r.value)} vente(s)"
        else:
            assert r.display == f"{_half_up(r.value)} DH", (section, r.value, r.display)


def test_log_report_matches_operators(spark):
    requests = tables.web_requests(spark, table_dir("odd"))
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    rows = reports.log_report_from_table(requests, out).collect()
    by = {(r.section, r.label): r for r in rows}
    rate = weblog.log_error_rate(requests).first()
    assert by[("log_request_count", "all")].value == rate.n_requests
    assert by[("log_request_count", "all")].display == str(rate.n_requests)
    assert by[("log_error_count", "all")].value == rate.n_errors
    assert by[("log_error_rate", "all")].value == pytest.approx(rate.error_pct)
    assert by[("log_error_rate", "all")].display == f"{_half_up(rate.error_pct)}%"
    for r in weblog.log_top_ips(requests).collect():
        got = by[("log_top_ips", f"{r.rank}. {r.ip}")]
        assert (got.value, got.display) == (r.n_requests, f"{r.n_requests} requêtes")
    for r in weblog.log_top_resources(requests).collect():
        assert by[("log_top_resources", f"{r.rank}. {r.resource}")].value == r.n_requests
    dist = weblog.log_status_distribution(requests).collect()
    for r in dist:
        got = by[("log_status_distribution", f"Code {r.status} ({r.status_class})")]
        assert got.value == r.n_requests
        assert got.display == f"{r.n_requests} requêtes ({_half_up(r.pct)}%)"
    assert len(rows) == 3 + 5 + 5 + len(dist)


def test_log_report_job_parses_text_once(spark):
    lines = tables.access_lines(spark, table_dir("odd"))
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    job = {(r.section, r.label): r.value for r in reports.log_report_job(lines, out).collect()}
    direct = {(r.section, r.label): r.value for r in reports.log_report(parsing.log_parse(lines)).collect()}
    assert job == direct


def test_sales_report_job_quarantines(spark):
    lines = tables.sale_text(spark, table_dir("odd"))
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    report = reports.sales_report_job(lines, out)
    n = {r.label: r.value for r in report.where("section = 'sales_transaction_count'").collect()}
    assert n["all"] == parsing.sales_parse(lines).count()
    quarantine = spark.read.parquet(f"{out}/lines").where("outcome = 'quarantine'")
    assert quarantine.count() == parsing.sales_classify(lines).where("reason IS NOT NULL").count()
    assert quarantine.where("file_path IS NULL OR line_no IS NULL").count() == 0


def test_null_values_have_no_display(spark):
    rows = spark.createDataFrame(
        [("2024-01-01", "A", "p", None)], "date_text string, city string, product string, price decimal(18,4)"
    )
    got = {(r.section, r.label): r for r in reports.sales_report(rows).collect()}
    assert got[("sales_grand_total", "all")].display is None
    assert got[("sales_transaction_count", "all")].display == "1"
    assert ("sales_top_city", "A") not in got


def test_all_reports_runs_logs_when_sales_fail(spark):
    log_lines = tables.access_lines(spark, table_dir("sf0.001"))
    broken_sales = spark.createDataFrame([(1,)], "other int")
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    with pytest.raises(reports.ReportJobsFailed) as failure:
        reports.run_all_reports(spark, broken_sales, log_lines, out)
    assert set(failure.value.outcome.failures) == {"sales"}
    produced = failure.value.reports
    assert {r.job for r in produced.select("job").distinct().collect()} == {"logs"}
    status = {r.job: r.succeeded for r in spark.read.parquet(f"{out}/status").collect()}
    assert status == {"sales": False, "logs": True}
    assert produced.where(F.col("section") == "log_request_count").count() == 1
    assert re.fullmatch(r"\d+", produced.where(F.col("section") == "log_request_count").first().display)


def test_all_junk_log_gives_zero_counts(spark):
    # Made-up lines, none of them a request line.
    lines = spark.createDataFrame([("x", 1, "hello"), ("x", 2, ""), ("x", 3, '1.2.3.4 - - [t] "-" 408 -')],
                                  "file_path string, line_no bigint, value string")
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    rows = {(r.section, r.label): r for r in reports.log_report_job(lines, out).collect()}
    assert set(rows) == {("log_request_count", "all"), ("log_error_count", "all"), ("log_error_rate", "all")}
    assert rows[("log_request_count", "all")].display == "0"
    assert rows[("log_error_rate", "all")].value is None
    assert rows[("log_error_rate", "all")].display is None


def test_empty_sales_report_counts_zero(spark):
    rows = spark.createDataFrame([], "date_text string, city string, product string, price decimal(18,4)")
    got = {(r.section, r.label): r for r in reports.sales_report(rows).collect()}
    assert got[("sales_transaction_count", "all")].display == "0"
    assert got[("sales_grand_total", "all")].display is None
    assert got[("sales_average_price", "all")].value is None
