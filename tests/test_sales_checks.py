"""Outliers, reconciliation, forecasts and version history of sales on rows made up for the tests."""

from __future__ import annotations

import random
import tempfile
from datetime import date, datetime
from decimal import Decimal

from table_support import rows_equal, table_dir
from tallyline.functions.salesformat import nfc_city_key, sale_month
from tallyline.operators import forecast, sales_checks
from tallyline.operators.versions import current_sales
from tallyline.plans import history, upsert
from tallyline.sources import tables

SALES = "sale_id long, date_text string, city string, product string, price decimal(18,4)"


def _sales(spark, rows):
    return spark.createDataFrame([(i, d, c, p, None if x is None else Decimal(x)) for i, (d, c, p, x) in enumerate(rows)], SALES)


def test_outliers_by_hand(spark):
    # Amounts 1, 2, 2, 3, 4, 4, 7, 8: the second is q1 and the sixth q3, so the limits are -1 and 7.
    prices = ["1", "-2", "2", "3", "4", "4", "7", "8", None]
    rows = [("", "", ["Tée", " tÉe", "Tée"][i % 3], x) for i, x in enumerate(prices)] + [("", "", None, "5"), ("", "", " ", "5")]
    got = sales_checks.sales_price_outliers(_sales(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(7, "tée", Decimal(8), Decimal(2), Decimal(4))]


def test_reconciliation_by_hand(spark):
    text = [("2024-05-01", "Lyon", "x", "2.5"), ("2024-05-30", "LYON ", "x", "1"), ("bad", "Lyon", "x", "1"), ("2024-06-01", "Nice", "x", "3")]
    table = [("2024-05-02", "lyon", "x", "3.5"), ("2024-05-02", "lyon", "x", None), (None, "Lyon", "x", "2"), (None, None, "x", None)]
    got = sales_checks.sales_reconciliation(_sales(spark, text), _sales(spark, table))
    assert [got.schema[c].dataType.simpleString() for c in got.columns[4:]] == ["decimal(28,4)"] * 3
    found = {(r[0], r[1]): tuple(map(float, r[2:])) for r in got.collect()}
    assert found == {
        (date(2024, 5, 1), "lyon"): (2, 2, 3.5, 3.5, 0), (None, "lyon"): (1, 1, 1, 2, -1), (date(2024, 6, 1), "nice"): (1, 0, 3, 0, 3), (None, None): (0, 1, 0, 0, 0),
    }


def _forecasts(current):
    return forecast.sales_forecast_by_city(forecast.monthly_city_totals(current))


def _monthly(spark, months, revenue):
    rows = [(f"{2020 + m // 12}-{m % 12 + 1:02d}-15", city, "x", str(revenue(city, m))) for m in range(months) for city in ("a", "B ") if revenue(city, m) is not None]
    return _sales(spark, rows)


def test_forecasts_use_no_later_sales(spark):
    rng = random.Random(1)
    prices = {(c, m): rng.randint(50, 150) for c in ("a", "B ") for m in range(30)}
    full = _forecasts(_monthly(spark, 30, lambda c, m: prices[c, m])).collect()
    assert len(full) == 26 and all((r["actual"] is None) == (r["month"] == date(2022, 7, 1)) for r in full)
    known = {(r["city_key"], r["month"]): r["forecast"] for r in full}
    earlier = _forecasts(_monthly(spark, 25, lambda c, m: prices[c, m])).collect()
    assert all(abs(r["forecast"] - known[r["city_key"], r["month"]]) < 1e-6 for r in earlier if (r["city_key"], r["month"]) in known)


def test_forecasts_follow_seasons(spark):
    season = [10, 0, 300, 40, 0, 900, 5, 5, 70, 0, 0, 1000]
    got = _forecasts(_monthly(spark, 40, lambda c, m: season[m % 12] or None)).collect()
    assert all(r["forecast"] == season[r["month"].month - 1] for r in got)


def test_forecasts_beat_last_year(spark):
    for folder in ("sf0.01", "odd"):
        current = current_sales(tables.shop_sales(spark, table_dir(folder)))
        got = _forecasts(current).where("actual is not null").collect()
        months = current.select(nfc_city_key("city").alias("city"), "price", sale_month("date_text").alias("m"))
        last_year = {}
        for r in months.where("m is not null").collect():
            key = r["city"], r["m"].replace(year=r["m"].year + 1)
            last_year[key] = last_year.get(key, 0) + float(r["price"] or 0)
        ours = sum((r["forecast"] - r["actual"]) ** 2 for r in got)
        assert ours <= sum((last_year.get((r["city_key"], r["month"]), 0) - r["actual"]) ** 2 for r in got)


VERSIONS = "sale_id long, city string, received_at timestamp"


def test_late_versions_split_periods(spark):
    day = lambda d: datetime(2025, 1, d)
    table = tempfile.mkdtemp(prefix="history-") + "/sales"
    for batch in ([(1, "c", day(9))], [(1, "a", day(1)), (2, None, day(5))], [(1, "b", day(4)), (1, "c", day(9))], [(1, "b", day(4))]):
        got = history.merge_history(spark, table, spark.createDataFrame(batch, VERSIONS), "sale_id", "received_at")
    assert sorted(map(tuple, got.collect())) == [(1, "a", day(1), day(4)), (1, "b", day(4), day(9)), (1, "c", day(9), None), (2, None, day(5), None)]
    assert sorted(map(tuple, history.valid_at(got, day(4)).collect())) == [(1, "b")]


def test_open_periods_are_the_current_sales(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    roots = [tempfile.mkdtemp(prefix="history-") + "/t" for _ in range(2)]
    for part in (shop.where("received_at >= '2024-06-01'"), shop.where("received_at < '2024-06-01'")):
        merged = history.merge_history(spark, roots[0], part, "sale_id", "received_at")
    latest = merged.where("valid_to is null").withColumnRenamed("valid_from", "received_at").select(*shop.columns)
    ok, message = rows_equal(latest.collect(), upsert.merge_latest(spark, roots[1], shop, "sale_id", "received_at").collect())
    assert ok, message
