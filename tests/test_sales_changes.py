"""Change drivers and revisions of revenue on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from table_support import table_dir
from tallyline.operators import sales_changes
from tallyline.operators.versions import current_sales
from tallyline.plans.history import with_periods
from tallyline.sources import tables

VERSIONS = "sale_id long, date_text string, product string, price decimal(18,4), received_at timestamp"


def _versions(spark, rows):
    return spark.createDataFrame([(i, d, p, None if x is None else Decimal(x), at) for i, d, p, x, at in rows], VERSIONS)


def test_drivers_by_hand(spark):
    day = datetime(2025, 6, 1)
    sold = [
        ("2023-05-02", "Tée", "1"), ("2023-05-03", " tÉE", "1"), ("2023-05-04", "tée", "0.0001"),  # mean 0.6667
        ("2024-05-01", "Tée", "5"), ("2024-05-01", None, "2"), ("2023-06-01", "cup", "-3"),
        ("2024-06-30", "pen", "4"), ("2024-06-30", "pen", None), ("June", "pen", "4"), ("2024-04-30", "pen", "7"),
    ]
    rows = _versions(spark, [(i, d, p, x, day) for i, (d, p, x) in enumerate(sold)])
    got = sales_changes.sales_change_drivers(sales_changes.monthly_product_totals(rows))
    assert [got.schema[c].dataType.simpleString() for c in got.columns[4:]] == ["decimal(28,4)"] * 4
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    found = {tuple(r[:2]): tuple(map(str, r[2:])) for r in got.collect()}
    assert found == {
        # Two sales fewer at a mean of 2.0001 / 3 = 0.6667: -1.3334.
        (may, "tée"): ("1", "3", "5.0000", "2.0001", "-1.3334", "4.3333"),
        (may, None): ("1", "0", "2.0000", "0.0000", "2.0000", "0.0000"),
        (june, "cup"): ("0", "1", "0.0000", "-3.0000", "3.0000", "0.0000"),
        (june, "pen"): ("1", "0", "4.0000", "0.0000", "4.0000", "0.0000"),
    }


def test_revisions_by_hand(spark):
    rows = [
        (1, "2025-01-10", "x", "10", datetime(2025, 1, 10)), (1, "2025-01-10", "x", "10", datetime(2025, 1, 10)),
        (1, "2025-01-10", "x", "12", datetime(2025, 2, 1)),  # at midnight: counts from March on
        (1, "2025-02-10", "x", "12", datetime(2025, 3, 5)),  # moves to another month
        (2, "2025-02-20", "x", None, datetime(2025, 1, 2)),  # entered ahead of its date
        (3, "someday", "x", "1", datetime(2025, 4, 2)), (4, "2031-01-01", "x", "1", datetime(2025, 1, 1)),
    ]
    history = with_periods(_versions(spark, rows), "sale_id", "received_at")
    got = sales_changes.sales_revision_triangle(sales_changes.monthly_revisions(history))
    found = {(r[0].month, r[1].month): (r[2], float(r[3]), None if r[4] is None else float(r[4])) for r in got.collect()}
    assert found == {
        (1, 2): (1, 10, None), (1, 3): (1, 12, 2), (1, 4): (0, 0, -12), (1, 5): (0, 0, 0),
        (2, 3): (1, 0, None), (2, 4): (2, 12, 12), (2, 5): (2, 12, 0),
    }


def test_last_revision_is_the_current_revenue(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    got = sales_changes.sales_revision_triangle(sales_changes.monthly_revisions(with_periods(shop, "sale_id", "received_at"))).collect()
    last = max(r["as_of"] for r in got)
    totals = sales_changes.monthly_product_totals(current_sales(shop)).groupBy("month").agg({"total": "sum"}).collect()
    assert {r["month"]: r["total"] for r in got if r["as_of"] == last and r["total"]} == {m: t for m, t in totals if t and m < last}
