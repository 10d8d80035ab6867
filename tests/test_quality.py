"""Record-quality counts and spelling-folded totals against plain-Python readings."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from table_support import table_dir
from tallyline.operators import quality, sales
from tallyline.sources import tables

_WS = " \t\n\x0b\f\r"


def _iso(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def test_record_quality(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    rows = shop.collect()
    latest = defaultdict(lambda: None)
    for r in rows:
        if latest[r.sale_id] is None or r.received_at > latest[r.sale_id]:
            latest[r.sale_id] = r.received_at
    copies = Counter(tuple(r) for r in rows)
    expected = {
        "null_price": sum(r.price is None for r in rows),
        "null_city": sum(r.city is None for r in rows),
        "null_product": sum(r.product is None for r in rows),
        "bad_date": sum(_iso(r.date_text) is None for r in rows),
        "padded_city": sum(r.city is not None and r.city != r.city.strip(_WS) for r in rows),
        "not_nfc": sum(
            any(v is not None and unicodedata.normalize("NFC", v) != v for v in (r.city, r.product)) for r in rows
        ),
        "repeated_row": sum(n - 1 for n in copies.values()),
        "superseded": sum(r.received_at < latest[r.sale_id] for r in rows),
    }
    got = quality.sales_record_quality(spark, shop).collect()
    assert [r.check for r in got] == quality.CHECKS
    assert {r.check: r.n_rows for r in got} == expected
    assert all(v > 0 for v in expected.values())


def test_normalized_city_totals(spark):
    shop = tables.shop_sales(spark, table_dir("odd"))
    totals: dict = defaultdict(lambda: [None, 0])
    for r in shop.select("city", "price").collect():
        key = None if r.city is None else (unicodedata.normalize("NFC", r.city.strip()).lower() or None)
        if r.price is not None:
            totals[key][0] = (totals[key][0] or Decimal(0)) + r.price
        totals[key][1] += 1
    got = {r.city_key: (r.total, r.n_sales) for r in sales.sales_normalized_city_totals(shop).collect()}
    assert set(got) == set(totals)
    for key, (total, n) in totals.items():
        assert got[key][1] == n
        assert (got[key][0] is None) == (total is None)
        if total is not None:
            assert abs(got[key][0] - float(total)) < 1e-6


def test_normalized_totals_ignore_spelling(spark):
    # Made-up spellings of one city: case, padding and decomposed accents.
    rows = [("Évreval", 1), (" ÉVREVAL ", 2), ("Évreval", 3), ("évreval", 4), ("", 5), (None, 6)]
    df = spark.createDataFrame(
        [(c, Decimal(p)) for c, p in rows], "city string, price decimal(18,4)"
    )
    got = {r.city_key: (r.total, r.n_sales) for r in sales.sales_normalized_city_totals(df).collect()}
    assert got == {"évreval": (10.0, 4), None: (11.0, 2)}
