"""Every query with an SQL statement of its result matches it in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from table_support import duck_for, rows_equal, table_dir
from tallyline.plans import  sales_queries
FOLDERS = ["sf0.01", "odd"]

# Queries whose SQL is written for a differently named query function.
RENAMED = {"CURRENT_SALES_SQL": None}


@pytest.fixture(scope="module")
def duck():
    return {f: duck_for(table_dir(f)) for f in FOLDERS}


def test_current_sales_matches_its_sql(spark, duck):
    from tallyline.operators.versions import current_sales
    from tallyline.sources import tables

    df = current_sales(tables.shop_sales(spark, table_dir("odd")))
    ok, msg = rows_equal(df.collect(), duck["odd"].execute(sales_queries.CURRENT_SALES_SQL).fetchall())
    assert ok, msg
