"""Physical plans: pruned scans, partial aggregation, bounded top-k, no Python on the hot path."""

from __future__ import annotations

import pytest

from table_support import table_dir
from tallyline.plans import log_queries, sales_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
FOLDER = "sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _typed_queries():
    for module in (sales_queries, log_queries):
        for name in dir(module):
            if name.isupper() or name.startswith("_"):
                continue
            fn = getattr(module, name)
            if callable(fn) and fn.__module__ == module.__name__:
                yield pytest.param(fn, id=name)


# These fold the spelling of cities or products.
PYTHON_ALLOWED = {"sales_normalized_city_totals", "sales_record_quality", "sales_price_outliers", "sales_reconciliation", "sales_change_drivers"}


@pytest.mark.parametrize("query", list(_typed_queries()))
def test_no_python_worker(spark, query):
    plan = plan_of(query(spark, table_dir(FOLDER)))
    if query.__name__ in PYTHON_ALLOWED:
        # Python only sees rows after a first aggregation by the spelled keys.
        assert "HashAggregate" in plan.split("ArrowEvalPython")[-1]
    else:
        assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "query",
    [log_queries.log_top_ips, log_queries.log_top_resources, log_queries.log_top_error_resources,
     log_queries.log_top_error_ips, sales_queries.sales_top_city, sales_queries.sales_bottom_city],
)
def test_top_k_is_bounded(spark, query):
    plan = plan_of(query(spark, table_dir(FOLDER)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_per_day_ranking_limits_before_shuffle(spark):
    plan = plan_of(log_queries.log_top_ips_per_day(spark, table_dir(FOLDER)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (log_queries.log_requests_by_ip, "struct<ip:string>"),
        (log_queries.log_error_rate, "struct<status:int>"),
        (sales_queries.sales_total_by_city, "struct<city:string,price:decimal(18,4)>"),
        (log_queries.log_request_count, "struct<>"),
    ],
)
def test_scans_read_only_needed_columns(spark, query, columns):
    assert f"ReadSchema: {columns}" in plan_of(query(spark, table_dir(FOLDER)))


@pytest.mark.parametrize(
    "query", [log_queries.log_requests_by_ip, sales_queries.sales_total_by_city, log_queries.log_path_counts]
)
def test_partial_aggregation_before_shuffle(spark, query):
    plan = plan_of(query(spark, table_dir(FOLDER)))
    assert "partial_" in plan


def test_shares_use_scalar_subquery_not_join(spark):
    for query in (log_queries.log_heavy_clients, sales_queries.sales_city_share):
        plan = plan_of(query(spark, table_dir(FOLDER)))
        assert "Subquery" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
