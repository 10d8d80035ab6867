"""Text parsing: edge cases and a line-by-line Python reading of whole tables."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import Row

from table_support import table_dir
from tallyline.functions.logformat import LOG_PATTERN
from tallyline.operators import parsing
from tallyline.sources import tables

_WS = " \t\n\x0b\f\r"
_PRICE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_LOG = re.compile(LOG_PATTERN, re.ASCII)


def python_sale(value: str):
    """Plain-Python reading of one sales line: (fields, reason)."""
    tokens = re.split(f"[{_WS}]+", value.rstrip(_WS))
    if len(tokens) < 4:
        return None, "too_few_tokens"
    if len(tokens[0]) < 4:
        return None, "short_date"
    if not _PRICE.fullmatch(tokens[3]):
        return None, "bad_price"
    exact = Decimal(tokens[3])
    if abs(exact) >= Decimal(10) ** 15:
        return None, "bad_price"
    with localcontext() as ctx:
        ctx.prec = 60
        price = exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(price) >= Decimal(10) ** 14:
        return None, "bad_price"
    return (tokens[0], tokens[1], tokens[2], price), None


def python_request(value: str):
    m = _LOG.match(value)
    if not m:
        return None
    size = None if m.group(6) == "-" else int(m.group(6))
    if size is not None and size > 2**63 - 1:
        size = None
    return (m.group(1), m.group(2), m.group(3), m.group(4), int(m.group(5)), size)


def _lines(spark, values):
    rows = [Row(file_path="f.txt", line_no=i + 1, value=v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, value string")


# Sales lines made up for the test: valid ones, then malformed ones.
SALES_VALID = [
    ("2023-12-31 Lyon Lampe 10.50", ("2023-12-31", "Lyon", "Lampe", Decimal("10.5000"))),
    ("2024-01-01\tFès  Écran 20 ", ("2024-01-01", "Fès", "Écran", Decimal("20.0000"))),
    ("2024-01-02 lyon Lampe 7 extra", ("2024-01-02", "lyon", "Lampe", Decimal("7.0000"))),
    ("2024-01-03 Lyon Lampe -3.5", ("2024-01-03", "Lyon", "Lampe", Decimal("-3.5000"))),
    ("2024-01-04 Oslo Chaise 1e3", ("2024-01-04", "Oslo", "Chaise", Decimal("1000.0000"))),
    ("2024-13-45 Oslo Chaise 1.005", ("2024-13-45", "Oslo", "Chaise", Decimal("1.0050"))),
    ("02-01-2024 Oslo Chaise 5", ("02-01-2024", "Oslo", "Chaise", Decimal("5.0000"))),
    ("2024-01-06 Oslo Chaise 1.00005\r", ("2024-01-06", "Oslo", "Chaise", Decimal("1.0001"))),
    ("2024-01-07 Oslo Chaise -1.00005", ("2024-01-07", "Oslo", "Chaise", Decimal("-1.0001"))),
]
SALES_MALFORMED = [
    ("", "too_few_tokens"),
    (" ", "too_few_tokens"),
    (" 2024-01-05 Lyon Lampe 5", "short_date"),
    ("2024-01-05 Lyon Lampe", "too_few_tokens"),
    ("2024-01-05 Lyon Lampe ", "too_few_tokens"),
    ("2024-01-05 Le Mans Lampe 5", "bad_price"),
    ("2024-01-05 Lyon Lampe 12,5", "bad_price"),
    ("24 Lyon Lampe 5", "short_date"),
    ("2024-01-05 Lyon Lampe NaN", "bad_price"),
    ("2024-01-05 Lyon Lampe Infinity", "bad_price"),
    ("2024-01-05 Lyon Lampe 12d", "bad_price"),
    ("2024-01-05 Lyon Lampe 0x1A", "bad_price"),
    ("2024-01-05 Lyon Lampe 1e15", "bad_price"),
]


def test_sales_edge_cases(spark):
    values = [v for v, _ in SALES_VALID] + [v for v, _ in SALES_MALFORMED]
    lines = _lines(spark, values)
    parsed = parsing.sales_parse(lines).orderBy("line_no").collect()
    assert [(r.date_text, r.city, r.product, r.price) for r in parsed] == [e for _, e in SALES_VALID]
    rejected = parsing.sales_malformed_lines(lines).orderBy("line_no").collect()
    assert [(r.value, r.reason) for r in rejected] == SALES_MALFORMED


def test_sales_strict_fails_even_for_a_count(spark):
    lines = _lines(spark, ["2024-01-01 Lyon Lampe 5", "2024-01-05 Lyon Lampe 12,5"])
    with pytest.raises(Exception, match="12,5"):
        parsing.sales_parse_strict(lines).count()


def test_sales_strict_passes_valid_input(spark):
    lines = _lines(spark, [v for v, _ in SALES_VALID])
    strict = parsing.sales_parse_strict(lines).orderBy("line_no").collect()
    assert [(r.date_text, r.city, r.product, r.price) for r in strict] == [e for _, e in SALES_VALID]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sales_parse_matches_python_reading(spark, folder):
    lines = tables.sale_text(spark, table_dir(folder))
    got = sorted(
        (r.file_path, r.line_no, r.date_text, r.city, r.product, r.price)
        for r in parsing.sales_parse(lines).collect()
    )
    expected, reasons = [], {}
    for r in lines.select("file_path", "line_no", "value").collect():
        fields, reason = python_sale(r.value)
        if fields:
            expected.append((r.file_path, r.line_no, *fields))
        else:
            reasons[(r.file_path, r.line_no)] = reason
    assert got == sorted(expected)
    quarantined = {(r.file_path, r.line_no): r.reason for r in parsing.sales_malformed_lines(lines).collect()}
    assert quarantined == reasons


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_log_parse_matches_python_reading(spark, folder):
    lines = tables.access_lines(spark, table_dir(folder))
    got = sorted(tuple(r) for r in parsing.log_parse(lines, keep=["file_path", "line_no"]).collect())
    expected = []
    for r in lines.select("file_path", "line_no", "value").collect():
        req = python_request(r.value)
        if req:
            expected.append((r.file_path, r.line_no, *req))
    assert got == sorted(expected)


# Log lines made up for the test; [T] is a fixed time text.
T = "[03/Mar/2024:01:02:03 +0200]"
LOG_KEPT = [
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 200 5', ("10.0.0.1", 200, 5)),
    (f'::1 - u {T} "HEAD /a?x=1 HTTP/2" 399 - "-" "b"', ("::1", 399, None)),
    (f'h.example - - {T} "get /A HTTP/1.0" 400 12abc', ("h.example", 400, 12)),
    ('10.0.0.1 - - [soon] "GET /a x" 599 0', ("10.0.0.1", 599, 0)),
    (f'10.0.0.2 - - {T} "GET /a HTTP/1.1" 600 1', ("10.0.0.2", 600, 1)),
    (f'10.0.0.2 - - {T} "GET /a HTTP/1.1" 099 1', ("10.0.0.2", 99, 1)),
    (f'10.0.0.3 - - {T} "GET /a HTTP/1.1" 101 99999999999999999999', ("10.0.0.3", 101, None)),
    (f'10.0.0.3 - - {T} "GET /a HTTP/1.1" 200 7\r', ("10.0.0.3", 200, 7)),
]
LOG_DROPPED = [
    f'10.0.0.4 - - {T} "-" 408 -',
    f'10.0.0.4 - - {T} "GET /a" 200 5',
    f'10.0.0.4 - - {T} "GET /a b HTTP/1.1" 200 5',
    f'10.0.0.4 - - {T} "GET /a HTTP/1.1" 2000 5',
    f'10.0.0.4 - - {T} "GET /a HTTP/1.1" 200',
    f' 10.0.0.4 - - {T} "GET /a HTTP/1.1" 200 5',
    f'10.0.0.4  - - {T} "GET /a HTTP/1.1" 200 5',
    "",
    "   ",
]


def test_log_edge_cases(spark):
    lines = _lines(spark, [v for v, _ in LOG_KEPT] + LOG_DROPPED)
    parsed = parsing.log_parse(lines, keep=["line_no"]).orderBy("line_no").collect()
    assert [(r.ip, r.status, r.size_bytes) for r in parsed] == [e for _, e in LOG_KEPT]
    assert parsed[1].resource == "/a?x=1"
    assert parsed[2].method == "get"
    dropped = parsing.log_malformed_lines(lines).orderBy("line_no").collect()
    assert [r.value for r in dropped] == LOG_DROPPED


def test_malformed_and_matching_cover_distinct_lines(spark):
    lines = tables.access_lines(spark, table_dir("odd"))
    keys = lines.select("file_path", "line_no").distinct()
    kept = parsing.log_drop_malformed(lines).select("file_path", "line_no").distinct()
    dropped = parsing.log_malformed_lines(lines).select("file_path", "line_no")
    assert kept.join(dropped, ["file_path", "line_no"]).count() == 0
    assert kept.count() + dropped.count() == keys.count()
    assert dropped.count() == dropped.distinct().count()


def test_dedup_totals_count_each_line_once(spark):
    lines = tables.sale_text(spark, table_dir("odd"))
    totals = parsing.sales_text_dedup_totals(lines)
    distinct_valid = parsing.sales_parse(lines).dropDuplicates(["file_path", "line_no"])
    assert totals.agg({"n_sales": "sum"}).first()[0] == distinct_valid.count()
