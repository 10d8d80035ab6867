"""Display strings of the report tables.

Values are formatted with Java's Formatter (``format_string``), which rounds
half up to two decimals and always writes a decimal point. A NULL value gives a
NULL display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = "DH"


def money(value: Column) -> Column:
    """``12345.68 DH``"""
    return F.format_string(f"%.2f {CURRENCY}", value.cast("double"))


def integer(value: Column) -> Column:
    """``42``"""
    return F.format_string("%d", value.cast("bigint"))


def percent(value: Column) -> Column:
    """``37.50%``"""
    return F.format_string("%.2f%%", value.cast("double"))


def sales_count(value: Column) -> Column:
    """``5 vente(s)``"""
    return F.format_string("%d vente(s)", value.cast("bigint"))


def request_count(value: Column) -> Column:
    """``12 requêtes``"""
    return F.format_string("%d requêtes", value.cast("bigint"))


def request_count_with_share(value: Column, pct: Column) -> Column:
    """``12 requêtes (3.75%)``"""
    return F.format_string("%d requêtes (%.2f%%)", value.cast("bigint"), pct.cast("double"))


def key_label(value: Column) -> Column:
    """A grouping key as a label; a NULL key reads ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))
