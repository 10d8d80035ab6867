"""Column expressions for sales export lines and typed sales records.

All built-in Spark expressions; the only Python helper is the Unicode NFC
fold, which runs on already-aggregated keys (see ``nfc_city_key``).
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers run the functions of this module; ship them by value so the
# workers need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICE_TYPE = "decimal(18,4)"

# Separators between the tokens of a sales line: runs of space, tab, CR, LF,
# vertical tab or form feed (Java's \s).
_TRAILING_SPACE = r"\s+$"
_SEPARATOR = r"\s+"

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and a fraction), optional exponent. Anything else
# (NaN, Infinity, hex, 12d, 12,5) is not a price.
PRICE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Reasons a sales line is rejected, in the order they are checked.
TOO_FEW_TOKENS = "too_few_tokens"
SHORT_DATE = "short_date"
BAD_PRICE = "bad_price"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_tokens(value: Column | str = "value") -> Column:
    """Whitespace-separated tokens of a line.

    A leading separator gives an empty first token; trailing separators give
    none.
    """
    return F.split(F.regexp_replace(_col(value), _TRAILING_SPACE, ""), _SEPARATOR)


def parse_price(token: Column) -> Column:
    """Price token as decimal(18,4), rounded half away from zero.

    NULL when the token is not a plain decimal number or its rounded magnitude
    does not fit below 10^14. A number whose exponent outweighs all its digits
    is decided from the exponent alone, since expanding it could take for ever.
    """
    exponent = F.regexp_extract(token, r"[eE]([+-]?\d+)$", 1)
    power = exponent.try_cast("int")
    far = F.length(token) + 20
    zero = F.lit(0).cast(PRICE_TYPE)
    return (
        F.when(~token.rlike(PRICE_PATTERN), F.lit(None).cast(PRICE_TYPE))
        .when(token.rlike(r"^[+-]?[0.]+([eE]|$)"), zero)
        .when((exponent != "") & (power.isNull() | (F.abs(power.cast("long")) > far)), F.when(exponent.startswith("-"), zero))
        .otherwise(token.try_cast(PRICE_TYPE))
    )


def sale_fields(value: Column | str = "value") -> list[Column]:
    """date_text, city, product, price and reject reason of a sales line.

    reason is NULL for a valid line, else the first failing check:
    too_few_tokens, short_date, bad_price.
    """
    tokens = sale_tokens(value)
    date_text = F.get(tokens, 0)
    price = parse_price(F.get(tokens, 3))
    reason = (
        F.when(F.size(tokens) < 4, F.lit(TOO_FEW_TOKENS))
        .when(F.length(date_text) < 4, F.lit(SHORT_DATE))
        .when(price.isNull(), F.lit(BAD_PRICE))
    )
    return [
        date_text.alias("date_text"),
        F.get(tokens, 1).alias("city"),
        F.get(tokens, 2).alias("product"),
        price.alias("price"),
        reason.alias("reason"),
    ]


def sale_year(date_text: Column | str = "date_text") -> Column:
    """First four characters of the date text; shorter text is kept whole."""
    return F.substring(_col(date_text), 1, 4)


def iso_date(date_text: Column | str = "date_text") -> Column:
    """The date when the text is a real yyyy-MM-dd calendar date, else NULL."""
    d = _col(date_text)
    return F.when(d.rlike(ISO_DATE_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))


def sale_month(date_text: Column | str = "date_text") -> Column:
    """First day of the month of a strict yyyy-MM-dd date text, else NULL."""
    return F.trunc(iso_date(date_text), "month")


def strip_space(c: Column | str) -> Column:
    """Text without leading and trailing whitespace (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _fold_city(s: str | None) -> str | None:
    if s is None:
        return None
    key = unicodedata.normalize("NFC", s.strip()).lower()
    return key or None


@F.pandas_udf(T.StringType())
def nfc_city_key(city: pd.Series) -> pd.Series:
    """City folded for grouping: stripped, NFC-normalized, lower-cased; empty is NULL.

    Apply it to distinct city values (after a first aggregation), never to
    every sales row.
    """
    return city.map(_fold_city, na_action="ignore")


@F.pandas_udf(T.BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    """Whether each string equals its Unicode NFC form; NULL stays NULL.

    Apply it to distinct values, not to every row.
    """
    return text.map(lambda s: unicodedata.is_normalized("NFC", s), na_action="ignore").astype("boolean")
