"""Turn raw export and log text into typed tables.

Input is a DataFrame of text lines with a ``value`` column, usually with the
``file_path`` and ``line_no`` they came from (see ``tallyline.sources``). The
parse is a projection of built-in expressions, pipelined with the scan in one
stage; nothing is shuffled unless repeated deliveries are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import logformat as lf
from tallyline.functions import salesformat as sf

LINE_KEY = ["file_path", "line_no"]
REQUEST_FIELDS = ["ip", "time_text", "method", "resource", "status", "size_bytes"]
SALE_FIELDS = ["date_text", "city", "product", "price"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): a file delivered twice counts once.

    A line key always carries the same content, so any copy may be kept.
    """
    return lines.dropDuplicates(LINE_KEY)


# ---------------------------------------------------------------- access logs


def log_drop_malformed(lines: DataFrame) -> DataFrame:
    """Lines that match the log format, all columns unchanged; repeats stay."""
    return lines.where(lf.matches_log_format("value"))


def log_parse(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed requests from log lines: ``ip, time_text, method, resource, status, size_bytes``.

    Lines that do not match are dropped. ``keep`` names input columns to carry
    along in front (for example the line key). Only the fields a later
    operator uses are extracted: Catalyst prunes the others.
    """
    fields = [lf.log_field(name) for name in REQUEST_FIELDS]
    return log_drop_malformed(lines).select(*(keep or []), *fields)


def log_malformed_lines(lines: DataFrame) -> DataFrame:
    """Distinct (file_path, line_no, value) of the lines the log jobs drop.

    The filter runs before the de-duplication, so only the few rejected lines
    are shuffled.
    """
    rejected = lines.where(~lf.matches_log_format("value")).select(*LINE_KEY, "value")
    return distinct_lines(rejected)


# ---------------------------------------------------------------- sales text


def sales_classify(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when valid).

    A line is valid when it has at least four whitespace-separated tokens, the
    first has at least four characters and the fourth is a plain decimal number
    below 10^14 in magnitude. Tokens after the fourth are ignored.
    """
    return lines.select("*", *sf.sale_fields("value"))


def _line_key(lines: DataFrame) -> list[str]:
    return [c for c in LINE_KEY if c in lines.columns]


def sales_parse(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid sales lines as ``file_path, line_no, date_text, city, product, price``.

    With ``on_malformed="drop"`` malformed lines are left out
    (``sales_malformed_lines`` lists them); with ``"fail"`` any malformed line
    fails the job (``sales_parse_strict``).
    """
    if on_malformed == "fail":
        return sales_parse_strict(lines)
    if on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    classified = sales_classify(lines)
    return classified.where(F.col("reason").isNull()).select(*_line_key(lines), *SALE_FIELDS)


def sales_parse_strict(lines: DataFrame) -> DataFrame:
    """Like ``sales_parse``, but any malformed line fails the whole job.

    The check is a filter, which Catalyst never prunes, so the job fails even
    when the caller only counts rows; the error quotes the offending line.
    """
    classified = sales_classify(lines)
    where = [F.lit(" at "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string")]
    fail = F.raise_error(
        F.concat(
            F.lit("malformed sales line"),
            *(where if "line_no" in lines.columns and "file_path" in lines.columns else []),
            F.lit(" ("),
            F.col("reason"),
            F.lit("): '"),
            F.coalesce(F.col("value"), F.lit("NULL")),
            F.lit("'"),
        )
    )
    checked = classified.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(fail))
    return checked.select(*_line_key(lines), *SALE_FIELDS)


def sales_malformed_lines(lines: DataFrame) -> DataFrame:
    """Distinct malformed sales lines with the reason they were rejected.

    ``file_path, line_no, value, reason``; reason is the first failing check:
    too_few_tokens, short_date, bad_price.
    """
    rejected = sales_classify(lines).where(F.col("reason").isNotNull())
    return distinct_lines(rejected.select(*LINE_KEY, "value", "reason"))


def sales_text_dedup_totals(lines: DataFrame) -> DataFrame:
    """City revenue from sales text, each (file_path, line_no) counted once.

    ``city, total, n_sales``; malformed lines are left out.
    """
    # Validity depends on the content only, which copies share, so parsing
    # first shuffles the narrow parsed rows instead of whole lines.
    valid = distinct_lines(sales_parse(lines))
    return valid.groupBy("city").agg(
        F.sum("price").cast("double").alias("total"), F.count("*").alias("n_sales")
    )
