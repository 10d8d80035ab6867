"""Report jobs: every sales or access-log result as one long table.

The report schema is ``section, label, value, display``: section names the
query a row comes from, label its key, value the number and display the text
the original console report printed (two decimals, rounded half up).

Scale: a report never rescans its input per section. The sales report first
reduces the sales to one row per (year, city, product); the log report reduces
the requests to counts per ip, per resource and per status in one aggregate
over three grouping sets. The jobs write that small table first and compute
every section from the stored rows, so the input is read (and parsed) once
however many sections there are, and the lineage of the sections is short.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions import display
from tallyline.functions import logformat as lf
from tallyline.operators import parsing, sales, weblog
from tallyline.operators.common import share_pct, top_k
from tallyline.plans import ingest
from tallyline.plans.outputs import write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("display", T.StringType()),
    ]
)


def _section(df: DataFrame, name: str, label: Column, value: Column, shown: Column) -> DataFrame:
    v = value.cast("double")
    return df.select(
        F.lit(name).alias("section"),
        label.cast("string").alias("label"),
        v.alias("value"),
        F.when(value.isNotNull(), shown).alias("display"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- sales


def sales_report(sales_rows: DataFrame) -> DataFrame:
    """Every sales result of typed sales rows as report rows."""
    return sales_report_from_summary(sales.sales_summary(sales_rows))


def sales_report_from_summary(summary: DataFrame) -> DataFrame:
    """The sales report from a ``sales.sales_summary`` table."""
    all_ = F.lit("all")
    key = display.key_label
    by_city = sales.sales_total_by_city(summary)
    by_product = sales.sales_total_by_product(summary)
    by_year_city = sales.sales_total_by_year_city(summary)
    subtotals = sales.sales_year_subtotals(summary).where(F.col("is_subtotal"))
    money = display.money
    parts = [
        _section(by_city, "sales_total_by_city", key(F.col("city")), F.col("total"), money(F.col("total"))),
        _section(
            sales.sales_grand_total(summary), "sales_grand_total", all_, F.col("total"), money(F.col("total"))
        ),
        _section(
            by_year_city,
            "sales_total_by_year_city",
            F.concat_ws(" ", key(F.col("year")), key(F.col("city"))),
            F.col("total"),
            money(F.col("total")),
        ),
        _section(subtotals, "sales_year_subtotals", key(F.col("year")), F.col("total"), money(F.col("total"))),
        _section(
            sales.sales_transaction_count(summary),
            "sales_transaction_count",
            all_,
            F.col("n_sales"),
            display.integer(F.col("n_sales")),
        ),
        _section(
            sales.sales_average_price(summary),
            "sales_average_price",
            all_,
            F.col("avg_price"),
            money(F.col("avg_price")),
        ),
        _section(
            sales.sales_top_city(summary), "sales_top_city", key(F.col("city")), F.col("total"), money(F.col("total"))
        ),
        _section(
            sales.sales_bottom_city(summary),
            "sales_bottom_city",
            key(F.col("city")),
            F.col("total"),
            money(F.col("total")),
        ),
        _section(
            sales.sales_count_by_product(summary),
            "sales_count_by_product",
            key(F.col("product")),
            F.col("n_sales"),
            display.sales_count(F.col("n_sales")),
        ),
        _section(
            by_product, "sales_total_by_product", key(F.col("product")), F.col("total"), money(F.col("total"))
        ),
    ]
    return _union(parts)


# ---------------------------------------------------------------- logs


def request_summary(requests: DataFrame) -> DataFrame:
    """Requests counted per ip, per resource and per status in one aggregate.

    ``ip, resource, status, n_requests, _set`` where ``_set`` names the grouping
    set of the row (``ip``, ``resource`` or ``status``).
    """
    narrow = requests.select("ip", "resource", "status")
    agg = narrow.groupingSets([["ip"], ["resource"], ["status"]], "ip", "resource", "status").agg(
        F.count("*").alias("n_requests"), F.grouping_id().alias("_gid")
    )
    which = (
        F.when(F.col("_gid") == 3, F.lit("ip"))
        .when(F.col("_gid") == 5, F.lit("resource"))
        .otherwise(F.lit("status"))
    )
    return agg.select("ip", "resource", "status", "n_requests", which.alias("_set"))


def _slice(summary: DataFrame, key: str) -> DataFrame:
    return summary.where(F.col("_set") == key).select(key, "n_requests")


def log_report(requests: DataFrame, k: int = weblog.DEFAULT_K, min_status: int = weblog.MIN_ERROR) -> DataFrame:
    """Every access-log result of typed requests as report rows."""
    return log_report_from_summary(request_summary(requests), k, min_status)


def log_report_from_summary(
    summary: DataFrame, k: int = weblog.DEFAULT_K, min_status: int = weblog.MIN_ERROR
) -> DataFrame:
    """The access-log report from a ``request_summary`` table."""
    by_status = _slice(summary, "status")
    totals = by_status.agg(
        F.coalesce(F.sum("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce(F.sum(F.when(lf.is_error("status", min_status), F.col("n_requests"))), F.lit(0))
        .cast("bigint")
        .alias("n_errors"),
    ).withColumn("error_pct", share_pct(F.col("n_errors"), F.col("n_requests")))
    all_ = F.lit("all")
    top_ips = top_k(_slice(summary, "ip"), "ip", "n_requests", k)
    top_resources = top_k(_slice(summary, "resource"), "resource", "n_requests", k)
    dist = weblog.status_distribution(by_status)

    def ranked_label(key: str) -> Column:
        return F.format_string("%d. %s", F.col("rank"), display.key_label(F.col(key)))

    parts = [
        _section(totals, "log_request_count", all_, F.col("n_requests"), display.integer(F.col("n_requests"))),
        _section(totals, "log_error_count", all_, F.col("n_errors"), display.integer(F.col("n_errors"))),
        _section(totals, "log_error_rate", all_, F.col("error_pct"), display.percent(F.col("error_pct"))),
        _section(
            top_ips, "log_top_ips", ranked_label("ip"), F.col("n_requests"), display.request_count(F.col("n_requests"))
        ),
        _section(
            top_resources,
            "log_top_resources",
            ranked_label("resource"),
            F.col("n_requests"),
            display.request_count(F.col("n_requests")),
        ),
        _section(
            dist,
            "log_status_distribution",
            F.format_string("Code %d (%s)", F.col("status"), F.col("status_class")),
            F.col("n_requests"),
            display.request_count_with_share(F.col("n_requests"), F.col("pct")),
        ),
    ]
    return _union(parts)


# ---------------------------------------------------------------- jobs


def sales_report_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse sales text, quarantine malformed lines, write and return the report.

    ``out_dir/lines`` holds the parsed lines (``outcome=valid`` and
    ``outcome=quarantine`` with file and line number); ``out_dir/report`` the
    report table.
    """
    valid, _ = ingest.split_sales_lines(lines, f"{out_dir}/lines")
    return sales_report_from_table(valid, out_dir)


def sales_report_from_table(sales_rows: DataFrame, out_dir: str) -> DataFrame:
    """Sales report over typed sales records; written to ``out_dir/report``.

    The (year, city, product) summary is written first (``out_dir/summary``),
    so the input is read once and every section starts from stored rows.
    """
    summary = write_table(sales.sales_summary(sales_rows), f"{out_dir}/summary")
    return write_table(sales_report_from_summary(summary), f"{out_dir}/report")


def log_report_job(lines: DataFrame, out_dir: str, k: int = weblog.DEFAULT_K) -> DataFrame:
    """Parse access-log text (non-matching lines dropped), write and return the report.

    Only ip, resource and status are extracted from each line.
    """
    return log_report_from_table(parsing.log_parse(lines), out_dir, k)


def log_report_from_table(requests: DataFrame, out_dir: str, k: int = weblog.DEFAULT_K) -> DataFrame:
    """Access-log report over typed request rows; written to ``out_dir/report``.

    The per-ip, per-resource and per-status counts are written first
    (``out_dir/summary``), so the input is read and parsed once and every
    section starts from stored rows.
    """
    summary = write_table(request_summary(requests), f"{out_dir}/summary")
    return write_table(log_report_from_summary(summary, k), f"{out_dir}/report")


@dataclass
class RunOutcome:
    """What happened to each job of a combined run."""

    failures: dict[str, str] = field(default_factory=dict)
    succeeded: list[str] = field(default_factory=list)


class ReportJobsFailed(RuntimeError):
    """Raised after a combined run when at least one of its jobs failed."""

    def __init__(self, outcome: RunOutcome, reports: DataFrame):
        self.outcome = outcome
        self.reports = reports
        names = ", ".join(f"{job}: {err}" for job, err in outcome.failures.items())
        super().__init__(f"report jobs failed: {names}")


JOB_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_all_reports(
    spark: SparkSession, sale_lines: DataFrame, log_lines: DataFrame, out_dir: str, raise_on_failure: bool = True
) -> tuple[DataFrame, RunOutcome]:
    """Run the sales job, then the log job, each on its own; return both reports.

    The result has a ``job`` column (``sales`` or ``logs``) in front of the
    report columns. A failing job leaves its rows out and does not stop the
    other. Each job's success or failure is written to ``out_dir/status``; if
    any failed, ``ReportJobsFailed`` is raised at the end (after both ran),
    carrying the reports that were produced.
    """
    jobs = {
        "sales": lambda: sales_report_job(sale_lines, f"{out_dir}/sales"),
        "logs": lambda: log_report_job(log_lines, f"{out_dir}/logs"),
    }
    outcome = RunOutcome()
    parts = []
    for job, run in jobs.items():
        try:
            report = run()
            parts.append(report.select(F.lit(job).alias("job"), *report.columns))
            outcome.succeeded.append(job)
            log.info("report job %s succeeded", job)
        except Exception as err:  # any failure of one job must not stop the other
            outcome.failures[job] = str(err).splitlines()[0] if str(err) else type(err).__name__
            log.error("report job %s failed: %s", job, outcome.failures[job])
    status_rows = [(j, True, None) for j in outcome.succeeded] + [
        (j, False, e) for j, e in outcome.failures.items()
    ]
    spark.createDataFrame(status_rows, JOB_STATUS_SCHEMA).coalesce(1).write.parquet(
        f"{out_dir}/status"
    )
    if parts:
        reports = _union(parts)
    else:
        reports = spark.createDataFrame([], T.StructType([T.StructField("job", T.StringType())] + REPORT_SCHEMA.fields))
    if outcome.failures and raise_on_failure:
        raise ReportJobsFailed(outcome, reports)
    return reports, outcome
