"""Access-log operators over typed request rows.

Input is any DataFrame with the request columns (``ip, time_text, method,
resource, status, size_bytes`` and, for arrival checks, ``received_at``), such
as parsed log text or stored request rows. Keys are compared exactly: an IPv6
address in upper and lower case is two clients unless an operator says it
folds spelling. Errors are responses with status >= min_status (400 by
default), with no upper bound.

Counts per key are hash aggregates with a partial step before the shuffle, so
a crawler sending a tenth of all requests adds one row per task, not a hot
partition. Rankings use bounded top-k sorts; totals used in shares come from
scalar subqueries or from bounded tables (status codes are three digits), never
from a single-partition window over unbounded keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import logformat as lf
from tallyline.operators.common import count_if, share_pct, top_k, top_k_per_group

DEFAULT_K = 5
MIN_ERROR = lf.DEFAULT_MIN_ERROR_STATUS


def _errors(min_status: int = MIN_ERROR) -> Column:
    return count_if(lf.is_error("status", min_status)).alias("n_errors")


def _requests() -> Column:
    return F.count("*").alias("n_requests")


def log_errors(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Requests that ended in an error, all columns unchanged."""
    return requests.where(lf.is_error("status", min_status))


def log_with_status_class(requests: DataFrame) -> DataFrame:
    """Every request plus its French ``status_class``."""
    return requests.withColumn("status_class", lf.status_class("status"))


def log_request_count(requests: DataFrame) -> DataFrame:
    """Total number of requests (``n_requests``)."""
    return requests.agg(_requests())


def log_error_count(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Number of error responses (``n_errors``)."""
    return requests.agg(_errors(min_status))


def log_error_rate(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """``n_requests, n_errors, error_pct`` (0-100, NULL with no requests), in one pass."""
    agg = requests.agg(_requests(), _errors(min_status))
    return agg.withColumn("error_pct", share_pct(F.col("n_errors"), F.col("n_requests")))


def log_requests_by_ip(requests: DataFrame) -> DataFrame:
    """Requests per exact client address (``ip, n_requests``); unordered."""
    return requests.groupBy("ip").agg(_requests())


def log_requests_by_resource(requests: DataFrame) -> DataFrame:
    """Requests per raw target, query string included (``resource, n_requests``)."""
    return requests.groupBy("resource").agg(_requests())


def log_requests_by_status(requests: DataFrame) -> DataFrame:
    """Requests per exact status code, in numeric order."""
    return requests.groupBy("status").agg(_requests()).orderBy("status")


def status_distribution(by_status: DataFrame) -> DataFrame:
    """Add class label and share to per-status counts (``status, n_requests``).

    Status codes have three digits, so the table holds at most 1,000 rows and
    the total over it is a window on a bounded input.
    """
    total = F.sum("n_requests").over(Window.partitionBy())
    return by_status.select(
        "status",
        lf.status_class("status").alias("status_class"),
        F.col("n_requests"),
        share_pct(F.col("n_requests"), total).alias("pct"),
    ).orderBy("status")


def log_status_distribution(requests: DataFrame) -> DataFrame:
    """Per status code: class label, count and share of all requests, by status."""
    return status_distribution(requests.groupBy("status").agg(_requests()))


def log_status_class_counts(requests: DataFrame) -> DataFrame:
    """Requests per status class with each class's share of all requests."""
    by_class = requests.groupBy(lf.status_class("status").alias("status_class")).agg(_requests())
    total = F.sum("n_requests").over(Window.partitionBy())
    return by_class.select("status_class", "n_requests", share_pct(F.col("n_requests"), total).alias("pct"))


def log_top_ips(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k busiest clients: ``rank, ip, n_requests``; ties to the smaller ip."""
    return top_k(log_requests_by_ip(requests), "ip", "n_requests", k)


def log_top_resources(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most requested targets: ``rank, resource, n_requests``."""
    return top_k(log_requests_by_resource(requests), "resource", "n_requests", k)


def log_top_error_resources(
    requests: DataFrame, k: int = DEFAULT_K, min_status: int = MIN_ERROR
) -> DataFrame:
    """The k targets with the most error responses: ``rank, resource, n_errors``."""
    counts = log_errors(requests, min_status).groupBy("resource").agg(F.count("*").alias("n_errors"))
    return top_k(counts, "resource", "n_errors", k)


def log_top_error_ips(
    requests: DataFrame, k: int = DEFAULT_K, min_status: int = MIN_ERROR
) -> DataFrame:
    """The k clients with the most errors: ``rank, ip, n_errors, n_requests``.

    One aggregate gives both counts per ip; the ranking keeps clients with at
    least one error.
    """
    counts = requests.groupBy("ip").agg(_errors(min_status), _requests())
    best = counts.where(F.col("n_errors") > 0)
    order = [F.desc("n_errors"), F.asc_nulls_first("ip")]
    ranked = best.orderBy(*order).limit(k)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "ip", "n_errors", "n_requests")


def with_event_time(requests: DataFrame) -> DataFrame:
    """Add ``event_time``: the logged time brought to UTC (NULL when unreadable)."""
    return requests.withColumn("event_time", lf.event_time("time_text"))


def log_requests_by_hour(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Requests and errors per UTC hour of the event (``hour, n_requests, n_errors``)."""
    hour = lf.utc_hour(lf.event_time("time_text")).alias("hour")
    return requests.groupBy(hour).agg(_requests(), _errors(min_status))


def log_daily_error_rate(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Per UTC day of the event: ``day, n_requests, n_errors, error_pct``."""
    day = lf.utc_day(lf.event_time("time_text")).alias("day")
    agg = requests.groupBy(day).agg(_requests(), _errors(min_status))
    return agg.withColumn("error_pct", share_pct(F.col("n_errors"), F.col("n_requests")))


def log_top_ips_per_day(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For every UTC day, the k busiest clients: ``day, rank, ip, n_requests``."""
    day = lf.utc_day(lf.event_time("time_text"))
    counts = requests.groupBy(day.alias("day"), "ip").agg(_requests()).where(F.col("day").isNotNull())
    return top_k_per_group(counts, "day", "ip", "n_requests", k)


def log_late_arrivals(requests: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Per UTC day: requests, requests stored more than max_delay_seconds late, largest delay.

    ``day, n_requests, n_late, max_delay_s``; rows with unreadable times are
    left out. Delays are whole seconds rounded down and may be negative.
    """
    ts = lf.event_time("time_text")
    df = requests.select(ts.alias("_t"), "received_at").where(F.col("_t").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("_t")
    return df.groupBy(lf.utc_day(F.col("_t")).alias("day")).agg(
        _requests(),
        count_if(delay_us > F.lit(max_delay_seconds * 1_000_000)).alias("n_late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_s"),
    )


def log_bytes_by_resource(requests: DataFrame) -> DataFrame:
    """Traffic per target: ``resource, n_requests, n_sized, total_bytes, avg_bytes``."""
    agg = requests.groupBy("resource").agg(
        _requests(),
        F.count("size_bytes").alias("n_sized"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return agg.withColumn(
        "avg_bytes", F.try_divide(F.col("total_bytes").cast("double"), F.col("n_sized").cast("double"))
    )


def log_bytes_by_status(requests: DataFrame) -> DataFrame:
    """Traffic per status code: ``status, n_requests, n_sized, total_bytes, avg_bytes``."""
    agg = requests.groupBy("status").agg(
        _requests(),
        F.count("size_bytes").alias("n_sized"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return agg.withColumn(
        "avg_bytes", F.try_divide(F.col("total_bytes").cast("double"), F.col("n_sized").cast("double"))
    )


def log_status_class_by_day(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and status class: ``day, status_class, n_requests``."""
    day = lf.utc_day(lf.event_time("time_text")).alias("day")
    return requests.groupBy(day, lf.status_class("status").alias("status_class")).agg(_requests())


def log_method_counts(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Requests and errors per exact HTTP method (NULL is one group)."""
    return requests.groupBy("method").agg(_requests(), _errors(min_status))


def log_path_counts(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Requests and errors per path, the target with its query string cut off."""
    return requests.groupBy(lf.path_of("resource").alias("path")).agg(_requests(), _errors(min_status))


def log_unique_clients_by_path(requests: DataFrame) -> DataFrame:
    """Exact distinct clients and requests per path: ``path, n_clients, n_requests``.

    Spark plans the distinct count as two aggregates, first by (path, ip) and
    then by path, both with partial steps, so a popular path is not collected
    into one task.
    """
    return requests.groupBy(lf.path_of("resource").alias("path")).agg(
        F.count_distinct("ip").alias("n_clients"), _requests()
    )


def log_requests_by_client(requests: DataFrame, min_status: int = MIN_ERROR) -> DataFrame:
    """Requests and errors per client with address spelling folded.

    client is the ip without surrounding whitespace and with ASCII letters in
    lower case, so IPv6 case does not split one client.
    """
    return requests.groupBy(lf.client_key("ip").alias("client")).agg(_requests(), _errors(min_status))


def log_heavy_clients(
    requests: DataFrame, min_share_pct: float = 1.0, min_status: int = MIN_ERROR
) -> DataFrame:
    """Clients sending more than min_share_pct of all requests, with their error share.

    ``ip, n_requests, share_pct, n_errors, error_pct``. The total is a scalar
    subquery (a count that reads no columns), so the per-ip table is never
    funnelled through one task.
    """
    total = requests.select(F.count("*")).scalar()
    counts = requests.groupBy("ip").agg(_requests(), _errors(min_status))
    heavy = counts.where(F.col("n_requests") * F.lit(100.0) > total * F.lit(min_share_pct))
    return heavy.select(
        "ip",
        "n_requests",
        share_pct(F.col("n_requests"), total).alias("share_pct"),
        "n_errors",
        share_pct(F.col("n_errors"), F.col("n_requests")).alias("error_pct"),
    )


def web_requests_dedup(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered copies are identical, so any is kept."""
    return requests.dropDuplicates(["request_id"])


def log_broken_links(requests: DataFrame) -> DataFrame:
    """Pages that link to missing targets: ``page, resource, n_requests, last_seen``.

    ``requests`` also has ``page``, the referring page; requests without one
    (empty, blank or ``-``) are left out. Page and target are compared exactly,
    query strings included. last_seen is NULL when no time is readable.
    """
    missing = requests.where((F.col("status") == 404) & F.col("page").rlike(r"\S") & (F.col("page") != "-"))
    return missing.groupBy("page", "resource").agg(_requests(), F.max(lf.event_time("time_text")).alias("last_seen"))


def log_fastest_growing_paths(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per week, the k paths whose daily request count rose most against the week before.

    ``week, rank, path, prev_daily, daily, increase``: weeks start on Monday
    (UTC); a count is divided by the days of its week that lie between the
    first and the last event, so partial weeks compare fairly. Each request_id
    counts once, rows without a readable time never. The first week has nothing
    before it and is left out; equal increases go to the smaller path.
    """
    events = requests.dropDuplicates(["request_id"]).select(
        lf.path_of("resource").alias("path"), lf.utc_day(lf.event_time("time_text")).alias("day")
    ).where("day is not null")
    days = requests.select(lf.utc_day(lf.event_time("time_text")).alias("day"))
    span = days.select(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    first, last = span["first"], span["last"]

    def monday(day: Column) -> Column:
        return F.date_sub(day, F.weekday(day))

    def days_of(week: Column) -> Column:
        return F.datediff(F.least(F.date_add(week, 6), last), F.greatest(week, first)) + 1

    week = F.col("week")
    counts = events.groupBy("path", monday(F.col("day")).alias("week")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("week")
    follows = F.lag("week").over(before) == F.date_sub(week, 7)
    weekly = counts.withColumn("n_before", F.when(follows, F.lag("n").over(before)).otherwise(0)).where(week > monday(first))
    sized = weekly.withColumns({"days": days_of(week), "days_before": days_of(F.date_sub(week, 7))})
    # The increase times both numbers of days is a whole number, so equal increases are found equal.
    rising = sized.withColumn("rise", F.col("n") * F.col("days_before") - F.col("n_before") * F.col("days")).where("rise > 0")
    order = Window.partitionBy("week").orderBy(F.desc("rise"), "path")
    ranked = rising.withColumn("rank", F.row_number().over(order).cast("bigint")).withColumns(
        {"prev_daily": F.col("n_before") / F.col("days_before"), "daily": F.col("n") / F.col("days"), "increase": F.col("rise") / (F.col("days") * F.col("days_before"))}
    )
    return ranked.where(F.col("rank") <= k).select("week", "rank", "path", "prev_daily", "daily", "increase")
