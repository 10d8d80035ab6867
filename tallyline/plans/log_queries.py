"""Access-log queries over a table folder holding ``web_requests``.

Each function takes a SparkSession and the folder of Parquet tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over a ``web_requests`` view; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import approx, pseudonyms, visits, weblog
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir
from tallyline.sources import tables

# Shared SQL fragments.
_ERR = "COUNT(*) FILTER (WHERE status >= 400)"
_EVENT = "try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')"
_CLASS = """CASE WHEN status BETWEEN 200 AND 299 THEN 'Succès'
     WHEN status BETWEEN 300 AND 399 THEN 'Redirection'
     WHEN status BETWEEN 400 AND 499 THEN 'Erreur client'
     WHEN status BETWEEN 500 AND 599 THEN 'Erreur serveur'
     ELSE 'Autre' END"""
_UTC_DAY = f"CAST(timezone('UTC', {_EVENT}) AS DATE)"
_UTC_HOUR = f"date_trunc('hour', timezone('UTC', {_EVENT})) AT TIME ZONE 'UTC'"
_PATH = "split_part(resource, '?', 1)"
_CLIENT = r"lower(regexp_replace(ip, '^\s+|\s+$', '', 'g'))"
_TIMED = f"""timed AS (
  SELECT {_CLIENT} AS client, {_EVENT} AS seen, {_PATH} AS path, status, received_at, request_id
  FROM (SELECT DISTINCT ON (request_id) * FROM web_requests) WHERE {_EVENT} IS NOT NULL
)"""

# Names the secret of pseudonymised exports.
EXPORT_SECRET = "TALLYLINE_EXPORT_SECRET"


def _requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.web_requests(spark, sf_dir)


LOG_ERRORS_SQL = "SELECT * FROM web_requests WHERE status >= 400"


def log_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_errors(_requests(spark, sf_dir))


LOG_WITH_STATUS_CLASS_SQL = f"SELECT *, {_CLASS} AS status_class FROM web_requests"


def log_with_status_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_with_status_class(_requests(spark, sf_dir))


LOG_REQUEST_COUNT_SQL = "SELECT COUNT(*) AS n_requests FROM web_requests"


def log_request_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_request_count(_requests(spark, sf_dir))


LOG_ERROR_COUNT_SQL = f"SELECT {_ERR} AS n_errors FROM web_requests"


def log_error_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_error_count(_requests(spark, sf_dir))


LOG_ERROR_RATE_SQL = f"""
SELECT COUNT(*) AS n_requests, {_ERR} AS n_errors,
       CAST({_ERR} AS DOUBLE) * 100.0 / NULLIF(COUNT(*), 0) AS error_pct
FROM web_requests
"""


def log_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_error_rate(_requests(spark, sf_dir))


LOG_REQUESTS_BY_IP_SQL = "SELECT ip, COUNT(*) AS n_requests FROM web_requests GROUP BY ip"


def log_requests_by_ip(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_requests_by_ip(_requests(spark, sf_dir))


LOG_REQUESTS_BY_RESOURCE_SQL = (
    "SELECT resource, COUNT(*) AS n_requests FROM web_requests GROUP BY resource"
)


def log_requests_by_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_requests_by_resource(_requests(spark, sf_dir))


LOG_REQUESTS_BY_STATUS_SQL = (
    "SELECT status, COUNT(*) AS n_requests FROM web_requests GROUP BY status ORDER BY status"
)


def log_requests_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_requests_by_status(_requests(spark, sf_dir))


LOG_STATUS_DISTRIBUTION_SQL = f"""
SELECT status, {_CLASS} AS status_class, COUNT(*) AS n_requests,
       CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS pct
FROM web_requests GROUP BY status ORDER BY status
"""


def log_status_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_status_distribution(_requests(spark, sf_dir))


LOG_STATUS_CLASS_COUNTS_SQL = f"""
SELECT {_CLASS} AS status_class, COUNT(*) AS n_requests,
       CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS pct
FROM web_requests GROUP BY 1
"""


def log_status_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_status_class_counts(_requests(spark, sf_dir))


def _top_sql(key: str, measure: str, where: str = "") -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {measure} DESC, {key}) AS rank, {key}, {measure} FROM (
  SELECT {key}, COUNT(*) AS {measure} FROM web_requests {where} GROUP BY {key}
  ORDER BY {measure} DESC, {key} LIMIT 5
)"""


LOG_TOP_IPS_SQL = _top_sql("ip", "n_requests")


def log_top_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_top_ips(_requests(spark, sf_dir))


LOG_TOP_RESOURCES_SQL = _top_sql("resource", "n_requests")


def log_top_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_top_resources(_requests(spark, sf_dir))


LOG_TOP_ERROR_RESOURCES_SQL = _top_sql("resource", "n_errors", "WHERE status >= 400")


def log_top_error_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_top_error_resources(_requests(spark, sf_dir))


LOG_TOP_ERROR_IPS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_errors DESC, ip) AS rank, ip, n_errors, n_requests FROM (
  SELECT ip, {_ERR} AS n_errors, COUNT(*) AS n_requests FROM web_requests GROUP BY ip
  HAVING {_ERR} > 0 ORDER BY n_errors DESC, ip LIMIT 5
)"""


def log_top_error_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_top_error_ips(_requests(spark, sf_dir))


LOG_REQUESTS_BY_HOUR_SQL = f"""
SELECT {_UTC_HOUR} AS hour, COUNT(*) AS n_requests, {_ERR} AS n_errors FROM web_requests GROUP BY 1
"""


def log_requests_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_requests_by_hour(_requests(spark, sf_dir))


LOG_DAILY_ERROR_RATE_SQL = f"""
SELECT {_UTC_DAY} AS day, COUNT(*) AS n_requests, {_ERR} AS n_errors,
       CAST({_ERR} AS DOUBLE) * 100.0 / COUNT(*) AS error_pct
FROM web_requests GROUP BY 1
"""


def log_daily_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_daily_error_rate(_requests(spark, sf_dir))


LOG_TOP_IPS_PER_DAY_SQL = f"""
SELECT day, rank, ip, n_requests FROM (
  SELECT day, ip, n_requests,
         row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, ip) AS rank
  FROM (SELECT {_UTC_DAY} AS day, ip, COUNT(*) AS n_requests FROM web_requests GROUP BY 1, 2)
  WHERE day IS NOT NULL
) WHERE rank <= 5
"""


def log_top_ips_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_top_ips_per_day(_requests(spark, sf_dir))


LOG_LATE_ARRIVALS_SQL = f"""
SELECT CAST(timezone('UTC', t) AS DATE) AS day, COUNT(*) AS n_requests,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(t) > 3600000000) AS n_late,
       CAST(MAX(floor((epoch_us(received_at) - epoch_us(t)) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM (SELECT {_EVENT} AS t, received_at FROM web_requests) WHERE t IS NOT NULL GROUP BY 1
"""


def log_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_late_arrivals(_requests(spark, sf_dir))


LOG_BYTES_BY_RESOURCE_SQL = """
SELECT resource, COUNT(*) AS n_requests, COUNT(size_bytes) AS n_sized,
       CAST(SUM(size_bytes) AS BIGINT) AS total_bytes,
       CAST(SUM(size_bytes) AS DOUBLE) / NULLIF(COUNT(size_bytes), 0) AS avg_bytes
FROM web_requests GROUP BY resource
"""


def log_bytes_by_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_bytes_by_resource(_requests(spark, sf_dir))


LOG_BYTES_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS n_requests, COUNT(size_bytes) AS n_sized,
       CAST(SUM(size_bytes) AS BIGINT) AS total_bytes,
       CAST(SUM(size_bytes) AS DOUBLE) / NULLIF(COUNT(size_bytes), 0) AS avg_bytes
FROM web_requests GROUP BY status
"""


def log_bytes_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_bytes_by_status(_requests(spark, sf_dir))


LOG_STATUS_CLASS_BY_DAY_SQL = f"""
SELECT {_UTC_DAY} AS day, {_CLASS} AS status_class, COUNT(*) AS n_requests FROM web_requests GROUP BY 1, 2
"""


def log_status_class_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_status_class_by_day(_requests(spark, sf_dir))


LOG_METHOD_COUNTS_SQL = f"""
SELECT method, COUNT(*) AS n_requests, {_ERR} AS n_errors FROM web_requests GROUP BY method
"""


def log_method_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_method_counts(_requests(spark, sf_dir))


LOG_PATH_COUNTS_SQL = f"""
SELECT {_PATH} AS path, COUNT(*) AS n_requests, {_ERR} AS n_errors FROM web_requests GROUP BY 1
"""


def log_path_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_path_counts(_requests(spark, sf_dir))


LOG_UNIQUE_CLIENTS_BY_PATH_SQL = f"""
SELECT {_PATH} AS path, COUNT(DISTINCT ip) AS n_clients, COUNT(*) AS n_requests
FROM web_requests GROUP BY 1
"""


def log_unique_clients_by_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_unique_clients_by_path(_requests(spark, sf_dir))


LOG_REQUESTS_BY_CLIENT_SQL = f"""
SELECT translate(regexp_replace(ip, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS client,
       COUNT(*) AS n_requests, {_ERR} AS n_errors
FROM web_requests GROUP BY 1
"""


def log_requests_by_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_requests_by_client(_requests(spark, sf_dir))


LOG_HEAVY_CLIENTS_SQL = f"""
SELECT ip, n_requests, CAST(n_requests AS DOUBLE) * 100.0 / total AS share_pct, n_errors,
       CAST(n_errors AS DOUBLE) * 100.0 / n_requests AS error_pct
FROM (SELECT ip, COUNT(*) AS n_requests, {_ERR} AS n_errors,
             (SELECT COUNT(*) FROM web_requests) AS total
      FROM web_requests GROUP BY ip)
WHERE n_requests * 100 > total
"""


def log_heavy_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_heavy_clients(_requests(spark, sf_dir))


WEB_REQUESTS_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM web_requests
) WHERE rn = 1
"""


def web_requests_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.web_requests_dedup(_requests(spark, sf_dir))


# Approximate queries: their results are estimates, checked in the tests
# against exact counts within the documented error bounds.


def log_approx_distinct_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.log_approx_distinct_ips(_requests(spark, sf_dir))


def log_approx_distinct_ips_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.log_approx_distinct_ips_by_day(_requests(spark, sf_dir))


def log_approx_distinct_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.log_approx_distinct_resources(_requests(spark, sf_dir))


def log_approx_top_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.log_approx_top_ips(_requests(spark, sf_dir))


def log_size_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.log_size_percentiles(_requests(spark, sf_dir))


def log_sample_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.log_sample_requests(_requests(spark, sf_dir))


LOG_FASTEST_GROWING_PATHS_SQL = f"""
WITH events AS (
  SELECT {_PATH} AS path, {_UTC_DAY} AS day
  FROM (SELECT DISTINCT ON (request_id) * FROM web_requests) WHERE {_EVENT} IS NOT NULL
), span AS (SELECT MIN(day) AS first, MAX(day) AS last FROM events),
weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week FROM events
), sized AS (
  SELECT week, date_diff('day', greatest(week, first), least(week + 6, last)) + 1 AS days, first FROM weeks, span
), counts AS (
  SELECT path, CAST(date_trunc('week', day) AS DATE) AS week, COUNT(*) AS n FROM events GROUP BY 1, 2
), daily AS (
  SELECT c.week, c.path, c.n, w.days, COALESCE(p.n, 0) AS n_before, pw.days AS days_before,
         c.n * pw.days - COALESCE(p.n, 0) * w.days AS rise
  FROM counts c JOIN sized w ON w.week = c.week
  LEFT JOIN counts p ON p.path = c.path AND p.week = c.week - 7
  LEFT JOIN (
    SELECT week + 7 AS next, date_diff('day', greatest(week, first), least(week + 6, last)) + 1 AS days
    FROM (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) - 7 AS week FROM events), span
  ) pw ON pw.next = c.week
  WHERE c.week > date_trunc('week', w.first)
), ranked AS (
  SELECT week, path, n_before / days_before AS prev_daily, n / days AS daily, rise / (days * days_before) AS increase,
         row_number() OVER (PARTITION BY week ORDER BY rise DESC, path) AS rank
  FROM daily WHERE rise > 0
)
SELECT week, rank, path, prev_daily, daily, increase FROM ranked WHERE rank <= 5
"""


def log_fastest_growing_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weblog.log_fastest_growing_paths(_requests(spark, sf_dir))


LOG_SESSIONS_SQL = f"""
WITH {_TIMED}, gaps AS (
  SELECT *, seen - lag(seen) OVER (PARTITION BY client ORDER BY seen, received_at, request_id) AS gap FROM timed
), visits AS (
  SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY client ORDER BY seen, received_at, request_id) AS visit FROM gaps
)
SELECT client, MIN(seen) AS visit_start, MAX(seen) AS visit_end, COUNT(*) AS n_requests, COUNT(*) FILTER (WHERE status >= 400) AS n_errors,
       arg_min(path, (seen, received_at, request_id)) AS entry_path, arg_max(path, (seen, received_at, request_id)) AS exit_path
FROM visits GROUP BY client, visit
"""


def log_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the visits of all clients as a table; return it."""
    return write_table(visits.log_sessions(_requests(spark, sf_dir)), new_run_dir(spark, "visits"))


LOG_CLIENT_PEAK_RATE_SQL = f"""
WITH {_TIMED}, counted AS (
  SELECT client, seen, COUNT(*) OVER (
    PARTITION BY client ORDER BY seen RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
  ) AS n FROM timed
)
SELECT client, COUNT(*) AS n_requests, MAX(n) AS peak_requests, arg_min(seen, (-n, seen)) AS peak_start FROM counted GROUP BY client
"""


def log_client_peak_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visits.log_client_peak_rate(_requests(spark, sf_dir))


@cache
def _passing_secret() -> str:
    return secrets.token_hex(32)


def log_pseudonymized_export(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    """Write the request log without addresses and query strings; return it.

    The secret is ``secret`` or the environment variable TALLYLINE_EXPORT_SECRET.
    Without either, a new one is drawn that nobody learns, so that tokens agree
    within this process only.
    """
    secret = secret or os.environ.get(EXPORT_SECRET) or _passing_secret()
    return write_table(pseudonyms.pseudonymized_requests(_requests(spark, sf_dir), secret), new_run_dir(spark, "shared_requests"))
