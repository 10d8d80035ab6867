"""What single clients do over time: their visits, and how fast they send requests.

Clients are addresses with their spelling folded (see ``client_key``). Both
operators first add up each client's requests per stretch of time, within the
tasks that read them, so a crawler with a third of all requests costs no task
more than its number of stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import logformat as lf
from tallyline.operators.common import count_if

VISIT_GAP_SECONDS = 30 * 60
PEAK_SPAN_SECONDS = 60
# Clients' seconds are ranked within stretches of this length.
_STRETCH_SECONDS = 3600


def _timed(requests: DataFrame) -> DataFrame:
    """Each request once, with ``client`` and ``at`` (its event time); requests without a readable time are left out."""
    once = requests.dropDuplicates(["request_id"])
    return once.withColumn("at", lf.event_time("time_text")).where("at is not null").withColumn("client", lf.client_key("ip"))


def log_sessions(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits: ``client, visit_start, visit_end, n_requests, n_errors, entry_path, exit_path``.

    A request belongs to the visit of the client's request before it if it
    follows within ``gap_seconds``, else it opens a new one. Requests of the
    same second are taken in order of received_at, then request_id.

    All requests of a client in one stretch as long as the gap belong to the
    same visit, so they are added up first. Visits are then joined up from
    stretches, of which a client has at most one per gap.
    """
    order = F.struct("at", "received_at", "request_id")
    path = lf.path_of("resource")
    stretches = _timed(requests).groupBy("client", F.floor(F.unix_seconds("at") / gap_seconds).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), count_if(lf.is_error("status")).alias("errors"),
        F.min_by(path, order).alias("entry"), F.max_by(path, order).alias("exit"),
    )
    client = Window.partitionBy("client").orderBy("stretch")
    since = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(client))
    visits = stretches.withColumn("opens", F.coalesce((since > gap_seconds).cast("int"), F.lit(1)))
    return visits.withColumn("visit", F.sum("opens").over(client)).groupBy("client", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n").alias("n_requests"), F.sum("errors").alias("n_errors"),
        F.min_by("entry", "stretch").alias("entry_path"), F.max_by("exit", "stretch").alias("exit_path"),
    ).drop("visit")


def log_client_peak_rate(requests: DataFrame, span_seconds: int = PEAK_SPAN_SECONDS) -> DataFrame:
    """Each client's busiest ``span_seconds``: ``client, n_requests, peak_requests, peak_start``.

    The span may start at any moment; peak_start is the earliest request from
    which it holds peak_requests. The busiest span can always be moved to start
    at a request, so it is enough to count from each of them. Counts per second
    are dealt to stretches of an hour or more, and seconds that begin a stretch
    also go to the one before it, so every span can be counted in one place.
    """
    stretch = max(_STRETCH_SECONDS, span_seconds)
    seconds = _timed(requests).groupBy("client", F.unix_seconds("at").alias("second")).agg(F.count("*").alias("n"))
    own = F.floor(F.col("second") / stretch)
    spills = F.pmod("second", F.lit(stretch)) < span_seconds
    dealt = seconds.select("*", own.alias("own"), F.explode(F.when(spills, F.array(own, own - 1)).otherwise(F.array(own))).alias("stretch"))
    ahead = Window.partitionBy("client", "stretch").orderBy("second").rangeBetween(0, span_seconds - 1)
    counted = dealt.withColumn("in_span", F.sum("n").over(ahead)).where("own = stretch")
    best = F.max(F.struct("in_span", (-F.col("second")).alias("back")))
    peaks = counted.groupBy("client").agg(F.sum("n").alias("n_requests"), best.alias("best"))
    return peaks.select("client", "n_requests", F.col("best.in_span").alias("peak_requests"), F.timestamp_seconds(-F.col("best.back")).alias("peak_start"))
