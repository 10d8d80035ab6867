"""Approximate answers for very large logs and sales: sketches and sampling.

All of them are single-pass, mergeable aggregates that Spark computes per task
and combines after the shuffle, so memory stays bounded whatever the input
size or key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import logformat as lf

# HyperLogLog++ relative standard deviation. 1 % keeps a 5 % error bound
# five standard deviations away.
DISTINCT_RSD = 0.01

# Items tracked by the frequent-items sketch behind approx_top_k. Its count
# error is a few ten-thousandths of the rows.
TOP_K_TRACKED = 10000

# Rank accuracy of the quantile summaries: the rank error is at most
# 1 / QUANTILE_ACCURACY of the values.
QUANTILE_ACCURACY = 10000


def log_approx_distinct_ips(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct client addresses (``approx_ips``)."""
    return requests.agg(F.approx_count_distinct("ip", rsd).cast("double").alias("approx_ips"))


def log_approx_distinct_resources(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct targets, query strings included."""
    return requests.agg(
        F.approx_count_distinct("resource", rsd).cast("double").alias("approx_resources")
    )


def log_approx_distinct_ips_by_day(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: estimated distinct clients and exact request count."""
    day = lf.utc_day(lf.event_time("time_text")).alias("day")
    return requests.groupBy(day).agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("approx_ips"),
        F.count("*").alias("n_requests"),
    )


def log_approx_top_ips(requests: DataFrame, k: int = 5, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Busiest clients from a bounded-memory frequent-items sketch.

    ``rank, ip, est_requests``. Each task keeps a sketch of at most ``tracked``
    items; sketches merge after the shuffle, so there is no per-ip aggregate.
    """
    sketch = requests.select(
        F.call_function("approx_top_k", F.col("ip"), F.lit(k), F.lit(tracked)).alias("top")
    )
    items = sketch.select(F.explode("top").alias("item")).select(
        F.col("item.item").alias("ip"), F.col("item.count").cast("double").alias("est_requests")
    )
    # At most k rows: rank them by estimate, equal estimates by the smaller ip.
    order = Window.orderBy(F.desc("est_requests"), F.asc("ip"))
    return items.select(F.row_number().over(order).cast("bigint").alias("rank"), "ip", "est_requests")


def log_size_percentiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of known response sizes."""
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return requests.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def log_sample_requests(requests: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sample).

    The same seed on the same input gives the same sample.
    """
    return requests.sample(withReplacement=False, fraction=fraction, seed=seed)
