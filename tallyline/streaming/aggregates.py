"""Running aggregates kept up to date as rows arrive.

Requests (or sales records) land as Parquet files, read in arrival order by
the file stream source. Each job counts a request_id once, keeps its state in
Spark's state store and, after every micro-batch, writes the current result
as a new numbered version of its output table (see
``tallyline.plans.versioned``). ``read_result`` returns the newest complete
version.

Every request job drops repeated request_ids first and counts what is left;
each batch adds its new requests to the previous small totals table. The top
clients keep their counts in a streaming aggregate.

Exactly once: a micro-batch that is replayed after a failure writes the same
version again, replacing it; the checkpoint holds source offsets and state, so
a stop and a restart from it never count a row twice.

Rows count whenever they arrive, so the state store remembers every request_id,
the requests of every client and the versions of every sale; for large
histories use the disk-backed RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``). No job runs Python per row
or per key: all state lives in Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions import logformat as lf
from tallyline.operators import weblog
from tallyline.operators.common import share_pct, top_k
from tallyline.plans import versioned
from tallyline.streaming.ingest import distinct_in_stream, read_deliveries

MAX_LATENESS_SECONDS = 8 * 86400

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("resource", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SALE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request_id once."""
    return distinct_in_stream(requests, ["request_id"])


def _result_dir(out_dir: str) -> str:
    return f"{out_dir}/result"


def _versioned_sink(out_dir: str, finish: Callable[[DataFrame, int], DataFrame]):
    results = versioned.Versions(_result_dir(out_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        results.write(finish(batch, batch_id), batch_id)

    return write


def _start(
    result: DataFrame,
    mode: str,
    out_dir: str,
    checkpoint: str,
    finish: Callable[[DataFrame, int], DataFrame],
    trigger: dict | None,
) -> StreamingQuery:
    return (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_sink(out_dir, finish))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_result(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest complete result of a running aggregate, or None before the first batch."""
    return versioned.read_latest(spark, _result_dir(out_dir))


def _request_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    return distinct_requests(read_deliveries(spark, landing, REQUEST_SCHEMA, max_files))


def _start_running_totals(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    count_batch: Callable[[DataFrame], DataFrame],
    keys: list[str],
    present: Callable[[DataFrame], DataFrame],
    trigger: dict | None,
    max_files: int | None,
) -> StreamingQuery:
    """Counts over distinct requests, kept as versions of a small totals table.

    Each batch counts its new requests (``count_batch``, giving ``keys`` and
    count columns), adds them to the previous totals version and writes the
    next one; ``present`` shapes the stored totals into the published result.
    """

    def finish(new: DataFrame, batch_id: int) -> DataFrame:
        counts = count_batch(new)
        measures = [c for c in counts.columns if c not in keys]
        prev = versioned.latest_before(new.sparkSession, totals_dir, batch_id)
        if prev is not None:
            counts = versioned.read_version(new.sparkSession, totals_dir, prev).unionByName(counts)
        grouped = counts.groupBy(*keys) if keys else counts.groupBy()
        totals = grouped.agg(*(F.sum(m).cast("bigint").alias(m) for m in measures))
        stored = kept.write(totals, batch_id)
        return present(stored)

    totals_dir = f"{out_dir}/totals"
    kept = versioned.Versions(totals_dir)
    return _start(_request_stream(spark, landing, max_files), "append", out_dir, checkpoint, finish, trigger)


def _request_counts() -> list[Column]:
    return [F.count("*").alias("n_requests"), F.count_if(lf.is_error("status")).cast("bigint").alias("n_errors")]


def start_hourly_counts(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_lateness_seconds: int = MAX_LATENESS_SECONDS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Requests and errors per UTC event hour (``hour, n_requests, n_errors``).

    Rows with unreadable times, and rows stored more than max_lateness_seconds
    after they happened, are not counted. Late rows within that bound update
    their hour.
    """

    def count_batch(new: DataFrame) -> DataFrame:
        t = lf.event_time("time_text")
        kept = new.select(t.alias("_t"), "received_at", "status").where(
            F.col("_t").isNotNull()
            & (F.unix_micros("received_at") - F.unix_micros("_t") <= F.lit(max_lateness_seconds * 1_000_000))
        )
        return kept.groupBy(lf.utc_hour(F.col("_t")).alias("hour")).agg(*_request_counts())

    return _start_running_totals(
        spark, landing, out_dir, checkpoint, count_batch, ["hour"], lambda t: t,
        trigger, max_files_per_trigger,
    )


def start_error_rate(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Overall ``n_requests, n_errors, error_pct`` over all distinct requests so far."""

    def present(totals: DataFrame) -> DataFrame:
        return totals.withColumn("error_pct", share_pct(F.col("n_errors"), F.col("n_requests")))

    return _start_running_totals(
        spark, landing, out_dir, checkpoint, lambda new: new.agg(*_request_counts()), [], present,
        trigger, max_files_per_trigger,
    )


def start_status_counts(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running ``status, status_class, n_requests, pct`` over distinct requests."""

    def count_batch(new: DataFrame) -> DataFrame:
        return new.groupBy("status").agg(F.count("*").alias("n_requests"))

    return _start_running_totals(
        spark, landing, out_dir, checkpoint, count_batch, ["status"], weblog.status_distribution,
        trigger, max_files_per_trigger,
    )


def start_top_ips(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    k: int = weblog.DEFAULT_K,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """A ranking of the k busiest clients (``rank, ip, n_requests``), replaced each batch.

    The stream runs in update mode: a batch only carries the clients whose
    count changed. Counts never decrease, so the new top k is the top k of the
    previous ranking (with changed counts applied) and the changed clients;
    no batch ever handles the full client table.
    """
    requests = _request_stream(spark, landing, max_files_per_trigger)
    counts = requests.groupBy("ip").agg(F.count("*").alias("n_requests"))

    def finish(changed: DataFrame, batch_id: int) -> DataFrame:
        candidates = changed
        prev = versioned.latest_before(changed.sparkSession, _result_dir(out_dir), batch_id)
        if prev is not None:
            ranked = versioned.read_version(changed.sparkSession, _result_dir(out_dir), prev).select(
                "ip", "n_requests"
            )
            candidates = ranked.unionByName(changed).groupBy("ip").agg(F.max("n_requests").alias("n_requests"))
        return top_k(candidates, "ip", "n_requests", k)

    return _start(counts, "update", out_dir, checkpoint, finish, trigger)


# ---------------------------------------------------------------- sales

_UNITS = 10_000  # price units per currency unit: decimal(18,4) as an exact long


def _version(v: Column) -> Column:
    return F.struct(v["received_us"].alias("received_us"), v["city"].alias("city"), v["units"].alias("units"))


def sale_deltas(changed: DataFrame) -> DataFrame:
    """City deltas of the sales whose versions changed in one micro-batch.

    ``changed`` has one row per sale with all its versions so far, each tagged
    with the timestamp of the micro-batch that brought it. The newest version
    overall replaces the newest version known before this batch (if any): the
    old one is retracted from its city and the new one added to its city. A
    repeated copy or an older version changes nothing, because then both are
    the same version.
    """
    now = F.array_max(F.transform("versions", lambda v: v["batch_ts"]))
    before = F.filter("versions", lambda v: v["batch_ts"] < now)
    new = F.array_max(F.transform("versions", _version))
    old = F.array_max(F.transform(before, _version))

    def side(v: Column, sign: int) -> Column:
        return F.struct(
            v.isNotNull().alias("known"),
            v["city"].alias("city"),
            (F.coalesce(v["units"], F.lit(0)) * sign).cast("decimal(38,0)").alias("d_units"),
            F.when(v["units"].isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("d_priced"),
            F.lit(sign).cast("bigint").alias("d_sales"),
        )

    # Both sides in one array, so that the batch and its state are read once.
    sides = changed.select(new.alias("new"), old.alias("old")).select(F.inline(F.array(side(F.col("new"), 1), side(F.col("old"), -1))))
    return sides.where("known").drop("known")


def start_city_totals(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """City revenue over the current version of each sale (``city, total, n_sales``).

    A correction (same sale_id, later received_at) retracts the old amount
    from its old city and adds the new one. A streaming aggregate keeps the
    versions of each sale in Spark's state store, tagged with the micro-batch
    that brought them (the batch timestamp, which a replayed batch keeps).
    In update mode each batch only sees the sales it changed; their deltas are
    added to the previous totals, exactly, in whole price units.
    """
    records = read_deliveries(spark, landing, SALE_RECORD_SCHEMA, max_files_per_trigger)
    tagged = records.select(
        "sale_id",
        F.struct(
            F.unix_micros("received_at").alias("received_us"),
            F.unix_millis(F.current_timestamp()).alias("batch_ts"),
            F.col("city").alias("city"),
            (F.col("price") * F.lit(_UNITS)).cast("bigint").alias("units"),
        ).alias("version"),
    )
    versions = tagged.groupBy("sale_id").agg(F.collect_set("version").alias("versions"))

    def finish(changed: DataFrame, batch_id: int) -> DataFrame:
        deltas = sale_deltas(changed)
        prev = versioned.latest_before(changed.sparkSession, _result_dir(out_dir), batch_id)
        if prev is not None:
            stored = versioned.read_version(changed.sparkSession, _result_dir(out_dir), prev).select(
                "city",
                F.col("units").alias("d_units"),
                F.col("n_priced").alias("d_priced"),
                F.col("n_sales").alias("d_sales"),
            )
            deltas = stored.unionByName(deltas)
        totals = deltas.groupBy("city").agg(
            F.sum("d_units").cast("decimal(38,0)").alias("units"),
            F.sum("d_priced").cast("bigint").alias("n_priced"),
            F.sum("d_sales").cast("bigint").alias("n_sales"),
        )
        return totals.where(F.col("n_sales") > 0)

    return _start(versions, "update", out_dir, checkpoint, finish, trigger)


def read_city_totals(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """``city, total, n_sales`` from the newest complete totals of ``start_city_totals``."""
    stored = read_result(spark, out_dir)
    if stored is None:
        return None
    total = F.when(F.col("n_priced") > 0, (F.col("units") / F.lit(_UNITS)).cast("double"))
    return stored.select("city", total.alias("total"), "n_sales")
