"""The command line runs the report jobs end to end."""

from __future__ import annotations

import os
import tempfile

from table_support import table_dir
from tallyline.__main__ import main


def test_log_report_from_typed_table(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/logs"
    assert main(["log-report", "--table", f"{table_dir('sf0.001')}/web_requests.parquet", "--typed", "--out", out]) == 0
    report = spark.read.parquet(f"{out}/report")
    assert report.where("section = 'log_request_count'").first().value == 508


def test_sales_report_from_text_folder(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    os.makedirs(f"{root}/exports/s1")
    # Made-up export lines: two valid sales and one malformed line.
    with open(f"{root}/exports/s1/ventes.txt", "w", encoding="utf-8") as fh:
        fh.write("2024-01-01 Lyon Lampe 10.50\n2024-01-02 Lyon Lampe 4.5\n2024-01-03 Lyon Lampe 12,5\n")
    out = f"{root}/out"
    assert main(["sales-report", "--text-dir", f"{root}/exports", "--out", out]) == 0
    report = {(r.section, r.label): r.display for r in spark.read.parquet(f"{out}/report").collect()}
    assert report[("sales_total_by_city", "Lyon")] == "15.00 DH"
    quarantine = spark.read.parquet(f"{out}/lines").where("outcome = 'quarantine'").collect()
    assert [(r.file_path, r.line_no, r.reason) for r in quarantine] == [("s1/ventes.txt", 3, "bad_price")]


def test_stream_command_catches_up_and_stops(spark):
    from tallyline.streaming import aggregates

    root = tempfile.mkdtemp(prefix="cli-")
    spark.read.parquet(f"{table_dir('sf0.001')}/web_requests.parquet").write.parquet(f"{root}/landing/d1")
    args = ["stream-error-rate", "--landing", f"{root}/landing/*", "--out", f"{root}/out", "--checkpoint", f"{root}/ck"]
    assert main(args) == 0
    result = aggregates.read_result(spark, f"{root}/out").first()
    distinct = spark.read.parquet(f"{root}/landing/d1").select("request_id").distinct().count()
    assert result.n_requests == distinct
