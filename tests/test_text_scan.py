"""Reading folders of text files into numbered lines."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from tallyline.sources import text
from tallyline.sources.text import read_text_lines, scan_text_lines


@pytest.fixture(autouse=True, params=[0, 100, text.WHOLE_BYTES])
def whole_bytes(request, monkeypatch):
    """Every test runs with all files large, some of them, and none."""
    monkeypatch.setattr(text, "WHOLE_BYTES", request.param)


def _write(root: str, rel: str, data: bytes) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _rows(df):
    return sorted((r.file_path, r.line_no, r.value) for r in df.collect())


def test_lines_numbered_per_file(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    _write(root, "a/x.log", b"one\n\ntwo\r\nthree")
    _write(root, "b.log", "é\tü \n\n".encode())
    _write(root, "c/d/empty.log", b"")
    _write(root, "mid.log", b"a\rb\n")
    _write(root, "mark.log", "\ufeffm".encode())
    _write(root, "one.log", b"\n")
    _write(root, "z.log.gz", gzip.compress(b"g1\ng2\n"))
    got = _rows(scan_text_lines(spark, root))
    assert got == [
        ("a/x.log", 1, "one"),
        ("a/x.log", 2, ""),
        ("a/x.log", 3, "two"),
        ("a/x.log", 4, "three"),
        ("b.log", 1, "é\tü "),
        ("b.log", 2, ""),
        ("mark.log", 1, "m"),
        ("mid.log", 1, "a\rb"),
        ("one.log", 1, ""),
        ("z.log.gz", 1, "g1"),
        ("z.log.gz", 2, "g2"),
    ]


def test_pattern_selects_files(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    _write(root, "x.log", b"1\n")
    _write(root, "y.txt", b"2\n")
    assert _rows(scan_text_lines(spark, root, "*.log")) == [("x.log", 1, "1")]


def test_only_one_carriage_return_is_removed(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    _write(root, "x.log", "x\r\r\ny\r\u2028\n".encode())
    assert _rows(scan_text_lines(spark, root)) == [("x.log", 1, "x\r"), ("x.log", 2, "y\r\u2028")]
    assert sorted(r.value for r in read_text_lines(spark, root).collect()) == ["x\r", "y\r\u2028"]


def test_split_settings_may_change_before_the_lines_are_used(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    lines = [f"line {i} " + "x" * (i % 37) for i in range(20000)]
    _write(root, "big.log", ("\n".join(lines) + "\n").encode())
    _write(root, "small.log", b"s1\ns2\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(root).rdd.getNumPartitions() > 1
        df = scan_text_lines(spark, root)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = sorted([("big.log", i + 1, v) for i, v in enumerate(lines)] + [("small.log", 1, "s1"), ("small.log", 2, "s2")])
    assert _rows(df) == expected


def test_large_files_are_not_opened_for_whole_texts(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    _write(root, "small.log", b"1\n")
    _write(root, "large.log", b"2\n" * 100)
    whole = text._read(spark, root, "*", whole=True).where("_metadata.file_size <= 100")
    plan = whole._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    while plan.children().size():
        plan = plan.children().apply(0)
    assert plan.metrics().apply("numFiles").value() == 1
