"""Visits, peak rates and pseudonyms of clients, on rows worked out by hand and against plain loops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.operators import pseudonyms, visits

SCHEMA = "request_id long, ip string, time_text string, method string, resource string, status int, size_bytes long, received_at timestamp"
START = datetime(2025, 1, 31, 23, 50)


def _row(request_id, ip, second, path="/", status=200, received=0):
    """A request made up for the test, ``second`` seconds after the start."""
    at = START + timedelta(seconds=second)
    return (request_id, ip, at.strftime("%d/%b/%Y:%H:%M:%S +0000"), "GET", path, status, 1, START + timedelta(seconds=received))


def _seconds(column):
    return (F.unix_seconds(column) - F.unix_seconds(F.lit(START))).alias(column)


def test_visits_by_hand(spark):
    rows = [
        _row(1, "A::1", 0, "/in?q=1"), _row(2, " a::1", 1800, "/x", 404), _row(3, "a::1", 3600, "/late", received=9), _row(4, "a::1", 3600, "/out", received=8),
        _row(5, "a::1", 5401, "/again"), _row(5, "a::1", 5401, "/again"), _row(6, "b", 60, "/b"), (7, "b", None, "GET", "/", 200, 1, START),
    ]
    got = visits.log_sessions(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = got.select("client", _seconds("visit_start"), _seconds("visit_end"), "n_requests", "n_errors", "entry_path", "exit_path").collect()
    assert sorted(map(tuple, found)) == [("a::1", 0, 3600, 4, 1, "/in", "/late"), ("a::1", 5401, 5401, 1, 0, "/again", "/again"), ("b", 60, 60, 1, 0, "/b", "/b")]


@pytest.fixture(scope="module")
def busy(spark):
    """Random seconds of two clients over some hours, many of them equal, around the turns of hours."""
    rng = random.Random(6)
    seconds = {c: sorted(int(rng.choice([600, 4200, 5000]) + rng.gauss(0, 40 * spread)) for _ in range(400)) for c, spread in (("a", 1), ("b", 20))}
    rows = [_row(i, c, s) for i, (c, s) in enumerate((c, s) for c, at in seconds.items() for s in at)]
    return seconds, spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("span", [1, 60, 5000])
def test_peak_rates_match_a_plain_count(busy, span):
    seconds, requests = busy
    got = visits.log_client_peak_rate(requests, span).select("client", "n_requests", "peak_requests", _seconds("peak_start")).collect()
    expected = {}
    for client, at in seconds.items():
        counts = {s: sum(s <= t < s + span for t in at) for s in at}
        best = max(counts.values())
        expected[client] = (len(at), best, min(s for s, n in counts.items() if n == best))
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_visits_match_a_plain_walk(busy):
    seconds, requests = busy
    expected = []
    for client, at in seconds.items():
        cuts = [0, *[i for i in range(1, len(at)) if at[i] - at[i - 1] > 45], len(at)]
        expected += [(client, at[a], at[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    got = visits.log_sessions(requests, gap_seconds=45).select("client", _seconds("visit_start"), _seconds("visit_end"), "n_requests")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_pseudonyms(spark):
    # Addresses and secrets made up for the test.
    rows = [_row(i, ip, 0, "/p?token=x") for i, ip in enumerate(["2001:DB8::1", " 2001:db8::1\t", "10.0.0.1", "10.0.0.1", "10.0.0.2"])]
    requests = spark.createDataFrame(rows, SCHEMA).repartition(2)
    shared = pseudonyms.pseudonymized_requests(requests, "open sesame")
    assert "sesame" not in shared._jdf.queryExecution().toString() and "ip" not in shared.columns
    got = {r["request_id"]: r for r in shared.collect()}
    tokens = [got[i]["client_token"] for i in range(5)]
    assert len(got) == 5 and tokens[0] == tokens[1] and tokens[2] == tokens[3] and len(set(tokens)) == 3 and got[0]["path"] == "/p"
    again = pseudonyms.pseudonymized_requests(requests.where("request_id = 4"), "open sesame").first()
    other = pseudonyms.pseudonymized_requests(requests.where("request_id = 4"), "another").first()
    assert again["client_token"] == tokens[4] != other["client_token"]
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.pseudonymized_requests(requests, "")
