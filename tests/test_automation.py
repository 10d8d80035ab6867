"""Programs among visitors, on made-up log lines whose sender is known."""

from __future__ import annotations

import random

import pytest
from tallyline.functions.logformat import referring_page, user_agent
from tallyline.operators import automation, parsing

PROGRAMS, PEOPLE = ["Krawler/2 (+https://k.example/bot)", "uptime-probe/1"], ["Browser/9 (Windows NT 10.0)", "App/1 (Android 14)"]


@pytest.fixture(scope="module")
def judged(spark):
    """Visitors by client: programs ask fast and without a page, people follow links and load pictures; the last ones hide."""
    rng, lines = random.Random(9), []
    for i in range(300):
        program = i % 2 == 0
        agent = rng.choice(PROGRAMS if program else PEOPLE) if i < 240 else "-" if i < 280 else PEOPLE[0]
        for n in range(rng.randint(20, 40) if program else rng.randint(3, 9)):
            path = f"/p/{n}" if program else rng.choice(["/a.css", "/b.jpg", "/p/1"])
            page = "-" if program or n == 0 else "https://shop.example/"
            clock = f"10:00:{n:02d}" if program else f"{8 + n}:{rng.randint(10, 59)}:00"
            lines.append((f'c{i} - - [0{1 + i % 9}/Jan/2025:{clock.zfill(8)} +0000] "GET {path} HTTP/1.1" 200 5 "{page}" "{agent}"',))
    text = spark.createDataFrame(lines, "value string").withColumns({"page": referring_page("value"), "agent": user_agent("value")})
    visitors = automation.client_visitors(parsing.log_parse(text, keep=["page", "agent"]))
    return {int(r["client"][1:]): r for r in automation.log_automated_clients(visitors).collect()}


def test_behaviour_tells_programs_from_people(judged):
    assert len(judged) == 300 and len({r["error_pct"] for r in judged.values()}) == 1 and judged[0]["error_pct"] < 10
    right = [i for i, r in judged.items() if r["automated"] == (i % 2 == 0)]
    assert len(right) >= 294 and sum(i >= 240 for i in right) >= 54
    assert {i for i, r in judged.items() if r["declared"] is None} == set(range(240, 280))


def test_empty_log(spark):
    none = spark.createDataFrame([], "value string, page string, agent string")
    visitors = automation.client_visitors(parsing.log_parse(none, keep=["page", "agent"]))
    assert automation.log_automated_clients(visitors).count() == 0
