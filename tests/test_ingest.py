"""Manifest, fetch replay, landing round trip, discovery, area checks and
per-run checks."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql.types import StructType

from pitchyard.plans import area_seed
from pitchyard.plans.sql import reference_sql
from pitchyard.sources.fetch import fetch_with_retry
from tests.conftest import assert_same_rows, duck_rows, spark_rows

SQL_JOBS = {
    "area_payload_checks": area_seed.area_payload_checks,
}


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    actual = spark_rows(SQL_JOBS[name](spark, folder))
    expected = duck_rows(folder, reference_sql(name))
    assert sum(expected.values()) > 0
    assert_same_rows(actual, expected)


def test_retry_policy_waits_and_gives_up():
    slept = []
    # Made-up answers: four rate limits, then success.
    script = {0: (429, None), 1: (429, None), 2: (429, None), 3: (429, None), 4: (200, "body")}
    r = fetch_with_retry("/p", lambda p, a: script.get(a, (None, None)), slept.append)
    assert (r.attempts, r.final_status, r.outcome, r.wait_seconds) == (5, 200, "ok", 30)
    assert slept == [2, 4, 8, 16]
    limited = fetch_with_retry("/p", lambda p, a: (429, None), lambda s: None)
    assert (limited.attempts, limited.outcome, limited.wait_seconds) == (5, "rate_limited", 62)
    failed = fetch_with_retry("/p", lambda p, a: (503, None), lambda s: None)
    assert (failed.attempts, failed.final_status, failed.outcome) == (1, 503, "error")
    ended = fetch_with_retry("/p", lambda p, a: (429, None) if a == 0 else (None, None), lambda s: None)
    assert (ended.attempts, ended.final_status, ended.outcome, ended.wait_seconds) == (1, 429, "incomplete", 2)


def brute_force_replay(rows):
    scripts = {}
    for r in sorted(rows, key=lambda r: r["response_id"]):
        scripts.setdefault((r["run_ts"], r["path"]), {}).setdefault(r["attempt"], (r["http_status"], r["body_bytes"]))
    out = set()
    for (run_ts, path), answers in scripts.items():
        waited, last, result = 0, None, None
        for attempt in range(5):
            if attempt not in answers:
                result = (attempt, last, "incomplete", waited, None)
                break
            status, size = answers[attempt]
            last = status
            if status == 429:
                waited += 2 * 2**attempt
                continue
            result = (attempt + 1, status, "ok" if status == 200 else "error", waited, size if status == 200 else None)
            break
        if result is None:
            result = (5, 429, "rate_limited", waited, None)
        out.add((run_ts, path, *result))
    return out


TABLE_OF = {"matches": "match_envelopes", "teams": "team_envelopes"}
