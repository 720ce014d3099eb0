"""The fetch job on executors with an injected transport (no network)."""

from __future__ import annotations

from datetime import datetime


def test_fetch_partitions_applies_the_policy_per_request(spark):
    from pitchyard.sources.fetch import fetch_partitions

    run = datetime(2025, 1, 2)
    requests = spark.createDataFrame(
        [(run, "/competitions/PL/matches"), (run, "/competitions/XX/matches"), (run, "/areas"), (run, "/busy")],
        "run_ts TIMESTAMP, path STRING",
    )

    def transport_factory():
        # Made-up answers standing in for the API: one rate limit then
        # success, an unknown league, a plain success, and a path that is
        # always rate limited.
        def transport(path, attempt):
            if path == "/competitions/PL/matches":
                return (429, None) if attempt == 0 else (200, '{"matches": []}')
            if path == "/competitions/XX/matches":
                return 404, None
            if path == "/busy":
                return 429, None
            return 200, '{"areas": []}'

        return transport

    slept = []
    got = {
        r["path"]: (r["attempts"], r["final_status"], r["outcome"], r["wait_seconds"], r["body"])
        for r in fetch_partitions(requests, transport_factory, sleep=slept.append, concurrency=2).collect()
    }
    assert got == {
        "/competitions/PL/matches": (2, 200, "ok", 2, '{"matches": []}'),
        "/competitions/XX/matches": (1, 404, "error", 0, None),
        "/areas": (1, 200, "ok", 0, '{"areas": []}'),
        "/busy": (5, 429, "rate_limited", 62, None),
    }
