"""The monthly seed job on made-up payloads and answers."""

from datetime import datetime, timedelta

import pytest

from pitchyard.plans.seed_resources import refresh_configured_seeds

START = datetime(2024, 9, 1)


def write_tables(spark, folder, seeds):
    """Five monthly runs: fine, rate limited, with a repeated area, after five waits, and without a payload."""
    months = [START + timedelta(days=30 * n) for n in range(5)]
    answers = [[200], [429] * 6 + [200], [200], [429] * 5 + [200], [200]]
    responses = [(10 * n + i, run, "/areas", i, status) for n, run in enumerate(months) for i, status in enumerate(answers[n])]
    areas = {0: [1, 2], 1: [1, 2, 3], 2: [1, 1], 3: [1, 2, 3, 4]}
    payloads = [(n, months[n] + timedelta(hours=1), [(own, f"area {n} {i}", None, None) for i, own in enumerate(ids)]) for n, ids in areas.items()]
    payloads.append((9, months[0] + timedelta(hours=2), [(7, "later fetch", None, None)]))
    config = [(i, "seed_resources", seed, i) for i, seed in enumerate(seeds)]
    for name, rows, schema in (
        ("api_responses", responses, "response_id long, run_ts timestamp, path string, attempt int, http_status int"),
        ("area_payloads", payloads + payloads[:1], "payload_id long, fetched_at timestamp, areas array<struct<id:long,name:string,flag:string,parentArea:string>>"),
        ("feed_config", config, "entry_id long, list_name string, value string, position int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return months


def test_only_sound_payloads_replace_the_areas(spark, tmp_path):
    months = write_tables(spark, tmp_path, ["areas", "areas"])
    expected = [("ok", 0, 0, True, 2), ("rate_limited", None, None, False, 2), ("ok", 2, 1, False, 2), ("ok", 3, 0, True, 4), ("ok", None, None, False, 4)]
    rows = {tuple(r) for r in refresh_configured_seeds(spark, str(tmp_path)).collect()}
    assert rows == {(month, *row) for month, row in zip(months, expected, strict=True)}


def test_unknown_resources_fail_by_name(spark, tmp_path):
    write_tables(spark, tmp_path, ["areas", "Areas"])
    with pytest.raises(ValueError, match="Areas"):
        refresh_configured_seeds(spark, str(tmp_path))


def test_no_seeds_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert refresh_configured_seeds(spark, str(tmp_path)).count() == 0
