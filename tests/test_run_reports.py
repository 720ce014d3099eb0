"""Run-over-run reports and landing audits against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from pitchyard.plans import run_reports
from tests.conftest import duck_rows, spark_rows


def test_new_and_existing_partition_each_runs_ids(spark, sf01):
    new = run_reports.new_match_keys_per_run(spark, sf01).select("run_ts", "match_id")
    old = run_reports.existing_match_keys_per_run(spark, sf01).select("run_ts", "match_id")
    assert new.intersect(old).count() == 0
    ids = duck_rows(
        sf01,
        "SELECT DISTINCT timezone('UTC', run_ts), m.id FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.id IS NOT NULL",
    )
    assert spark_rows(new.unionByName(old)) == ids
