"""Reports and batches that reduce match records before they are sorted or shuffled, on made-up lines."""

from datetime import datetime

import pytest

from pitchyard.plans import models
from pitchyard.schemas import MATCH_ENVELOPE_DDL

RUNS = [datetime(2024, 4, day) for day in (1, 2, 3)]


@pytest.fixture
def lines(spark):
    """One line of four matches in two areas, of which three kick off together."""
    kickoffs = [datetime(2024, 5, day, 18) for day in (1, 1, 1, 2)]
    records = [{"id": number, "utcDate": at, "area": {"id": number % 2}} for number, at in enumerate(kickoffs)]
    line = {"envelope_id": 1, "run_ts": RUNS[0], "competition": {"id": 5, "name": "Cup"}, "matches": [*records, {"id": 9, "utcDate": None, "area": None}]}
    return spark.createDataFrame([line], MATCH_ENVELOPE_DDL)


def test_a_line_stages_its_competition_once_for_each_area(lines):
    rows = models.competition_batch(lines).collect()
    assert sorted((row.competition_id, row.area_id) for row in rows if row.area_id is not None) == [(5, 0), (5, 1)]
    assert len(rows) == 3  # a record without an area stages its competition, too


def test_matches_that_kick_off_together_stage_one_calendar_row(lines):
    assert sorted(row.utc_timestamp.day for row in models.calendar_batch(lines).collect()) == [1, 2]
