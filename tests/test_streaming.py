"""Streams: alerts for changed matches, and tables that only grow by what a micro-batch changes."""

from datetime import datetime

from pitchyard.schemas import MATCH_ENVELOPE_DDL
from pitchyard.streaming.alerts import accepted_records, send_match_alerts, sent_alerts, watched_lines, watched_records


def line(envelope_id, run, landed, *matches):
    """A made-up feed line of day ``run`` that landed on day ``landed``; matches are (id, kickoff day, status, home goals)."""
    records = [
        {"id": own, "utcDate": day and datetime(2024, 5, day, 18), "status": status, "homeTeam": {"id": 1}, "score": {"fullTime": {"home": goals}}}
        for own, day, status, goals in matches
    ]
    return {"envelope_id": envelope_id, "run_ts": datetime(2024, 4, run), "landed_at": datetime(2024, 4, landed), "object_path": "a/L_matches.json", "matches": records}


def test_every_change_is_alerted_once(spark, tmp_path):
    source, alerts, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "alerts", "checkpoint"))
    first = line(1, 1, 1, (7, 1, "TIMED", None), (8, 2, "TIMED", None), (None, 3, "TIMED", None))
    arrivals = [
        # lines of one arrival are out of order, one is repeated, and a match has two records in one line
        [line(2, 2, 2, (7, 1, "FINISHED", 0), (7, 1, "FINISHED", 2)), first, first],
        # a repeated line, a late one of an older run, and a kickoff that is taken back
        [first, line(3, 1, 3, (7, 9, "POSTPONED", None)), line(4, 2, 4, (8, None, "TIMED", None), (9, 1, "TIMED", None))],
        [],
    ]
    for lines in arrivals:
        spark.createDataFrame(lines, MATCH_ENVELOPE_DDL).write.mode("append").parquet(source)
        send_match_alerts(spark, source, alerts, checkpoint)
    assert {tuple(row) for row in sent_alerts(spark, alerts).collect()} == {
        (7, 2, 0, "status", "TIMED", "FINISHED"),
        (7, 2, 0, "home_goals", None, "0"),
        (7, 2, 1, "home_goals", "0", "2"),
        (8, 4, 0, "kickoff", "2024-05-02 18:00:00.000000", None),
    }
    assert sent_alerts(spark, alerts).count() == 4


def test_alerts_compare_all_matches_at_once(spark):
    """No step runs for each match on its own, which takes a thousand times longer for many matches."""
    lines = spark.createDataFrame([line(1, 1, 1, (7, 1, "TIMED", None)), line(2, 2, 2, (7, 1, "FINISHED", 0))], MATCH_ENVELOPE_DDL)
    told = accepted_records(watched_records(watched_lines(lines)), None).orderBy("envelope_id").collect()
    assert [([change.field for change in row.changes], row.last) for row in told] == [([], False), (["status", "home_goals"], True)]
