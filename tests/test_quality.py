"""All checks of a suite are counted in one aggregation."""

import pytest

from pitchyard.operators.quality import Check, failure_counts

CHECKS = [
    Check("team", "team_id", "unique"),
    Check("team", "team_id", "not_null"),
    Check("team", "name", "unique"),
    Check("team", "area_id", "not_null"),
    Check("team", "area_id", "relationships", "area", "area_id"),
    Check("team", "rival_id", "relationships", "team", "team_id"),
    Check("area", "area_id", "unique"),
]
# made-up rows with nulls, repeated rows and ids without a parent
TEAMS = [(1, "a", 10, 2), (1, "a", 10, 2), (2, "b", 99, 1), (2, "", 99, 7), (2, "c", None, None), (None, None, 98, 7), (None, "a", None, None)]
AREAS = [(10,), (10,), (None,), (None,), (11,)]


@pytest.mark.parametrize("teams, areas", [(TEAMS, AREAS), (TEAMS, []), ([], AREAS), ([], [])])
def test_counts_equal_plain_counting(spark, teams, areas):
    columns = {"team": ["team_id", "name", "area_id", "rival_id"], "area": ["area_id"]}
    rows = {"team": teams, "area": areas}
    frames = {
        "team": spark.createDataFrame(teams, "team_id bigint, name string, area_id bigint, rival_id bigint"),
        "area": spark.createDataFrame(areas, "area_id bigint"),
    }

    def values(table, column):
        return [row[columns[table].index(column)] for row in rows[table]]

    expected = []
    for check in CHECKS:
        found = values(check.table, check.column)
        present = [value for value in found if value is not None]
        if check.kind == "unique":
            failures = sum(present.count(value) > 1 for value in set(present))
        elif check.kind == "not_null":
            failures = len(found) - len(present)
        else:
            known = set(values(check.parent, check.parent_column))
            failures = sum(value not in known for value in present)
        expected.append((check.table, check.column, check.kind, failures))
    assert [tuple(row) for row in failure_counts(CHECKS, frames).collect()] == expected
