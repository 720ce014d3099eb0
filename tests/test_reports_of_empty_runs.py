"""Every landed run is reported, and values keep their outer white space."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pitchyard.sources.seeds import read_seed_csv, write_seed_csv
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def with_empty_run(spark, sf001, tmp_path_factory):
    """The smallest tables and one more run, in which every feed is empty."""
    folder, run = str(tmp_path_factory.mktemp("empty-run")), F.lit(datetime(2025, 8, 1, 6)).cast("timestamp")
    for name, records in (("match_envelopes", "matches"), ("team_envelopes", "teams")):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        empty = rows.limit(1).withColumn("run_ts", run).withColumn(records, F.slice(records, 1, 0))
        rows.unionByName(empty).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_seed_values_survive(spark, tmp_path):
    names = [" Lead trail ", 'Quote "x", comma', "Été", "line\nbreak", None, "", "\ttab"]
    rows = spark.createDataFrame(list(enumerate(names)), "area_id long, name string")
    write_seed_csv(rows, f"{tmp_path}/seed")
    assert spark_rows(read_seed_csv(spark, f"{tmp_path}/seed", "area_id long, name string")) == spark_rows(rows)
