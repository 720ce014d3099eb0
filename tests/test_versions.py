"""Tables kept as lists of folders."""

from pyspark.sql import functions as F

from pitchyard.sources.versions import in_parts, part_of, read_folders, write_parts


def test_few_parts_are_written_without_a_shuffle(spark, tmp_path):
    tracker = spark.sparkContext.statusTracker()
    rows, before = spark.range(0, 100, 1, 3), set(tracker.getJobIdsForGroup())
    folders = write_parts(rows, f"{tmp_path}/table", F.col("id") % 4, together=False)
    stages = [stage for job in set(tracker.getJobIdsForGroup()) - before for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 1
    assert [part_of(folder) for folder in folders] == ["0", "1", "2", "3"]
    assert sorted(row.id for row in read_folders(spark, in_parts(folders, {"1"}), rows.schema).collect()) == list(range(1, 100, 4))
