"""Alerts for changes of a match's kickoff, status, teams or score, sent once each.

The record last accepted for every match is kept in a table beside the alerts.
A micro-batch puts its records behind the remembered ones, and each match is
compared in one sorted window, so its cost follows the number of records.  Alerts
are appended in a folder for each micro-batch, which a log makes appear once,
also when the micro-batch is executed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchyard.plans.records import RECORD_PATHS
from pitchyard.schemas import MATCH_ENVELOPE_DDL
from pitchyard.streaming.envelopes import envelope_stream, pass_over, run_available
from pitchyard.streaming.versioned import BATCH, BatchLog, read_all

#: What subscribers are told about, and the record field it comes from.
WATCHED = {
    "kickoff": "utc_timestamp",
    "status": "status",
    "home_team": "home_team_id",
    "away_team": "away_team_id",
    "home_goals": "full_time_home_goals",
    "away_goals": "full_time_away_goals",
}
KICKOFF_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ALERT_DDL = "match_id BIGINT, envelope_id BIGINT, position INT, field STRING, old_value STRING, new_value STRING"
REMEMBERED = ["match_id", "run_ts", *WATCHED]


def watched_lines(lines: DataFrame) -> DataFrame:
    """Feed lines with no more of their matches than the ids and the watched fields, as ``records``."""
    fields = ("match_id", *WATCHED.values())
    records = F.arrays_zip(*[F.col(f"matches.{RECORD_PATHS[name]}").alias(name) for name in fields])
    return lines.select("envelope_id", "run_ts", "landed_at", records.alias("records"))


def watched_records(lines: DataFrame) -> DataFrame:
    """One row per match record of :func:`watched_lines`, with the watched values as text."""
    records = lines.select("envelope_id", "run_ts", "landed_at", F.posexplode("records").alias("position", "record"))
    values = [
        (F.date_format(f"record.{source}", KICKOFF_FORMAT) if name == "kickoff" else F.col(f"record.{source}").cast("string")).alias(name)
        for name, source in WATCHED.items()
    ]
    rows = records.select(F.col("record.match_id").alias("match_id"), "run_ts", "landed_at", "envelope_id", "position", *values)
    return rows.where(F.col("match_id").isNotNull())


def accepted_records(records: DataFrame, remembered: DataFrame | None) -> DataFrame:
    """The records that change what is known of their match, in the order in which they landed.

    A record of an older run than the one before it changes nothing.  ``changes``
    holds the fields in which a record differs from the one accepted before, none
    for the first of a match; ``last`` marks the record to remember.  ``remembered``
    may hold several rows of a match, each from a later micro-batch.
    """
    rows = records
    if remembered is not None:
        rows = records.unionByName(remembered.select(*REMEMBERED, BATCH), allowMissingColumns=True)
    else:
        rows = records.withColumn(BATCH, F.lit(None).cast("bigint"))
    landing = Window.partitionBy("match_id").orderBy(F.col(BATCH).asc_nulls_last(), "landed_at", "envelope_id", "position")
    accepted = rows.withColumn("_newest", F.max("run_ts").over(landing)).where(F.col("run_ts") == F.col("_newest"))
    before = F.lag(F.struct(*WATCHED)).over(landing)
    told = accepted.withColumns({"_before": before, "last": F.lead("run_ts").over(landing).isNull()}).where(F.col(BATCH).isNull())
    changes = [
        F.when(
            F.col("_before").isNotNull() & ~F.col(f"_before.{name}").eqNullSafe(F.col(name)),
            F.struct(F.lit(name).alias("field"), F.col(f"_before.{name}").alias("old_value"), F.col(name).alias("new_value")),
        )
        for name in WATCHED
    ]
    return told.select(*REMEMBERED, "envelope_id", "position", "last", F.array_compact(F.array(*changes)).alias("changes"))


def send_match_alerts(
    spark: SparkSession, source: str, alerts: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append an alert to the table at ``alerts`` for every change that the lines landing in ``source`` bring.

    Lines with the same envelope id count once.  Files must arrive in the
    order in which their lines landed; within a micro-batch that order is
    restored.  So neither the size of micro-batches nor a restart matters.
    """
    sent, state = BatchLog(spark, alerts), BatchLog(spark, f"{alerts}/remembered")

    def send(batch: DataFrame, batch_id: int) -> None:
        if sent.committed(batch_id):
            return pass_over(batch)
        path = sent.path(batch_id)
        if state.committed(batch_id):  # the alerts are written, and only their commit is missing
            pass_over(batch)
        else:
            remembered = spark.read.parquet(*state.paths()) if state.paths() else None
            told = accepted_records(watched_records(batch), remembered)
            sent.write(batch_id, told.where("last OR size(changes) > 0"))
            state.replace_keys(batch_id, spark.read.parquet(path).where("last").select(*REMEMBERED), "match_id")
        sent.commit(batch_id, path)

    lines = watched_lines(envelope_stream(spark, source, MATCH_ENVELOPE_DDL, max_files_per_trigger)).dropDuplicates(["envelope_id"])
    return run_available(lines.writeStream.foreachBatch(send), checkpoint)


def sent_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts sent so far."""
    told = read_all(spark, alerts)
    if told is None:
        return spark.createDataFrame([], ALERT_DDL)
    return told.select("match_id", "envelope_id", "position", F.inline("changes"))
