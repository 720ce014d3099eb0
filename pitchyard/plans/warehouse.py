"""The daily warehouse job: landed feeds to dimensions and the match fact.

Runs are applied in ``run_ts`` order.  For each run the job stages the run's
feeds, merges them into the stored tables (type-2 histories of competitions
and teams, the accumulating calendar, the upserted seasons and match fact),
and writes every result into a fresh attempt folder.  A run becomes visible
only when its row is appended to the run log; readers always take the
tables named by the latest log row.  A job stopped part-way therefore leaves
the warehouse as it was, a restart redoes the run from the last committed
state, and replaying a committed run is skipped, so it changes nothing.

A run writes only what it changes, and the log names the folders of every
table: closed versions of the type-2 histories and calendar rows are appended
and never written again, open versions are replaced, and the fact and the
seasons are kept in parts by season, of which a run rewrites those that hold
one of its changes.  Every table is read back after it is written, which cuts the
lineage (the next model and the next run start from files, not from an
ever-growing plan).  All folders live below the session's shared checkpoint
folder unless a root is passed in.

With ``gate=True`` the 33 data-quality checks run on every staged batch and
a failing batch blocks its table and everything that depends on it for that
run (these are reported as skipped, and their checks without a result); with ``check=True`` they run and are reported without blocking.  With
``tolerant=True`` the rows that break a check are set aside with their reasons
(the report ``quarantine_<staged batch>``) and all others are loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchyard.functions.keys import pack_keys, unpack_keys
from pitchyard.functions.masks import DEFAULT_MASKED_FEEDS
from pitchyard.operators.history import apply_delta, insert_new, scd2_merge, upsert_delta
from pitchyard.operators.quality import Check, failure_counts, tag_failures
from pitchyard.plans import models, staging
from pitchyard.plans.area_seed import refresh_areas
from pitchyard.sources import tables as raw
from pitchyard.sources.versions import in_parts, part_of, read_folders, write_parts

# Stored tables, in build order.
TABLES = (
    "dim_area",
    "dim_competition",
    "known_competitions",
    "dim_team",
    "dim_datetime",
    "dim_season",
    "fact_matches",
)

# What each model needs built before it in the same run.
DEPENDS_ON = {
    "dim_area": (),
    "dim_competition": (),
    "known_competitions": (),
    "dim_team": ("known_competitions",),
    "dim_datetime": (),
    "dim_season": ("dim_competition", "dim_team"),
    "fact_matches": ("dim_area", "dim_competition", "dim_team", "dim_datetime", "dim_season"),
}

# What else must have passed its checks first: teams are staged from the
# competitions known so far.
GATED_BY = {"dim_team": ("dim_competition",)}

# Staged batch checked before each table is written.
STAGED_FOR = {
    "dim_competition": "stg_competition",
    "dim_team": "stg_team",
    "dim_datetime": "stg_datetime",
    "dim_season": "stg_season",
    "fact_matches": "stg_matches",
}

# The 33 checks: unique and not-null keys and relationships of every staged
# batch and of the area seed.
WAREHOUSE_CHECKS = (
    Check("dim_area", "area_id", "unique"),
    Check("dim_area", "area_id", "not_null"),
    Check("dim_area", "name", "unique"),
    Check("dim_area", "name", "not_null"),
    Check("stg_datetime", "datetime_id", "unique"),
    Check("stg_datetime", "datetime_id", "not_null"),
    Check("stg_competition", "competition_id", "unique"),
    Check("stg_competition", "competition_id", "not_null"),
    Check("stg_competition", "area_id", "not_null"),
    Check("stg_competition", "name", "not_null"),
    Check("stg_competition", "area_id", "relationships", "dim_area", "area_id"),
    Check("stg_team", "team_id", "unique"),
    Check("stg_team", "team_id", "not_null"),
    Check("stg_team", "area_id", "not_null"),
    Check("stg_team", "name", "not_null"),
    Check("stg_team", "area_id", "relationships", "dim_area", "area_id"),
    Check("stg_season", "season_id", "unique"),
    Check("stg_season", "season_id", "not_null"),
    Check("stg_season", "competition_id", "not_null"),
    Check("stg_season", "matches_total", "not_null"),
    Check("stg_season", "competition_id", "relationships", "dim_competition", "scd_id"),
    Check("stg_season", "winner_id", "relationships", "dim_team", "scd_id"),
    Check("stg_matches", "match_id", "unique"),
    Check("stg_matches", "match_id", "not_null"),
    Check("stg_matches", "competition_id", "not_null"),
    Check("stg_matches", "season_id", "not_null"),
    Check("stg_matches", "area_id", "not_null"),
    Check("stg_matches", "competition_id", "relationships", "dim_competition", "scd_id"),
    Check("stg_matches", "season_id", "relationships", "dim_season", "season_id"),
    Check("stg_matches", "datetime_id", "relationships", "dim_datetime", "datetime_id"),
    Check("stg_matches", "home_team_id", "relationships", "dim_team", "scd_id"),
    Check("stg_matches", "away_team_id", "relationships", "dim_team", "scd_id"),
    Check("stg_matches", "area_id", "relationships", "dim_area", "area_id"),
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("locations", T.MapType(T.StringType(), T.ArrayType(T.StringType())), False),
        T.StructField("lines", T.LongType()),
        T.StructField("payloads", T.LongType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("failed_checks", T.IntegerType(), False),
    ]
)


CHECKS_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("failures", T.LongType()),
    ]
)


class RunInterrupted(RuntimeError):
    """Raised when a run is stopped on purpose before it is committed."""


@dataclass(frozen=True)
class RefreshOptions:
    """How the daily job merges.

    ``fact_tracked``/``season_tracked`` name the columns whose change replaces
    a stored row, ``*_null_safe`` makes a change to or from NULL count.
    ``build`` limits the job to some tables (their dependencies are built
    too).  ``gate`` blocks a table whose staged batch fails a check;
    ``check`` runs and reports the checks without blocking; ``tolerant`` keeps
    only the rows that break a check out of the tables.  ``stop_after``
    stops a run after writing that table, before the commit.
    ``season_parts`` is the number of parts in which seasons and their matches
    are stored; it must stay the same for a warehouse.
    """

    fact_tracked: Sequence[str] = models.FACT_TRACKED
    fact_null_safe: bool = False
    season_tracked: Sequence[str] = models.SEASON_TRACKED
    season_null_safe: bool = False
    masked_feeds: Sequence[str] = DEFAULT_MASKED_FEEDS
    build: Sequence[str] = TABLES
    gate: bool = False
    check: bool = False
    tolerant: bool = False
    keep_staged: bool = False
    stop_after: str | None = None
    stop_in_run: datetime | None = None
    season_parts: int = 16


def _needed(build: Sequence[str]) -> set[str]:
    need: set[str] = set()
    todo = list(build)
    while todo:
        t = todo.pop()
        if t not in need:
            need.add(t)
            todo.extend(DEPENDS_ON[t])
    return need


def _run_key(run_ts: datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


@dataclass
class Warehouse:
    """A warehouse folder: attempt folders of tables plus the run log."""

    spark: SparkSession
    root: str
    _log_cache: list | None = field(default=None, repr=False)
    _schemas: dict[str, T.StructType] = field(default_factory=dict, repr=False)

    @property
    def log_dir(self) -> str:
        return f"{self.root}/log"

    def log(self) -> list:
        """Committed runs as rows of the run log (one row per run, small).

        A run that is applied again, or that comes after later ones, undoes the
        commits of all runs from it on: they were built on a state without it.
        The log is read once per job; this job is the warehouse's only writer
        and keeps its copy current as it commits.
        """
        if self._log_cache is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir).collect()
            except AnalysisException:
                rows = []
            self._log_cache = []
            for row in sorted(rows, key=lambda r: r["committed_at"]):
                self._enter(row)
        return self._log_cache

    def _enter(self, row: Row) -> None:
        """Put a commit behind those of earlier runs and undo the others."""
        self._log_cache = [r for r in self._log_cache or [] if r["run_ts"] < row["run_ts"]] + [row]

    def last_commit(self):
        rows = self.log()
        return rows[-1] if rows else None

    def table(self, name: str) -> DataFrame | None:
        """The committed version of a table, or None before its first load."""
        last = self.last_commit()
        return None if last is None else self._read(name, last["locations"])

    def report(self, name: str) -> DataFrame | None:
        """A per-run report (``fact_delta``, ``season_delta``, ``checks``,
        ``run_report``, or a kept staged batch such as ``stg_matches``) over
        all committed runs, with ``run_ts`` added where the report lacks it."""
        parts = []
        for r in self.log():
            folders = r["locations"].get(f"report:{name}")
            if folders:
                df = self.spark.read.parquet(*folders)
                if "run_ts" not in df.columns:
                    df = df.select(F.lit(r["run_ts"]).cast("timestamp").alias("run_ts"), "*")
                parts.append(df)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _read(self, name: str, locations: dict[str, list[str]]) -> DataFrame | None:
        """A table as ``locations`` names it, or None if they do not."""
        if name not in locations:
            return None
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(locations[name][0]).schema
        return read_folders(self.spark, locations[name], self._schemas[name])

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def apply_run(
        self,
        run_ts: datetime,
        match_envelopes: DataFrame,
        team_envelopes: DataFrame,
        area_payloads: DataFrame,
        options: RefreshOptions = RefreshOptions(),
        lines: int | None = None,
        payloads: int | None = None,
    ) -> bool:
        """Apply one run on top of the last commit of an earlier run.

        Returns False when the run is already committed with as many ``lines``
        and area ``payloads``.
        """
        if any((r["run_ts"], r["lines"], r["payloads"]) == (run_ts, lines, payloads) for r in self.log()):
            return False
        earlier = [r for r in self.log() if r["run_ts"] < run_ts]
        last = earlier[-1] if earlier else None
        locations = dict(last["locations"]) if last is not None else {}
        previous_run = last["run_ts"] if last is not None else None
        attempt = f"{self.root}/attempts/{_run_key(run_ts)}-{uuid.uuid4().hex[:8]}"
        run = F.lit(run_ts).cast("timestamp")
        # Each model scans the run's envelopes for the nested fields it reads
        # only (the run filter and the field pruning reach the Parquet scan).
        m_run = match_envelopes.where(F.col("run_ts") == run)
        t_run = team_envelopes.where(F.col("run_ts") == run)
        return self._apply(run_ts, run, m_run, t_run, area_payloads, options, locations, previous_run, attempt, lines, payloads)

    def _apply(self, run_ts, run, m_run, t_run, area_payloads, options, locations, previous_run, attempt, lines, payloads) -> bool:
        """Build, check and write every needed table of one run into its
        attempt folder, then commit the run with one log row."""
        spark = self.spark
        need = _needed(options.build)
        stored = {name: self._read(name, locations) for name in TABLES}
        built: dict[str, DataFrame] = {}
        staged: dict[str, DataFrame] = {}
        report: list[tuple] = []
        check_parts: list[Row] = []
        blocked: set[str] = set()

        def stop_point(table: str) -> None:
            if options.stop_after == table and (options.stop_in_run is None or options.stop_in_run == run_ts):
                raise RunInterrupted(f"stopped after {table} in run {run_ts}")

        def keep(name: str, schema: T.StructType, folders: list[str]) -> None:
            self._schemas[name] = schema
            locations[name] = folders
            built[name] = read_folders(spark, folders, schema)
            report.append((run_ts, name, "written", 0))
            stop_point(name)

        def append(name: str, rows: DataFrame) -> None:
            rows.write.parquet(f"{attempt}/{name}")
            keep(name, rows.schema, [*locations.get(name, []), f"{attempt}/{name}"])

        def merge_versions(name: str, batch: DataFrame, key: str, checked: Sequence[str]) -> None:
            """Merge a batch into the open versions; those it closes are stored beside the closed ones for good."""
            closed, still_open = [], []
            for folder in locations.get(name, []):
                (still_open if part_of(folder) == "open" else closed).append(folder)
            history = read_folders(spark, still_open, self._schemas[name]) if name in locations else None
            merged = scd2_merge(history, batch.where(F.col(key).isNotNull()), key, checked, run_ts)
            state = F.when(F.col("end_date").isNull(), "open").otherwise("closed")
            keep(name, merged.schema, closed + write_parts(merged, f"{attempt}/{name}", state))

        def upsert_parts(name: str, key: str, tracked: Sequence[str], null_safe: bool, delta_name: str) -> None:
            """Upsert the staged batch and rewrite only the season parts that hold a changed row, before or after."""
            target = current(name)
            batch = pack_keys(staged[STAGED_FOR[name]])
            changes = upsert_delta(None if target is None else pack_keys(target), batch, key, tracked, null_safe, ["season_id"])
            delta = self._write(unpack_keys(changes).withColumn("run_ts", run), f"{attempt}/{delta_name}")
            locations[f"report:{delta_name}"] = [f"{attempt}/{delta_name}"]

            def part(season: str) -> Column:
                return F.pmod(F.coalesce(F.col(season), F.lit(-1)), F.lit(options.season_parts)).cast("int")

            before = F.when(F.col("change") == "update", part("previous_season_id"))
            parts = delta.select(F.explode(F.array(part("season_id"), before)).alias("part")).where("part IS NOT NULL").distinct()
            touched = {str(row["part"]) for row in parts.collect()}  # season_parts rows at most
            old = locations.get(name, [])
            replaced = in_parts(old, touched)
            rows = delta.drop("run_ts", "previous_season_id")
            target = pack_keys(read_folders(spark, replaced, self._schemas[name])) if replaced else None
            merged = unpack_keys(apply_delta(target, pack_keys(rows), key))
            changed = write_parts(merged, f"{attempt}/{name}", part("season_id"), together=False) if touched else []
            keep(name, rows.drop("change").schema, [folder for folder in old if folder not in replaced] + changed)

        def current(name: str) -> DataFrame | None:
            return built.get(name, stored[name])

        def stage(name: str, df: DataFrame) -> DataFrame:
            # Staged batches are stored only when checks read them or they
            # are kept as a report.
            if options.gate or options.check or options.tolerant or options.keep_staged:
                staged[name] = self._write(unpack_keys(df.distinct()), f"{attempt}/{name}")
                if options.keep_staged:
                    locations[f"report:{name}"] = [f"{attempt}/{name}"]
            else:
                staged[name] = df
            return staged[name]

        def passes(table: str) -> bool:
            if not (options.gate or options.check or options.tolerant):
                return True
            stg = STAGED_FOR[table]
            checks = [c for c in WAREHOUSE_CHECKS if c.table == stg]
            frames = {stg: staged[stg], "dim_area": current("dim_area") if current("dim_area") is not None else spark.createDataFrame([], "area_id BIGINT, name STRING")}
            for c in checks:
                if c.parent and c.parent not in frames:
                    frames[c.parent] = current(c.parent)
            if options.tolerant:
                tagged = tag_failures(staged[stg], checks, frames)
                folders = write_parts(tagged, f"{attempt}/{stg}_tagged", F.when(F.size("reasons") > 0, "failed").otherwise("passed"))
                staged[stg] = read_folders(spark, in_parts(folders, {"passed"}), tagged.schema).drop("reasons")
                if failed_rows := in_parts(folders, {"failed"}):
                    locations[f"report:quarantine_{stg}"] = failed_rows
                return True
            counts = failure_counts(checks, frames).collect()
            check_parts.extend(counts)
            failed = sum(1 for c in counts if c["failures"] > 0)
            if failed and options.gate:
                report.append((run_ts, table, "blocked", failed))
                return False
            return True

        def allowed(table: str) -> bool:
            if table not in need:
                return False
            if blocked.isdisjoint((*DEPENDS_ON[table], *GATED_BY.get(table, ()))):
                return True
            blocked.add(table)
            report.append((run_ts, table, "skipped", 0))
            not_run = [c for c in WAREHOUSE_CHECKS if c.table == STAGED_FOR.get(table)]
            check_parts.extend(Row(table=c.table, column_name=c.column, check_name=c.kind, failures=None) for c in not_run)
            return False

        # Area seed: process the payloads fetched since the previous run.
        if "dim_area" in need:
            window = F.col("fetched_at") < run
            if previous_run is not None:
                window = window & (F.col("fetched_at") >= F.lit(previous_run).cast("timestamp"))
            pending = area_payloads.where(window)
            if pending.limit(1).count() > 0:
                dim_area, seed_checks = refresh_areas(spark, pending, f"{attempt}/area_seed")
                failing = {r["payload_id"] for r in seed_checks.where("failures > 0").select("payload_id").collect()}
                payload_ids = {r["payload_id"] for r in pending.select("payload_id").distinct().collect()}
                if payload_ids - failing:
                    dim_area.write.parquet(f"{attempt}/dim_area")
                    keep("dim_area", dim_area.schema, [f"{attempt}/dim_area"])
            if current("dim_area") is not None and (options.gate or options.check):
                check_parts.extend(
                    failure_counts(
                        [c for c in WAREHOUSE_CHECKS if c.table == "dim_area"], {"dim_area": current("dim_area")}
                    ).collect()
                )

        if allowed("dim_competition"):
            stage("stg_competition", models.competition_batch(m_run))
            if passes("dim_competition"):
                merge_versions("dim_competition", staged["stg_competition"], "competition_id", models.COMPETITION_CHECKED)
            else:
                blocked.add("dim_competition")

        if allowed("known_competitions"):
            append("known_competitions", insert_new(current("known_competitions"), staging.known_competitions(m_run), "competition_id", "first_run_ts")[1])

        if allowed("dim_team"):
            stage("stg_team", models.team_batch(t_run, current("known_competitions")))
            if passes("dim_team"):
                merge_versions("dim_team", staged["stg_team"], "team_id", models.TEAM_CHECKED)
            else:
                blocked.add("dim_team")

        if allowed("dim_datetime"):
            stage("stg_datetime", models.calendar_batch(m_run))
            if passes("dim_datetime"):
                append("dim_datetime", insert_new(current("dim_datetime"), staged["stg_datetime"], "datetime_id", "utc_timestamp")[1])
            else:
                blocked.add("dim_datetime")

        if allowed("dim_season"):
            stage(
                "stg_season",
                models.season_batch(m_run, current("dim_competition"), current("dim_team"), options.masked_feeds),
            )
            if passes("dim_season"):
                upsert_parts("dim_season", "season_id", options.season_tracked, options.season_null_safe, "season_delta")
            else:
                blocked.add("dim_season")

        if allowed("fact_matches"):
            areas = current("dim_area")
            if areas is None:
                areas = spark.createDataFrame([], "area_id BIGINT")
            stage(
                "stg_matches",
                models.match_batch(
                    m_run,
                    pack_keys(current("dim_competition")),
                    pack_keys(current("dim_team")),
                    current("dim_season"),
                    current("dim_datetime"),
                    areas,
                ),
            )
            if passes("fact_matches"):
                upsert_parts("fact_matches", "match_id", options.fact_tracked, options.fact_null_safe, "fact_delta")
            else:
                blocked.add("fact_matches")

        for key in [k for k in locations if k.startswith("report:")]:
            if not locations[key][0].startswith(attempt):
                del locations[key]
        if check_parts:
            checks = spark.createDataFrame(
                [(run_ts, r["table"], r["column_name"], r["check_name"], r["failures"]) for r in check_parts],
                CHECKS_SCHEMA,
            )
            checks.coalesce(1).write.mode("overwrite").parquet(f"{attempt}/checks")
            locations["report:checks"] = [f"{attempt}/checks"]
        elif "report:checks" in locations:
            del locations["report:checks"]
        spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{attempt}/run_report")
        locations["report:run_report"] = [f"{attempt}/run_report"]

        entry = (run_ts, attempt, datetime.now(timezone.utc).replace(tzinfo=None), locations, lines, payloads)
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)
        self._enter(Row(run_ts=run_ts, attempt=attempt, committed_at=entry[2], locations=locations, lines=lines, payloads=payloads))
        return True


def run_timestamps(match_envelopes: DataFrame, team_envelopes: DataFrame) -> list[datetime]:
    """The distinct scheduled runs of both feeds, ascending (a short list:
    one value per scheduled run)."""
    runs = match_envelopes.select("run_ts").union(team_envelopes.select("run_ts")).distinct()
    return sorted(r["run_ts"] for r in runs.collect())


def lines_per_run(match_envelopes: DataFrame, team_envelopes: DataFrame) -> dict[datetime, int]:
    """How many different lines each scheduled run has landed so far."""
    ids = [e.select("run_ts", F.lit(kind).alias("kind"), "envelope_id") for kind, e in enumerate((match_envelopes, team_envelopes))]
    counts = ids[0].unionAll(ids[1]).groupBy("run_ts").agg(F.count_distinct("kind", "envelope_id").alias("lines"))
    return {r["run_ts"]: r["lines"] for r in counts.collect()}


def payloads_per_run(area_payloads: DataFrame, runs: Sequence[datetime]) -> dict[datetime, int]:
    """How many area payloads were fetched before each run (one row per monthly fetch)."""
    fetches = [r["fetched_at"] for r in area_payloads.groupBy("payload_id").agg(F.min("fetched_at").alias("fetched_at")).collect()]
    return {run_ts: sum(fetched_at < run_ts for fetched_at in fetches) for run_ts in runs}


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    root: str,
    options: RefreshOptions = RefreshOptions(),
    runs: Sequence[datetime] | None = None,
) -> Warehouse:
    """Apply every run of the landed feeds in ``folder`` to the warehouse at
    ``root`` (or the given ``runs``), skipping runs already committed; see
    :func:`refresh_from`."""
    matches, teams = raw.match_envelopes(spark, folder), raw.team_envelopes(spark, folder)
    return refresh_from(matches, teams, raw.area_payloads(spark, folder), root, options, runs)


def refresh_from(
    matches: DataFrame,
    teams: DataFrame,
    areas: DataFrame,
    root: str,
    options: RefreshOptions = RefreshOptions(),
    runs: Sequence[datetime] | None = None,
) -> Warehouse:
    """Apply every run of the given lines and area payloads to the warehouse at ``root``.

    A run that arrives after later ones, or whose lines or earlier area
    payloads have grown since it was committed, is applied in its place, and
    all later runs again after it.  So late data ends up where it would have
    been in time.
    """
    warehouse = Warehouse(matches.sparkSession, root)
    lines = lines_per_run(matches, teams)
    committed = {r["run_ts"]: (r["lines"], r["payloads"]) for r in warehouse.log()}
    asked = list(lines if runs is None else runs)
    payloads = payloads_per_run(areas, sorted({*asked, *committed})) if "dim_area" in _needed(options.build) else {}
    changed = [run_ts for run_ts in asked if committed.get(run_ts) != (lines.get(run_ts), payloads.get(run_ts))]
    for run_ts in sorted(r for r in {*changed, *committed} if changed and r >= min(changed)):
        warehouse.apply_run(run_ts, matches, teams, areas, options, lines.get(run_ts), payloads.get(run_ts))
    return warehouse
