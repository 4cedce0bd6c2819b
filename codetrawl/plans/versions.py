"""An audit whose tables move on together, one version at a time, and keep every version readable.

A version takes in some exports and replies: those of one audit run, or one
micro-batch of a stream of each.  It leaves four kinds of rows, each in the
version's own partition of a table below the state folder:

* ``exports`` and ``calls``: what came, decoded and parsed once;
* ``standing``: for every notebook that the version touched, its latest export
  and call so far, and the call that the patterns count for it;
* ``changes``: per category, mentions and severity that the version adds, less
  those it takes back because a notebook's latest export or call has changed.

A row in ``published``, written last, makes the version readable: inventory,
results and patterns as of a version come from the partitions up to it, so
they always fit together.  A version that fails partway leaves the ones before
as they are, and replaces its own partitions when it is taken in again, from
what earlier versions left.  So nothing is lost or counted twice.

"Latest" goes by the rows' own times, so neither the order of arrival nor
repeated rows matter, and a call that comes before its notebook's export
counts once that export is there.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrawl.functions import decode
from codetrawl.functions.text import round_half_up_ratio
from codetrawl.operators import analysis, extract, patterns

# Every so many versions, all notebooks are written to ``standing``, so that later ones read no further back.
SNAPSHOT_VERSIONS = 50

_ANALYSIS = ("success boolean, outcome string, severity_score int, estimated_impact string, "
             "issue_categories array<string>, reasoning string, optimized_code string")
_CALL = "struct<requested_at: timestamp, call_id: bigint, severity_score: int, issue_categories: array<string>>"
TABLES = {
    "exports": "path string, export_id bigint, run_id bigint, exported_at timestamp, status string, "
               "code_content string, error string",
    "calls": f"notebook_path string, call_id bigint, run_id bigint, requested_at timestamp, model string, {_ANALYSIS}",
    "standing": f"path string, export struct<exported_at: timestamp, export_id: bigint, status: string>, "
                f"call {_CALL}, counted {_CALL}",
    "changes": "category string, mentions bigint, severity bigint",
    "published": "source string",
}


@dataclass
class VersionedAudit:
    """The versions of an audit in a shared folder.

    ``candidates`` are the notebooks in scope (notebook_path, notebook_name,
    language).  They are looked up when a notebook's rows come; start a new
    folder when the scope itself changes.
    """

    spark: SparkSession
    folder: str
    candidates: DataFrame

    def __post_init__(self) -> None:
        for table, columns in TABLES.items():
            self.spark.createDataFrame([], columns).write.mode("append").parquet(f"{self.path(table)}/version=-1")

    def path(self, table: str) -> str:
        return posixpath.join(self.folder, table)

    def _read(self, table: str, as_of: int | None = None) -> DataFrame:
        """The rows of all versions up to ``as_of``, by default the last published one."""
        last = max(self.published(), default=-1) if as_of is None else as_of
        return (self.spark.read.schema(f"{TABLES[table]}, version bigint").parquet(self.path(table))
                .where(F.col("version") <= last))

    def _write(self, rows: DataFrame, table: str, version: int) -> DataFrame:
        """Replace the version's partition of a table, and read it back."""
        path = f"{self.path(table)}/version={version}"
        columns = self.spark.createDataFrame([], TABLES[table]).schema
        rows.select(*columns.names).to(columns).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(columns).parquet(path)

    def published(self) -> dict[int, str]:
        """The readable versions, each with the name of what it took in."""
        rows = self.spark.read.schema("source string, version bigint").parquet(self.path("published")).collect()
        return {r["version"]: r["source"] for r in rows}

    def take_in(self, notebook_exports: DataFrame, model_replies: DataFrame, version: int, source: str = "") -> None:
        """Make a version of the given rows and publish it.

        Versions are numbered from 0 in the order in which they are made.
        """
        exports = self._write(extract.decode_exports(notebook_exports), "exports", version)
        calls = self._write(analysis.parse_replies(model_replies), "calls", version)
        standing = self._write(self._stand(exports, calls, version), "standing", version)
        self._write(self._changes(standing, version), "changes", version)
        self._write(self.spark.createDataFrame([(source,)], TABLES["published"]), "published", version)

    def _before(self, version: int) -> DataFrame:
        """Where every notebook stood before a version: path, export, call and counted."""
        snapshot = (version - 1) // SNAPSHOT_VERSIONS * SNAPSHOT_VERSIONS
        rows = self._read("standing", version - 1).where(F.col("version") >= max(snapshot, 0))
        state = F.struct("export", "call", "counted")
        return rows.groupBy("path").agg(F.max_by(state, "version").alias("s")).select("path", "s.*")

    def _stand(self, exports: DataFrame, calls: DataFrame, version: int) -> DataFrame:
        """Where the notebooks that a version touches stand after it."""
        latest = (exports.select("path", F.struct("exported_at", "export_id", "status").alias("new_export"))
                  .unionByName(calls.select(F.col("notebook_path").alias("path"), F.struct(
                      "requested_at", "call_id", "severity_score", "issue_categories").alias("new_call")),
                      allowMissingColumns=True)
                  .groupBy("path").agg(F.max("new_export").alias("new_export"), F.max("new_call").alias("new_call")))
        in_scope = self.candidates.select(F.col("notebook_path").alias("path"), F.lit(True).alias("in_scope"))
        every = version % SNAPSHOT_VERSIONS == 0
        stood = (latest.join(self._before(version), "path", "full" if every else "left").join(in_scope, "path", "left")
                 .withColumn("export", F.greatest("export", "new_export"))
                 .withColumn("call", F.greatest("call", "new_call")))
        return stood.withColumn("counted", F.when(F.col("in_scope") & (F.col("export.status") == decode.OK), F.col("call")))

    def _changes(self, standing: DataFrame, version: int) -> DataFrame:
        """Mentions to add and to take back, per category."""
        def mentions(counted: str, sign: int) -> Column:
            return F.transform(F.coalesce(F.col(f"{counted}.issue_categories"), F.array()), lambda c: F.struct(
                c.alias("category"), F.lit(sign).alias("mentions"),
                (sign * F.col(f"{counted}.severity_score")).alias("severity")))

        before = self._before(version).select("path", F.col("counted").alias("was"))
        moved = standing.join(before, "path", "left").where(~F.col("counted").eqNullSafe(F.col("was")))
        return (moved.select(F.inline(F.concat(mentions("counted", 1), mentions("was", -1))))
                .groupBy("category").agg(F.sum("mentions").alias("mentions"), F.sum("severity").alias("severity")))

    # -------------------------------------------------------- the tables
    def extraction(self, run_ts: datetime | None = None, as_of: int | None = None) -> extract.Extraction:
        """The inventory and the quarantined notebooks, from each one's latest export."""
        columns = ["export_id", "exported_at", "status", "code_content", "error"]
        latest = (self._read("exports", as_of).groupBy("path")
                  .agg(F.max_by(F.struct(*columns), F.struct("exported_at", "export_id")).alias("e")).select("path", "e.*"))
        return extract.judge(self.candidates, latest, run_ts)

    def results(self, run_ts: datetime | None = None, as_of: int | None = None) -> DataFrame:
        """The latest analysis of every inventory notebook."""
        columns = ["model", "success", *analysis.ANALYSIS_FIELDS]
        latest = analysis.latest_call(self._read("calls", as_of), ["notebook_path"], columns)
        found = analysis.attach_analyses(self.extraction(run_ts, as_of).inventory, latest, run_ts)
        return found.select(*analysis.RESULT_COLUMNS)

    def failed_replies(self, as_of: int | None = None) -> DataFrame:
        """Every call without a usable reply, with the reason: call_id, run_id, notebook_path, outcome."""
        failed = self._read("calls", as_of).where("NOT success")
        return failed.select("call_id", "run_id", "notebook_path", "outcome").dropDuplicates(["call_id"])

    def patterns(self, fix_guidance: DataFrame, as_of: int | None = None) -> DataFrame:
        """The categories that current results mention, with their guidance."""
        totals = (self._read("changes", as_of).groupBy("category")
                  .agg(F.sum("mentions").alias("mentions"), F.sum("severity").alias("severity")))
        return _patterns(totals, fix_guidance)

    def pattern_history(self, fix_guidance: DataFrame) -> DataFrame:
        """The patterns as they stood after every version: ``version`` and the columns of :meth:`patterns`.

        The rows behind it are one per version and category that it changed.
        """
        versions = self._read("published").select("version")
        changes = self._read("changes").withColumnRenamed("version", "since")
        totals = (versions.join(changes, F.col("since") <= F.col("version")).groupBy("version", "category")
                  .agg(F.sum("mentions").alias("mentions"), F.sum("severity").alias("severity")))
        return _patterns(totals, fix_guidance, "version")


def _patterns(totals: DataFrame, fix_guidance: DataFrame, *keys: str) -> DataFrame:
    return patterns.with_guidance(totals.where("mentions > 0"), "category", fix_guidance).select(
        *keys, F.col("category").alias("pattern_name"), F.col("mentions").cast("int").alias("occurrence_count"),
        round_half_up_ratio(F.col("severity"), F.col("mentions"), 2).alias("avg_severity"), "fix_guidance")


def audit_runs_in_turn(versions: VersionedAudit, audit_runs: DataFrame, notebook_exports: DataFrame,
                       model_replies: DataFrame) -> DataFrame:
    """Make a version of each run's exports and replies, oldest run first: run_id and version.

    Runs that started at the same time share a version, and runs that have one
    already are not read again.  Exports and replies of unknown runs never count.
    """
    runs: dict[str, list[int]] = {}
    for run in audit_runs.select("run_id", F.col("started_at").cast("string").alias("started")).distinct() \
            .orderBy("started", "run_id").collect():
        runs.setdefault(run["started"], []).append(run["run_id"])
    made = {source: version for version, source in versions.published().items()}
    for started, ids in runs.items():
        if started not in made:
            made[started] = len(made)
            of_run = F.col("run_id").isin(ids)
            versions.take_in(notebook_exports.where(of_run), model_replies.where(of_run), made[started], started)
    return versions.spark.createDataFrame([(i, made[started]) for started, ids in runs.items() for i in ids],
                                          "run_id bigint, version bigint")
