"""The audit run: extract, analyse from recorded replies, aggregate.

Each stage writes its table and the next stage reads that table back, so the
stages share no lineage: a failure in aggregation never re-runs extraction,
and every stage reads exactly what was stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.operators import analysis, discovery, extract, patterns, reports, runs
from codetrawl.operators.extract import run_timestamp
from codetrawl.operators.inference import run_inference
from codetrawl.operators.prompts import prompt_text
from codetrawl.operators.similarity import text_digest
from codetrawl.schemas import INVENTORY
from codetrawl.plans.tables import AuditTables
from codetrawl.sources.tables import AuditSources


INVENTORY_COLUMNS = [f.name for f in INVENTORY.fields]


@dataclass
class AuditReport:
    """What a run reports besides its tables (all lazy DataFrames)."""

    funnel: DataFrame
    severity: DataFrame
    status_counts: DataFrame
    priority: DataFrame

    def summary(self) -> DataFrame:
        """One row: the funnel, how many analyses succeeded or failed, and the severity bands."""
        outcomes = self.status_counts.agg(*[
            F.coalesce(F.sum(F.when(F.col("status") == status, F.col("notebooks"))), F.lit(0)).alias(name)
            for status, name in (("OK", "succeeded"), ("FAILED", "analysis_failed"))])
        bands = self.severity.drop("total_notebooks")
        return extract.attach_scalars(extract.attach_scalars(self.funnel, outcomes), bands)


def run_audit(sources: AuditSources, tables: AuditTables, include: str | None = None,
              exclude: str | None = None, run_ts: datetime | None = None) -> AuditReport:
    """Write inventory, quarantines, results and patterns, in that order."""
    tables.setup()
    checked = discovery.validate_listing(sources.scan_roots, sources.workspace_objects)
    tables.write_listing_quarantine(checked.filter(F.col("outcome") != "valid"))
    tables.write_reply_quarantine(runs.quarantined_replies(sources.model_replies))
    extraction = extract.extract(sources.scan_roots, sources.workspace_objects,
                                 sources.notebook_exports, include, exclude, run_ts)
    written = tables.write_inventory(extraction.inventory)
    tables.write_errors(extraction.errors)

    # A run that keeps nothing leaves the stored inventory alone but analyses its own, which is empty.
    inventory = tables.read("notebooks_inventory") if written else extraction.inventory
    found = analysis.analyses(inventory, sources.model_replies, run_ts)
    tables.write_results(found.select(*analysis.RESULT_COLUMNS))

    results = tables.read("analysis_results")
    tables.write_patterns(patterns.build_patterns(results, sources.fix_guidance, run_ts))

    stored = tables.read("optimization_patterns")
    report = AuditReport(
        funnel=extract.extraction_funnel(sources.scan_roots, sources.workspace_objects,
                                         sources.notebook_exports, include, exclude),
        severity=reports.severity_distribution(results),
        status_counts=analysis.status_counts(
            analysis.analysis_status(inventory, sources.model_replies)),
        priority=patterns.priority_matrix(stored),
    )
    tables.add_report(
        _report_rows(report.funnel, "funnel", run_ts).unionByName(_report_rows(report.severity, "severity", run_ts))
        .unionByName(report.status_counts.select(
            run_timestamp(run_ts).alias("run_ts"), F.lit("status").alias("report"),
            F.col(report.status_counts.columns[0]).alias("item"),
            F.col(report.status_counts.columns[1]).cast("double").alias("value"))))
    return report


def _report_rows(counts: DataFrame, report: str, run_ts: datetime | None) -> DataFrame:
    """One row per column of a one-row report."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                                for c in counts.columns]))
    return counts.select(run_timestamp(run_ts).alias("run_ts"), F.lit(report).alias("report"), pairs.alias("p")) \
        .select("run_ts", "report", "p.*")


def analyze_live(inventory: DataFrame, factory, model: str, partitions: int,
                 tables: AuditTables, run_ts: datetime | None = None, run_id: int | None = None,
                 resumes: int | None = None, batches: int = 1, open_requests: int = 1) -> DataFrame:
    """Call the model once per inventory notebook and store the results table.

    ``inventory`` may carry extra columns for the backend (a replay backend
    reads its recorded reply from one).  Calls are made in ``batches`` by a
    hash of the path, and each batch is added to ``model_calls`` before the
    next begins, so a run that stops keeps what it paid for.

    A run gets a new id unless one is given, and then reviews every notebook.
    Only what the run itself, or the run it ``resumes``, has a reply for is not
    sent again, provided that the notebook's source is still the same.
    Results come from the newest reply of these runs per notebook.
    """
    tables.setup()
    if run_id is None:
        last = tables.read("model_calls").agg(F.max("run_id")).first()[0]
        run_id = (last or 0) + 1
    runs_read = [run_id] + ([] if resumes is None else [resumes])
    requests = inventory.select("notebook_path", "language", "code_content", text_digest(F.col("code_content")).alias("source_digest"),
                                *[c for c in inventory.columns if c not in INVENTORY_COLUMNS])
    prompts = requests.withColumn("prompt", prompt_text(F.col("language"), F.col("code_content"))).drop("code_content")

    def calls_of_runs() -> DataFrame:
        """Calls that reviewed a notebook's present source."""
        calls = tables.read("model_calls").where(F.col("run_id").isin(runs_read))
        return calls.join(prompts.select("notebook_path", "source_digest"), ["notebook_path", "source_digest"], "left_semi")

    own = F.pmod(F.xxhash64("notebook_path"), F.lit(batches))
    for batch in range(batches):
        answered = calls_of_runs().where("reply IS NOT NULL").select("notebook_path")
        due = prompts.where(own == batch).join(answered, "notebook_path", "left_anti")
        tables.add_calls(run_inference(due, factory, model, partitions, run_id=run_id, open_requests=open_requests))
    found = analysis.analyses(inventory.select(*[c for c in inventory.columns if c in INVENTORY_COLUMNS]), calls_of_runs(), run_ts)
    tables.write_results(found.select(*analysis.RESULT_COLUMNS))
    return tables.read("analysis_results")
