"""Jobs of the audit, each a function of (spark, folder) returning a DataFrame.

The folder holds the six input tables (``scan_roots``, ``audit_runs``,
``fix_guidance``, ``workspace_objects``, ``notebook_exports``,
``model_replies``) as Parquet.  Jobs use the default parameters of their
operators: no name filter and the fixed stamp :data:`DEFAULT_RUN_TS`, so the
same inputs always give the same rows.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrawl.functions.replies import ANALYSIS_FIELDS, with_parsed_reply
from codetrawl.operators import (
    analysis, code_structure, discovery, extract, findings, includes, inference, learning, names, patterns, prompts,
    reports, rewrites, rules, runs, similarity, snapshots,
)
from codetrawl.plans import audit, merges, versions
from codetrawl.plans.tables import AuditTables
from codetrawl.schemas import CATEGORIES, MODEL_REPLIES, NOTEBOOK_EXPORTS, WORKSPACE_OBJECTS
from codetrawl.session import shared_dir
from codetrawl.sources.tables import AuditSources
from codetrawl.streaming import continuous, streams

# Stamp written into extracted_at, analyzed_at and updated_at by the jobs.
DEFAULT_RUN_TS = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

def _src(spark: SparkSession, folder: str) -> AuditSources:
    return AuditSources(spark, folder)


def _extraction(s: AuditSources, include=None, exclude=None) -> extract.Extraction:
    return extract.extract(s.scan_roots, s.workspace_objects, s.notebook_exports,
                           include, exclude, DEFAULT_RUN_TS)


def _inventory(s: AuditSources) -> DataFrame:
    return _extraction(s).inventory


def _analyses(s: AuditSources) -> DataFrame:
    return analysis.analyses(_inventory(s), s.model_replies, DEFAULT_RUN_TS)


def _results(s: AuditSources) -> DataFrame:
    return _analyses(s).select(*analysis.RESULT_COLUMNS)


def _patterns(s: AuditSources) -> DataFrame:
    return patterns.build_patterns(_results(s), s.fix_guidance, DEFAULT_RUN_TS)


# ------------------------------------------------------------ discovery
def notebook_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks found under each enabled scan root, one row per root and path."""
    s = _src(spark, folder)
    return discovery.notebook_discovery(s.scan_roots, s.workspace_objects)


def found_per_root(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct notebook paths listed per scan root, enabled or not."""
    s = _src(spark, folder)
    return discovery.found_per_root(s.scan_roots, s.workspace_objects)


def name_filter(spark: SparkSession, folder: str, include: str | None = "_etl",
                exclude: str | None = "_test") -> DataFrame:
    """Discovered paths whose name contains '_etl' and not '_test'."""
    s = _src(spark, folder)
    found = discovery.discovered_paths(discovery.notebook_discovery(s.scan_roots, s.workspace_objects))
    return discovery.filter_by_name(found, include, exclude).select("notebook_path", "notebook_name")


def listing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows per first failing validation check."""
    s = _src(spark, folder)
    return discovery.listing_validation(s.scan_roots, s.workspace_objects)


# ------------------------------------------------------------ extraction
def export_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every export with its decode status, text and code-point size."""
    s = _src(spark, folder)
    return extract.decode_exports(s.notebook_exports).drop("error")


def latest_export_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each path's most recent export, its decode status and export count."""
    return extract.latest_export_per_path(_src(spark, folder).notebook_exports)


def extract_inventory(spark: SparkSession, folder: str, include: str | None = None, exclude: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The notebook inventory: one decoded, non-empty source per kept path."""
    s = _src(spark, folder)
    return extract.extract_inventory(s.scan_roots, s.workspace_objects, s.notebook_exports, include, exclude, run_ts)


def extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Kept paths whose source could not be extracted, with a reason code."""
    return _extraction(_src(spark, folder)).errors


def error_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten extraction errors by path and how many more there are."""
    return extract.error_sample(_extraction(_src(spark, folder)).errors)


def extraction_funnel(spark: SparkSession, folder: str, include: str | None = None,
                      exclude: str | None = None) -> DataFrame:
    """Counts through discovery, name filter, extraction, failures and empties."""
    s = _src(spark, folder)
    return extract.extraction_funnel(s.scan_roots, s.workspace_objects, s.notebook_exports, include, exclude)


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory count, total size and mean size in 1024-based units."""
    return extract.inventory_summary(_inventory(_src(spark, folder)))


def largest_notebooks(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest inventory notebooks, ties by path."""
    return extract.largest_notebooks(_inventory(_src(spark, folder)))


def size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory notebooks and total size per language and power-of-two size."""
    return extract.size_histogram(_inventory(_src(spark, folder)))


def export_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failed exports per run and error kind."""
    return extract.export_error_breakdown(_src(spark, folder).notebook_exports)


def export_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """For each good export: new, changed or unchanged since the previous one."""
    return extract.export_change_feed(_src(spark, folder).notebook_exports)


# ------------------------------------------------------------ analysis
def reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct model call's reply normalised into a typed analysis."""
    return analysis.reply_parse(_src(spark, folder).model_replies)


def results_from_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis results table: one analysis per inventory notebook."""
    return _results(_src(spark, folder))


def analysis_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per notebook, OK or FAILED with score and categories."""
    s = _src(spark, folder)
    return analysis.analysis_status(_inventory(s), s.model_replies)


# ------------------------------------------------------------ patterns
def issue_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per issue category mention of each result."""
    return patterns.issue_mentions(_results(_src(spark, folder)))


def aggregate_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The optimization patterns table: findings per category with guidance."""
    return _patterns(_src(spark, folder))


def pattern_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions, mean severity and notebooks per category, ranked."""
    return patterns.pattern_summary(_results(_src(spark, folder)))


def issues_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and mean severity per category, most frequent first."""
    return patterns.issues_by_category(_results(_src(spark, folder)))


def priority_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored patterns banded HIGH, MEDIUM or LOW by mean severity."""
    return patterns.priority_matrix(_patterns(_src(spark, folder)))


def guidance_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Fix guidance of each stored pattern, most frequent first."""
    return patterns.guidance_by_frequency(_patterns(_src(spark, folder)))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories reported together, with notebook counts."""
    return patterns.category_cooccurrence(_results(_src(spark, folder)))


def approx_notebooks_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct notebooks per category from fixed-size sketches."""
    return patterns.approx_notebooks_per_category(_results(_src(spark, folder)))


# ------------------------------------------------------------ reports
def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """High, medium and low counts and the mean score of all results."""
    return reports.severity_distribution(_results(_src(spark, folder)))


def results_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """All results from most to least severe, ranked."""
    return reports.results_by_severity(_results(_src(spark, folder)))


def high_priority_notebooks(spark: SparkSession, folder: str) -> DataFrame:
    """Results scoring 7 or more, most severe first, ranked."""
    return reports.high_priority_notebooks(_results(_src(spark, folder)))


def all_results_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """All results with model and analysis time, ranked by severity."""
    return reports.all_results_provenance(_results(_src(spark, folder)))


def analyzed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct notebook paths present in the results."""
    return reports.analyzed_paths(_results(_src(spark, folder)))


def notebook_lookup(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Stored analysis and source of one notebook, by its exact path."""
    s = _src(spark, folder)
    return reports.notebook_lookup(_analyses(s), path)


def code_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Original source next to the rewritten code and findings."""
    s = _src(spark, folder)
    return reports.code_comparison(_analyses(s))


def severity_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks, failures, high scores and mean score per language."""
    s = _src(spark, folder)
    return reports.severity_by_language(_analyses(s))


def severity_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed notebooks and severe findings per enabled scan root."""
    s = _src(spark, folder)
    found = discovery.notebook_discovery(s.scan_roots, s.workspace_objects)
    return reports.severity_by_root(found, _analyses(s))


def directory_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty folders with the most high-severity notebooks directly inside."""
    return reports.directory_hotspots(_results(_src(spark, folder)))


def directory_subtree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Results rolled up at every folder level of the tree."""
    return reports.directory_subtree_rollup(_analyses(_src(spark, folder)))


def unanalyzed_notebooks(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory notebooks that never received a model call."""
    s = _src(spark, folder)
    return reports.unanalyzed_notebooks(_inventory(s), s.model_replies)


def orphan_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed paths no longer in the inventory, and whether still listed."""
    s = _src(spark, folder)
    return reports.orphan_replies(_inventory(s), s.model_replies, s.workspace_objects)


def stale_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks modified after the call their analysis came from."""
    s = _src(spark, folder)
    return reports.stale_analyses(_analyses(s), s.workspace_objects)


def approx_severity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate severity percentiles per language."""
    s = _src(spark, folder)
    return reports.approx_severity_quantiles(_analyses(s))


def approx_code_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and maximum, approximate size percentiles per language."""
    return reports.approx_code_size_quantiles(_inventory(_src(spark, folder)))


def review_sample_by_band(spark: SparkSession, folder: str, k: int = 25,
                          seed: int = 17) -> DataFrame:
    """A seeded random sample of up to k notebooks per severity band."""
    return reports.review_sample_by_band(_results(_src(spark, folder)), k, seed)


# ------------------------------------------------------------ runs


def reply_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per run and first failing reply check."""
    return runs.reply_failure_reasons(_src(spark, folder).model_replies)


def reply_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, replies cut at the token limit and how many of them failed."""
    return runs.reply_cutoffs(_src(spark, folder).model_replies)


def token_usage_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, errors and token totals per run and model."""
    s = _src(spark, folder)
    return runs.token_usage_by_run(s.model_replies, s.audit_runs)


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, notebooks whose call was retried and whether it recovered."""
    return runs.retry_outcomes(_src(spark, folder).model_replies)


def run_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, transport errors, unparseable replies and successes."""
    s = _src(spark, folder)
    return runs.run_failure_rates(s.model_replies, s.audit_runs)


def late_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies received after their run ended, with the delay."""
    s = _src(spark, folder)
    return runs.late_replies(s.model_replies, s.audit_runs)


def impact_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Successful analyses whose stated impact disagrees with their score."""
    return runs.impact_mismatch(_src(spark, folder).model_replies)


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category names that differ from a known one only by case or spaces."""
    s = _src(spark, folder)
    return runs.category_spelling_variants(s.model_replies, s.fix_guidance)


def model_agreement(spark: SparkSession, folder: str, model_a: str | None = None,
                    model_b: str | None = None) -> DataFrame:
    """Compare two models; by default the first two models the audit runs
    used, in order of their first run."""
    s = _src(spark, folder)
    if model_a is None or model_b is None:
        model_a, model_b = runs.first_two_models(s.audit_runs)
    return runs.model_agreement(s.model_replies, model_a, model_b)


def severity_change_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Score changes between a notebook's successive successful analyses."""
    return runs.severity_change_between_runs(_src(spark, folder).model_replies)


def pattern_trend_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and notebooks per category in each run."""
    s = _src(spark, folder)
    return runs.pattern_trend_by_run(s.model_replies, s.audit_runs)


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, exported, decoded, called, answered and missing notebooks."""
    s = _src(spark, folder)
    return runs.run_coverage(s.audit_runs, s.notebook_exports, s.model_replies)


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks a stopped run still owes a model call, with the export to send."""
    s = _src(spark, folder)
    return runs.resume_stopped_run(s.audit_runs, s.notebook_exports, s.model_replies)


# ------------------------------------------------------------ findings
def fix_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every current issue with its description, own severity and fix guidance."""
    s = _src(spark, folder)
    return findings.fix_worklist(findings.current_issues(_inventory(s), s.model_replies), s.fix_guidance)


def category_severity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How the severities of single issues are distributed per category."""
    s = _src(spark, folder)
    return findings.category_severity_profile(findings.current_issues(_inventory(s), s.model_replies))


def finding_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """When each finding of a notebook was opened, last seen and closed."""
    return findings.finding_lifecycle(_src(spark, folder).model_replies)


def results_by_source_text(spark: SparkSession, folder: str) -> DataFrame:
    """The newest successful review of exactly each notebook's current source."""
    s = _src(spark, folder)
    return findings.results_by_source_text(_inventory(s), s.model_replies, s.audit_runs, s.notebook_exports)


def next_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The model calls the next run needs: one per source no review covers."""
    s = _src(spark, folder)
    return findings.next_review_queue(_inventory(s), s.model_replies, s.audit_runs, s.notebook_exports)


def prompt_budget_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks whose prompt would exceed their run's token limit."""
    s = _src(spark, folder)
    return findings.prompt_budget_by_run(s.audit_runs, s.notebook_exports)


def fix_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, whether findings went away with a change of the source or without one."""
    s = _src(spark, folder)
    return findings.fix_verification(s.model_replies, s.audit_runs, s.notebook_exports)


def publish_rewrites(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The model's rewrites judged, and the sound ones written out as source files below ``target``."""
    s = _src(spark, folder)
    judged = rewrites.publish_rewrites(
        rewrites.judge_rewrites(_inventory(s), results_by_source_text(spark, folder)),
        target or posixpath.join(shared_dir(spark), "rewrites", uuid.uuid4().hex))
    return judged.select("notebook_path", "call_id", "outcome",
                         F.when(F.col("outcome") == rewrites.READY, F.col("optimized_code")).alias("optimized_code"))


def rewrite_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the model's rewrite removes from and adds to each notebook."""
    return rewrites.rewrite_diff(_inventory(_src(spark, folder)), results_by_source_text(spark, folder))


# ------------------------------------------------------------ between runs
def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks added, removed, changed or moved between full runs."""
    s = _src(spark, folder)
    return snapshots.snapshot_changes(s.audit_runs, s.notebook_exports)


def run_span_summaries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Calls, notebooks and scores per category for every span of runs, from one stored summary per run."""
    s = _src(spark, folder)
    path = state or posixpath.join(shared_dir(spark), "summaries", uuid.uuid4().hex)
    fresh = snapshots.summarise_runs(s.model_replies)
    fresh.write.mode("overwrite").parquet(path)
    return snapshots.span_summaries(spark.read.schema(fresh.schema).parquet(path), s.audit_runs)


def category_near_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of category names that are probably one name misspelled."""
    s = _src(spark, folder)
    return names.near_names(names.category_names(s.model_replies, s.fix_guidance))


# ------------------------------------------------------------ source analysis
def antipattern_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The lines where Python notebooks pull data to the driver or cross join."""
    return code_structure.antipattern_sites(_inventory(_src(spark, folder)))


def uncached_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """DataFrames that a Python notebook computes several times without keeping them."""
    return code_structure.uncached_reuse(_inventory(_src(spark, folder)))


def structure_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Findings from the structure of Python notebooks against the latest successful model review."""
    s = _src(spark, folder)
    return rules.rule_model_agreement(code_structure.structural_findings(_inventory(s)), _analyses(s))


def prompt_build(spark: SparkSession, folder: str) -> DataFrame:
    """The review prompt of every inventory notebook."""
    return prompts.build_prompts(_inventory(_src(spark, folder)))


def offline_rule_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Analyses from built-in text rules instead of a model."""
    return rules.detect_issues(_inventory(_src(spark, folder)))


def identical_code_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of inventory notebooks with exactly the same source."""
    return similarity.identical_code_groups(_inventory(_src(spark, folder)))


def near_duplicate_notebooks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct sources whose line sets are at least 90% alike."""
    return similarity.near_duplicate_notebooks(_inventory(_src(spark, folder)))


def run_include_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Each notebook's includes, everything it reaches and missing targets."""
    return includes.include_closure(_inventory(_src(spark, folder)))


def include_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of notebooks linked by include lines."""
    return includes.include_components(_inventory(_src(spark, folder)))


def include_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Notebooks that include themselves through a chain, with its length."""
    return includes.include_cycles(_inventory(_src(spark, folder)))


def inherited_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each notebook's worst score through its includes, and how many depend on it."""
    s = _src(spark, folder)
    return includes.inherited_severity(_inventory(s), _results(s))


# ------------------------------------------------------------ tables and merges
def audit_run_report(spark: SparkSession, folder: str, database: str = "filtered_audit", include: str | None = "_etl",
                     exclude: str | None = "_test", run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the audit for one name filter and return that run's own counts."""
    return audit.run_audit(_src(spark, folder), AuditTables(spark, database), include, exclude, run_ts).summary()


def audit_end_to_end(spark: SparkSession, folder: str, database: str = "code_audit",
                     include: str | None = None, exclude: str | None = None,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the audit into the session catalog and return its priority matrix."""
    report = audit.run_audit(_src(spark, folder), AuditTables(spark, database), include, exclude, run_ts)
    return report.priority


def _merge_log(spark: SparkSession, state: str | None) -> str:
    """The folder of a merge's log: ``state``, or a new one that starts from nothing."""
    return state or posixpath.join(shared_dir(spark), "merges", uuid.uuid4().hex)


def incremental_inventory_merge(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The inventory kept current by merging each run's exports by path.

    With the ``state`` folder of an earlier call, only runs that are new or have grown since are read.
    """
    s = _src(spark, folder)
    log = merges.export_log(spark, _merge_log(spark, state))
    merges.merge_exports(log, s.notebook_exports, log.due(s.notebook_exports))
    candidates = discovery.candidate_notebooks(s.scan_roots, s.workspace_objects)
    return merges.merged_inventory(log, candidates)


def results_merge_latest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Results kept as the latest successful analysis per notebook, merged run by run.

    With the ``state`` folder of an earlier call, only runs that are new or have grown since are read.
    """
    s = _src(spark, folder)
    log = merges.call_log(spark, _merge_log(spark, state))
    merges.merge_calls(log, s.model_replies, log.due(s.model_replies))
    return merges.merged_results(log, _inventory(s))


def audit_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The priority matrix as it stood after each audit run.

    With the ``state`` folder of an earlier call, only runs that are new since are read.
    """
    s = _src(spark, folder)
    kept = _versions(s, state or posixpath.join(shared_dir(spark), "versions", uuid.uuid4().hex))
    runs_made = versions.audit_runs_in_turn(kept, s.audit_runs, s.notebook_exports, s.model_replies)
    history = runs_made.join(kept.pattern_history(s.fix_guidance), "version")
    return history.select("run_id", "pattern_name", "occurrence_count", "avg_severity",
                          patterns.priority(F.col("avg_severity")).alias("priority"), "fix_guidance")


# ------------------------------------------------------------ streams
def _stream_paths(spark: SparkSession, folder: str, name: str, state: str | None) -> streams.StreamPaths:
    """Checkpoint and log of a streaming job: in ``state``, or in a place below the
    shared folder that only depends on the source, so a later session resumes it."""
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return streams.StreamPaths.under(state or posixpath.join(shared_dir(spark), "streams", digest), name)


def reply_stream_latest_results(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Latest analysis per notebook, kept from a stream of replies."""
    paths = _stream_paths(spark, folder, "reply_latest", state)
    replies = streams.read_stream(spark, folder, "model_replies", MODEL_REPLIES)
    streams.run_to_completion(replies, paths, streams.latest_calls)
    return streams.latest_results_table(streams.read_upserts(spark, paths, ["notebook_path"], streams.BY_CALL))


def reply_stream_pattern_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running mentions per category from a stream of replies."""
    paths = _stream_paths(spark, folder, "reply_patterns", state)
    replies = streams.read_stream(spark, folder, "model_replies", MODEL_REPLIES)
    streams.run_to_completion(streams.pattern_counts_stream(replies), paths)
    return streams.read_upserts(spark, paths, ["category"]).select(
        "category", "mentions", "calls", "max_severity")


def reply_failure_rate_windows(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Calls and failures per hour of request time from a reply stream."""
    paths = _stream_paths(spark, folder, "reply_windows", state)
    replies = streams.read_stream(spark, folder, "model_replies", MODEL_REPLIES)
    streams.run_to_completion(streams.failure_windows_stream(replies), paths)
    return streams.failure_rates(streams.read_upserts(spark, paths, ["window_start"]))


def export_stream_inventory(spark: SparkSession, folder: str, state: str | None = None,
                            database: str = "stream_audit") -> DataFrame:
    """The inventory table kept current from a stream of exports, failures set aside."""
    s = _src(spark, folder)
    paths = _stream_paths(spark, folder, "export_inventory", state)
    candidates = discovery.candidate_notebooks(s.scan_roots, s.workspace_objects)
    exports = streams.read_stream(spark, folder, "notebook_exports", NOTEBOOK_EXPORTS)
    streams.run_to_completion(exports, paths, streams.latest_exports)
    latest = streams.read_upserts(spark, paths, ["path"], streams.BY_EXPORT)
    inventory, errors = streams.inventory_from_latest(latest, candidates, DEFAULT_RUN_TS)
    tables = AuditTables(spark, database)
    tables.setup()
    tables.write_errors(errors)
    return tables.read("notebooks_inventory") if tables.write_inventory(inventory) else inventory


def listing_stream_discovery(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Notebook discovery from listing rows arriving as a stream."""
    s = _src(spark, folder)
    paths = _stream_paths(spark, folder, "listing_discovery", state)
    listing = streams.read_stream(spark, folder, "workspace_objects", WORKSPACE_OBJECTS)
    streams.run_to_completion(streams.discovery_stream(listing, s.scan_roots), paths)
    return streams.read_upserts(spark, paths, ["root_id", "notebook_path"]).select(
        "root_id", "root_path", "notebook_path", "notebook_name", "language")


def _versions(s: AuditSources, state: str) -> versions.VersionedAudit:
    return versions.VersionedAudit(s.spark, state, discovery.candidate_notebooks(s.scan_roots, s.workspace_objects))


def continuous_audit(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The priority matrix kept current while exports and replies arrive as two streams."""
    s = _src(spark, folder)
    kept = _versions(s, posixpath.dirname(_stream_paths(spark, folder, "continuous", state).table))
    continuous.follow(kept, streams.read_stream(spark, folder, "notebook_exports", NOTEBOOK_EXPORTS),
                      streams.read_stream(spark, folder, "model_replies", MODEL_REPLIES))
    return patterns.priority_matrix(kept.patterns(s.fix_guidance))


# ------------------------------------------------------------ live analysis
REPLAY_MODEL = "recorded-replay"


def analyze_notebooks_live(spark: SparkSession, folder: str, database: str = "live_audit", run_id: int | None = None,
                           resumes: int | None = None) -> DataFrame:
    """Analyse every inventory notebook through the model-call path, with a
    backend that replays each notebook's latest recorded reply."""
    s = _src(spark, folder)
    inventory = _inventory(s)
    recorded = analysis.latest_call(s.model_replies, ["notebook_path"], ["reply"]).select(
        "notebook_path", F.col("reply").alias("recorded_reply"))
    requests = inventory.join(recorded, "notebook_path", "left")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return audit.analyze_live(requests, inference.replay_backend(), REPLAY_MODEL, partitions,
                              AuditTables(spark, database), DEFAULT_RUN_TS, run_id, resumes)


def concurrent_review(spark: SparkSession, folder: str, journal: str | None = None, open_requests: int = 8,
                      pause: float = 0.01) -> DataFrame:
    """Review every inventory notebook with several requests open at once, against recorded calls.

    With the ``journal`` of an earlier call, only notebooks without a reply are sent.
    """
    s = _src(spark, folder)
    inventory = _inventory(s)
    chosen = analysis.latest_call(s.model_replies, ["notebook_path"], ["run_id"]).select("notebook_path", "run_id")
    calls = (s.model_replies.join(chosen, ["notebook_path", "run_id"], "left_semi")
             .select("notebook_path", "requested_at", "call_id", "reply", "finish_reason").dropDuplicates(["call_id"])
             .groupBy("notebook_path").agg(F.array_sort(F.collect_list(
                 F.struct("requested_at", "call_id", "reply", "finish_reason"))).alias("c")))
    recorded = calls.select("notebook_path", F.col("c.reply").alias("replies"), F.col("c.finish_reason").alias("finish_reasons"))
    empty = F.array().cast("array<string>")
    requests = (prompts.build_prompts(inventory).join(recorded, "notebook_path", "left")
                .withColumn("replies", F.coalesce("replies", empty))
                .withColumn("finish_reasons", F.coalesce("finish_reasons", empty)))
    last = inference.review_all(
        requests, inference.replay_calls_backend(), REPLAY_MODEL, int(spark.conf.get("spark.sql.shuffle.partitions")),
        journal or posixpath.join(shared_dir(spark), "journals", uuid.uuid4().hex),
        attempts=3, pause=pause, open_requests=open_requests)
    return with_parsed_reply(last.select("notebook_path", "attempt", "reply", "finish_reason")).select(
        "notebook_path", F.col("attempt").alias("requests"), F.col("reply").isNotNull().alias("answered"), *ANALYSIS_FIELDS)


# ------------------------------------------------------------ learning
def triage_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each notebook's chance of a high-severity review from its text."""
    s = _src(spark, folder)
    scores, _ = learning.triage_severity_model(_inventory(s), analysis.chosen_calls(s.model_replies))
    return scores


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts each notebook's issue categories from its text."""
    s = _src(spark, folder)
    known = {r["category"] for r in s.fix_guidance.select("category").distinct().collect()}
    return learning.category_classifier(_inventory(s), analysis.chosen_calls(s.model_replies), sorted(known | set(CATEGORIES)))


def rule_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Offline rules against the latest successful model review, per category."""
    s = _src(spark, folder)
    inventory = _inventory(s)
    return rules.rule_model_agreement(rules.detect_issues(inventory), _analyses(s))


def listing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows set aside by validation, with the first failing check."""
    s = _src(spark, folder)
    checked = discovery.validate_listing(s.scan_roots, s.workspace_objects)
    return checked.filter(F.col("outcome") != "valid")


def reply_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct model calls whose reply failed validation, with the outcome."""
    return runs.quarantined_replies(_src(spark, folder).model_replies)
