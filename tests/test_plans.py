"""Audit tables, the end-to-end run, live analysis and the incremental merges."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from codetrawl.jobs import catalog
from codetrawl.operators import inference
from codetrawl.plans import audit
from codetrawl.plans.tables import AuditTables
from codetrawl.schemas import PATTERNS
from codetrawl.sources.tables import AuditSources
from tests.compare import normalise


def _tables(spark, name):
    return AuditTables(spark, database=name, root=tempfile.mkdtemp(prefix=f"{name}-"))


def _rows(df):
    return normalise(df.collect())


def test_end_to_end_writes_and_reruns(spark, sf001):
    tables = _tables(spark, "audit_a")
    src = AuditSources(spark, sf001)
    first = _rows(audit.run_audit(src, tables, run_ts=catalog.DEFAULT_RUN_TS).priority)
    stored = {t: _rows(tables.read(t)) for t in
              ("notebooks_inventory", "analysis_results", "optimization_patterns", "extraction_errors")}
    assert stored["notebooks_inventory"] == _rows(catalog.extract_inventory(spark, sf001))
    assert stored["analysis_results"] == _rows(catalog.results_from_replies(spark, sf001))
    assert stored["optimization_patterns"] == _rows(catalog.aggregate_patterns(spark, sf001))
    assert stored["extraction_errors"] == _rows(catalog.extraction_errors(spark, sf001))
    quarantined = {r["outcome"]: 0 for r in tables.read("listing_quarantine").collect()}
    for r in tables.read("listing_quarantine").collect():
        quarantined[r["outcome"]] += 1
    counts = {r["outcome"]: r["rows"] for r in catalog.listing_validation(spark, sf001).collect()}
    assert quarantined == {k: v for k, v in counts.items() if k != "valid"}
    failed_calls = {r["call_id"] for r in tables.read("reply_quarantine").collect()}
    parsed = {r["call_id"] for r in catalog.reply_parse(spark, sf001).collect() if not r["success"]}
    assert failed_calls == parsed
    second = _rows(audit.run_audit(src, tables, run_ts=catalog.DEFAULT_RUN_TS).priority)
    assert first == second == _rows(catalog.priority_matrix(spark, sf001))
    for t, rows in stored.items():
        assert _rows(tables.read(t)) == rows


def test_empty_inputs_follow_write_rules(spark, sf001):
    tables = _tables(spark, "audit_b")
    src = AuditSources(spark, sf001)
    audit.run_audit(src, tables, run_ts=catalog.DEFAULT_RUN_TS)
    before = _rows(tables.read("notebooks_inventory"))
    # A filter that keeps nothing: inventory stays, results and patterns empty.
    audit.run_audit(src, tables, include="no notebook has this in its name",
                    run_ts=catalog.DEFAULT_RUN_TS)
    assert _rows(tables.read("notebooks_inventory")) == before
    assert tables.read("analysis_results").count() == 0
    assert tables.read("optimization_patterns").count() == 0


def test_live_analysis_with_replay_matches_recorded_results(spark, sf001):
    got = {r["notebook_path"]: r for r in catalog.analyze_notebooks_live(spark, sf001).collect()}
    want = {r["notebook_path"]: r for r in catalog.results_from_replies(spark, sf001).collect()}
    assert set(got) == set(want)
    src = AuditSources(spark, sf001)
    cut = {r["notebook_path"] for r in src.model_replies.filter(F.col("finish_reason") == "length")
           .select("notebook_path").collect()}
    for path, w in want.items():
        if path in cut:  # the replay does not know that the recorded reply was cut
            continue
        for k in ("severity_score", "estimated_impact", "issue_categories", "reasoning"):
            assert got[path][k] == w[k], (path, k)


def test_failing_call_fails_only_its_row(spark):
    # Made-up notebooks; the backend raises for one of them.
    rows = [(f"/w/nb{i}", "python", f"print({i})", '{"issues": []}') for i in range(6)]
    prompts = spark.createDataFrame(rows, "notebook_path string, language string, prompt string, "
                                          "recorded_reply string")

    def factory():
        def call(request):
            if request["notebook_path"] == "/w/nb3":
                raise TimeoutError("model did not answer")
            return request["recorded_reply"]
        return call

    calls = {r["notebook_path"]: r for r in
             inference.run_inference(prompts, factory, "m", 3).collect()}
    assert len(calls) == 6
    assert calls["/w/nb3"]["reply"] is None and "TimeoutError" in calls["/w/nb3"]["error"]
    assert all(calls[f"/w/nb{i}"]["reply"] == '{"issues": []}' for i in (0, 1, 2, 4, 5))


def test_one_backend_call_per_notebook(spark, sf001):
    calls_dir = tempfile.mkdtemp(prefix="calls-")

    def factory():
        import os
        import uuid

        def call(request):
            # Made-up backend: records each call as a file and answers with no issues.
            with open(os.path.join(calls_dir, uuid.uuid4().hex), "w") as f:
                f.write(request["notebook_path"])
            return '{"issues": [], "reasoning": "ok", "optimized_code": "", "estimated_impact": "low"}'
        return call

    inventory = catalog.extract_inventory(spark, sf001)
    n = inventory.count()
    tables = _tables(spark, "audit_live")
    results = audit.analyze_live(inventory, factory, "made-up-model", 4, tables, catalog.DEFAULT_RUN_TS)
    assert results.count() == n and results.filter(F.col("severity_score") != 0).count() == 0
    results.collect()
    called = []
    for name in os.listdir(calls_dir):
        with open(os.path.join(calls_dir, name)) as f:
            called.append(f.read())
    assert sorted(called) == sorted(r["notebook_path"] for r in inventory.collect())


def test_stopped_run_is_resumed_without_repeating_calls(spark, sf001):
    inventory = catalog.extract_inventory(spark, sf001)
    paths = {r["notebook_path"] for r in inventory.select("notebook_path").collect()}
    tables = _tables(spark, "audit_resumed")

    def factory(fails):
        def make():
            def call(request):
                if fails and len(request["notebook_path"]) % 3 == 0:
                    raise ConnectionError("made-up outage")
                return {"reply": '{"issues": [], "reasoning": "ok"}', "prompt_tokens": 7, "finish_reason": "stop"}
            return call
        return make

    audit.analyze_live(inventory, factory(True), "made-up-model", 2, tables, catalog.DEFAULT_RUN_TS, run_id=5, batches=2)
    results = audit.analyze_live(inventory, factory(False), "made-up-model", 2, tables, catalog.DEFAULT_RUN_TS,
                                 run_id=6, resumes=5)
    calls = tables.read("model_calls").where("reply is not null").collect()
    assert sorted(r["notebook_path"] for r in calls) == sorted(paths)
    assert {r["notebook_path"] for r in calls if r["run_id"] == 6} == {p for p in paths if len(p) % 3 == 0}
    assert {(r["prompt_tokens"], r["finish_reason"], r["attempt"]) for r in calls} == {(7, "stop", 1)}
    assert results.where("reasoning = 'ok'").count() == len(paths) == tables.read("analysis_results").count()


def test_patterns_replace_a_table_with_other_columns(spark, sf001):
    tables = _tables(spark, "audit_schema")
    tables.setup()
    spark.sql("DROP TABLE audit_schema.optimization_patterns")
    spark.range(3).write.saveAsTable("audit_schema.optimization_patterns", path=tables.location("optimization_patterns"))
    patterns = catalog.aggregate_patterns(spark, sf001)
    tables.write_patterns(patterns)
    assert tables.read("optimization_patterns").schema.simpleString() == PATTERNS.simpleString()
    assert _rows(tables.read("optimization_patterns")) == _rows(patterns)


def test_failed_write_leaves_the_old_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="it's-")
    tables = AuditTables(spark, "audit_failing", root=root)
    tables.setup()
    results = catalog.results_from_replies(spark, sf0001)
    tables.write_results(results)
    before, reader = _rows(results), tables.read("analysis_results")
    broken = results.repartition(4).withColumn("reasoning", F.when(
        F.spark_partition_id() == 3, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("reasoning")))
    with pytest.raises(Exception, match="made-up failure"):
        tables.write_results(broken)
    assert _rows(tables.read("analysis_results")) == before
    # Rows can be made of the table that they replace, and who still reads the old ones can go on.
    tables.write_results(tables.read("analysis_results").where("severity_score > 5"))
    assert _rows(reader) == before
    kept = _rows(tables.read("analysis_results"))
    assert kept == _rows(results.where("severity_score > 5"))
    # A catalog that has forgotten the table finds its latest version.
    spark.sql("DROP TABLE audit_failing.analysis_results")
    tables.setup()
    assert _rows(tables.read("analysis_results")) == kept


def test_runs_store_their_reports(spark, sf001):
    tables = _tables(spark, "audit_reports")
    report = audit.run_audit(AuditSources(spark, sf001), tables, run_ts=catalog.DEFAULT_RUN_TS)
    stored = {(r["report"], r["item"]): r["value"] for r in tables.read("run_reports").collect()}
    assert {k: stored["funnel", k] for k in report.funnel.columns} == report.funnel.first().asDict()
    assert {i: v for (r, i), v in stored.items() if r == "status"} == {
        r["status"]: r["notebooks"] for r in report.status_counts.collect()}
