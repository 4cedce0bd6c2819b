"""Streams fed in several files, out of order, with repeats and a restart,
end in the same tables as the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from codetrawl.jobs import catalog
from codetrawl.operators import discovery
from codetrawl.schemas import MODEL_REPLIES, NOTEBOOK_EXPORTS, WORKSPACE_OBJECTS
from codetrawl.sources.tables import AuditSources, read_table
from codetrawl.streaming import streams
from tests import reply_model
from tests.compare import normalise


def _write_one_file(df, folder, name):
    """Write ``df`` with Spark as a single Parquet file ``folder/name``."""
    staging = tempfile.mkdtemp(dir=folder)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    part = [f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet")][0]
    os.link(os.path.join(staging, "out", part), os.path.join(folder, name))


def _land(spark, df, folder, table, parts, order_col):
    """Write ``df`` as ``parts`` files named for ``table``, newest rows first,
    with a tenth of the rows repeated in a later file."""
    ordered = df.withColumn("_b", (F.abs(F.xxhash64(order_col)) % parts).cast("int"))
    for b in range(parts):
        chunk = ordered.filter(F.col("_b") == b).drop("_b").orderBy(F.col(order_col).desc())
        _write_one_file(chunk, folder, f"{table}_{b:03d}.parquet")
    _write_one_file(df.sample(fraction=0.1, seed=3), folder, f"{table}_{parts:03d}.parquet")


def _run_twice(spark, df_builder, paths, table_keys, landing, table, source, order_col, schema,
               reduce=None, order=("batch_id",)):
    """Land half the files, run, land the rest, restart from the checkpoint."""
    half = tempfile.mkdtemp(dir=landing)
    _land(spark, source, half, table, 4, order_col)
    names = sorted(n for n in os.listdir(half) if n.endswith(".parquet"))
    for some in (names[:2], names[2:]):
        for name in some:
            os.link(os.path.join(half, name), os.path.join(landing, name))
        stream = streams.read_stream(spark, landing, table, schema, files_per_batch=1)
        streams.run_to_completion(df_builder(stream), paths, reduce)
    return streams.read_upserts(spark, paths, table_keys, order)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_export_stream_matches_batch_inventory(spark, sf001, scratch):
    s = AuditSources(spark, sf001)
    candidates = discovery.candidate_notebooks(s.scan_roots, s.workspace_objects)
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    paths = streams.StreamPaths.under(scratch, "exports")
    latest = _run_twice(spark, lambda st: st, paths,
                        ["path"], landing, "notebook_exports", s.notebook_exports, "export_id",
                        NOTEBOOK_EXPORTS, streams.latest_exports, streams.BY_EXPORT)
    inventory, _ = streams.inventory_from_latest(latest, candidates, catalog.DEFAULT_RUN_TS)
    expected = catalog.extract_inventory(spark, sf001)
    assert normalise(inventory.collect()) == normalise(expected.collect())


def test_listing_stream_matches_discovery(spark, sf001, scratch):
    s = AuditSources(spark, sf001)
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    paths = streams.StreamPaths.under(scratch, "listing")
    got = _run_twice(spark, lambda st: streams.discovery_stream(st, s.scan_roots), paths,
                     ["root_id", "notebook_path"], landing, "workspace_objects",
                     s.workspace_objects, "object_id", WORKSPACE_OBJECTS)
    got = got.select("root_id", "root_path", "notebook_path", "notebook_name", "language")
    assert normalise(got.collect()) == normalise(catalog.notebook_discovery(spark, sf001).collect())


def _reply_stream(spark, sf001, scratch, builder, keys, name, **how):
    replies = read_table(spark, sf001, "model_replies")
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    paths = streams.StreamPaths.under(scratch, name)
    return replies, _run_twice(spark, builder, paths, keys, landing, "model_replies", replies,
                               "call_id", MODEL_REPLIES, **how)


def _distinct_calls(replies):
    return {r["call_id"]: r for r in replies.collect()}


def test_reply_stream_latest(spark, sf001, scratch):
    replies, log = _reply_stream(spark, sf001, scratch, lambda st: st, ["notebook_path"], "latest",
                                 reduce=streams.latest_calls, order=streams.BY_CALL)
    got = {r["notebook_path"]: (r["call_id"], r["success"], r["severity_score"], r["issue_categories"])
           for r in streams.latest_results_table(log).collect()}
    latest = {}
    for r in _distinct_calls(replies).values():
        key = (r["requested_at"], r["call_id"])
        if r["notebook_path"] not in latest or key > latest[r["notebook_path"]][0]:
            latest[r["notebook_path"]] = (key, r)
    expected = {}
    for path, (_, r) in latest.items():
        p = reply_model.parse(r["reply"], r["finish_reason"])
        expected[path] = (r["call_id"], p["success"], p["severity_score"], p["issue_categories"])
    assert got == expected


def test_reply_stream_pattern_counts(spark, sf001, scratch):
    replies, log = _reply_stream(spark, sf001, scratch, streams.pattern_counts_stream,
                                 ["category"], "patterns")
    expected = {}
    for r in _distinct_calls(replies).values():
        p = reply_model.parse(r["reply"], r["finish_reason"])
        if not p["success"]:
            continue
        for c in set(p["issue_categories"]):
            m, calls, worst = expected.get(c, (0, 0, None))
            expected[c] = (m + p["issue_categories"].count(c), calls + 1,
                           max(worst or 0, p["severity_score"]) if worst is not None else p["severity_score"])
    got = {r["category"]: (r["mentions"], r["calls"], r["max_severity"]) for r in log.collect()}
    assert got == expected


def test_reply_stream_failure_windows(spark, sf001, scratch):
    replies, log = _reply_stream(spark, sf001, scratch, streams.failure_windows_stream,
                                 ["window_start"], "windows")
    expected = {}
    for r in _distinct_calls(replies).values():
        start = r["requested_at"].replace(minute=0, second=0, microsecond=0)
        p = reply_model.parse(r["reply"], r["finish_reason"])
        calls, te, pf = expected.get(start, (0, 0, 0))
        expected[start] = (calls + 1, te + (r["reply"] is None),
                           pf + (r["reply"] is not None and not p["success"]))
    got = {r["window_start"]: (r["calls"], r["transport_errors"], r["parse_failures"])
           for r in streams.failure_rates(log).collect()}
    assert got == expected


def test_jobs_read_folders_of_part_files_and_resume(spark, sf001, scratch):
    """Tables as Spark writes them; a second call with the same state reads only new files."""
    src, folder = AuditSources(spark, sf001), os.path.join(scratch, "tables")
    for name in ("scan_roots", "workspace_objects", "notebook_exports", "model_replies"):
        src.table(name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    jobs = {
        catalog.export_stream_inventory: catalog.extract_inventory,
        catalog.listing_stream_discovery: catalog.notebook_discovery,
        catalog.reply_stream_latest_results: None,
        catalog.reply_stream_pattern_counts: None,
        catalog.reply_failure_rate_windows: None,
    }
    for job, batch in jobs.items():
        state = os.path.join(scratch, "state", job.__name__)
        first = normalise(job(spark, folder, state=state).collect())
        logs = {d for d, _, _ in os.walk(state) if "batch_id=" in d}
        assert first == normalise(job(spark, sf001, state=os.path.join(scratch, "single", job.__name__)).collect())
        assert first and (batch is None or first == normalise(batch(spark, sf001).collect()))
        assert normalise(job(spark, folder, state=state).collect()) == first
        assert {d for d, _, _ in os.walk(state) if "batch_id=" in d} == logs
