"""Versions of the audit, made run by run or from two streams, against the audit over whole tables."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from codetrawl.jobs import catalog
from codetrawl.operators import analysis, extract, patterns
from codetrawl.plans import versions
from codetrawl.sources.tables import AuditSources
from tests.compare import spark_rows as rows


def land(df, folder, table, parts, seed):
    """``df`` as ``parts`` files in no order of time, with some rows repeated."""
    dealt = df.union(df.sample(0.1, seed=seed)).withColumn("part", F.abs(F.hash(F.monotonically_increasing_id(), F.lit(seed))) % parts)
    for part in range(parts):
        staging = tempfile.mkdtemp(dir=folder, prefix="_staging")
        dealt.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(os.path.join(staging, "out"))
        name, = (f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet"))
        yield os.path.join(staging, "out", name), os.path.join(folder, f"{table}_{part}.parquet")


@pytest.mark.parametrize("seed, tables", [(1, "sf0001"), (2, "odd")])
def test_streams_in_any_order_end_in_the_whole_audit(spark, request, monkeypatch, seed, tables):
    source = request.getfixturevalue(tables)
    folder = tempfile.mkdtemp(prefix="two-streams-")
    for table in ("scan_roots", "workspace_objects", "fix_guidance"):
        os.symlink(os.path.join(source, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    s = AuditSources(spark, source)
    files = [*land(s.notebook_exports, folder, "notebook_exports", 2, seed), *land(s.model_replies, folder, "model_replies", 3, seed)]
    random.Random(seed).shuffle(files)
    monkeypatch.setattr(versions, "SNAPSHOT_VERSIONS", 2)
    take_in, state = versions.VersionedAudit._changes, os.path.join(folder, "state")
    for n, (staged, landed) in enumerate(files):
        os.rename(staged, landed)
        if n == 2:  # a batch stops halfway, and the stream is started again
            def stop(*_):
                raise OSError("made-up failure")
            monkeypatch.setattr(versions.VersionedAudit, "_changes", stop)
            with pytest.raises(Exception, match="made-up failure"):
                catalog.continuous_audit(spark, folder, state)
            monkeypatch.setattr(versions.VersionedAudit, "_changes", take_in)
        got = catalog.continuous_audit(spark, folder, state)
    want = rows(catalog.priority_matrix(spark, source))
    assert want and rows(got) == want
    assert rows(catalog.continuous_audit(spark, folder, state)) == want

    kept = catalog._versions(s, os.path.join(state, "continuous"))
    whole = extract.extract(s.scan_roots, s.workspace_objects, s.notebook_exports, run_ts=catalog.DEFAULT_RUN_TS)
    assert rows(kept.extraction(catalog.DEFAULT_RUN_TS).inventory) == rows(whole.inventory)
    assert rows(kept.extraction().errors) == rows(whole.errors)
    assert rows(kept.results(catalog.DEFAULT_RUN_TS)) == rows(catalog.results_from_replies(spark, source))
    assert rows(kept.failed_replies()) == rows(catalog.reply_quarantine(spark, source))


def test_history_shows_the_matrix_after_each_run(spark, sf0001):
    s = AuditSources(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="history-")
    got = catalog.audit_history(spark, sf0001, folder).collect()
    runs = [r.asDict() for r in s.audit_runs.collect()]
    for run in random.Random(4).sample(runs, 4):
        known = [r["run_id"] for r in runs if r["started_at"] <= run["started_at"]]
        then = F.col("run_id").isin(known)
        inventory = extract.extract_inventory(s.scan_roots, s.workspace_objects, s.notebook_exports.where(then))
        results = analysis.results_from_replies(inventory, s.model_replies.where(then))
        want = patterns.priority_matrix(patterns.build_patterns(results, s.fix_guidance))
        assert sorted(map(repr, (tuple(r)[1:] for r in got if r["run_id"] == run["run_id"]))) == \
            sorted(repr(tuple(r)) for r in want.collect())

    # Every version stays readable, and another call makes none anew.
    kept = catalog._versions(s, folder)
    made = kept.published()
    assert len(made) == len({r["started_at"] for r in runs})
    assert kept.results(as_of=0).count() <= kept.results().count()
    assert sorted(map(repr, catalog.audit_history(spark, sf0001, folder).collect())) == sorted(map(repr, got))
    assert kept.published() == made


def test_failed_version_leaves_the_last_one_readable(spark, sf0001, monkeypatch):
    s = AuditSources(spark, sf0001)
    kept = catalog._versions(s, tempfile.mkdtemp(prefix="failed-"))
    early, late = F.col("run_id") <= 3, F.col("run_id") > 3
    kept.take_in(s.notebook_exports.where(early), s.model_replies.where(early), 0)
    before = [rows(t) for t in (kept.extraction(catalog.DEFAULT_RUN_TS).inventory, kept.results(catalog.DEFAULT_RUN_TS),
                                kept.patterns(s.fix_guidance))]

    def stop(*_):
        raise OSError("made-up failure")
    with monkeypatch.context() as failing:
        failing.setattr(kept, "_changes", stop)
        with pytest.raises(OSError):
            kept.take_in(s.notebook_exports.where(late), s.model_replies.where(late), 1)
    assert before == [rows(t) for t in (kept.extraction(catalog.DEFAULT_RUN_TS).inventory, kept.results(catalog.DEFAULT_RUN_TS),
                                        kept.patterns(s.fix_guidance))]
    kept.take_in(s.notebook_exports.where(late), s.model_replies.where(late), 1)
    assert rows(patterns.priority_matrix(kept.patterns(s.fix_guidance))) == rows(catalog.priority_matrix(spark, sf0001))
