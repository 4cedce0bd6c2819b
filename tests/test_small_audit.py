"""One small made-up audit, with the values that each report must give written out."""

from __future__ import annotations

import base64
from datetime import datetime, timedelta, timezone

import pytest

from codetrawl.operators import discovery, extract, reports, runs
from codetrawl.schemas import AUDIT_RUNS, MODEL_REPLIES, NOTEBOOK_EXPORTS, SCAN_ROOTS, WORKSPACE_OBJECTS

T0 = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
OK = '{"issues": []}'


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def plain(df, *order):
    return [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def world(spark):
    text = lambda s: base64.b64encode(s.encode()).decode()
    roots = [(1, "/w", True, T0), (2, "/w/in", True, T0), (3, "/old", False, T0), (4, "/empty", True, T0)]
    listed = lambda i, root, path, kind="NOTEBOOK": (i, root, path.rsplit("/", 1)[0], path, kind, "SQL" if "sql" in path else None, T0, T0, T0)
    objects = [listed(1, 1, "/w/a_etl"), listed(1, 1, "/w/a_etl"), listed(2, 1, "/w/in/b_etl_test"), listed(2, 2, "/w/in/b_etl_test"),
               listed(3, 2, "/w/in/c_sql_etl"), listed(4, 3, "/old/d"), listed(5, 1, "/w/in", "DIRECTORY"), listed(6, 1, "/w/e_etl")]
    exports = [  # export_id, path, run_id, exported_at, payload, error
        (1, "/w/a_etl", 1, at(1), text("x" * 9), None), (2, "/w/a_etl", 2, at(100), text("é" * 8), None),
        (3, "/w/in/b_etl_test", 1, at(2), "", None), (4, "/w/in/c_sql_etl", 1, at(3), text("select 1"), None),
        (5, "/w/in/c_sql_etl", 2, at(101), None, "TIMEOUT: slow"), (6, "/w/in/c_sql_etl", 2, at(101), None, "TIMEOUT : slower"),
        (7, "/gone", 2, at(102), text("y"), None), (8, "/gone", 2, at(103), "*", None), (9, "/w/e_etl", 2, at(104), text("zz"), None)]
    call = lambda i, run, path, minute, reply=OK, attempt=1, late=1: (
        i, run, path, "m", at(minute), at(minute + late) if reply else None, attempt, "stop" if reply else None, 10,
        5 if reply else None, reply, None if reply else "reset")
    replies = [call(1, 1, "/w/a_etl", 5, None), call(2, 1, "/w/a_etl", 6, OK, 2), call(2, 1, "/w/a_etl", 6, OK, 2),
               call(3, 1, "/w/in/c_sql_etl", 7, OK, 1, 90), call(4, 2, "/gone", 110, None), call(5, 2, "/gone", 111, None, 3),
               call(6, 9, "/old/d", 112), call(7, 3, "/w/a_etl", 200)]
    run = lambda i, kind, start, end, resumed=None: (i, kind, "m", at(start), end and at(end), resumed, None, None, 100, 0.1)
    audits = [run(1, "full", 0, 60), run(2, "full", 99, None), run(3, "resume", 199, 300, 2)]
    made = {"roots": (roots, SCAN_ROOTS), "objects": (objects, WORKSPACE_OBJECTS), "exports": (exports, NOTEBOOK_EXPORTS),
            "replies": (replies, MODEL_REPLIES), "audits": (audits, AUDIT_RUNS)}
    tables = {name: spark.createDataFrame(*rows) for name, rows in made.items()}
    tables["inventory"] = extract.extract_inventory(tables["roots"], tables["objects"], tables["exports"])
    return tables


def test_discovery_and_names(world):
    found = discovery.found_per_root(world["roots"], world["objects"])
    assert plain(found, "root_id") == [(1, "/w", True, 3), (2, "/w/in", True, 2), (3, "/old", False, 1), (4, "/empty", True, 0)]
    paths = discovery.discovered_paths(discovery.notebook_discovery(world["roots"], world["objects"]))
    kept = discovery.filter_by_name(paths, "_etl", "_test").select("notebook_path")
    assert plain(kept, "notebook_path") == [("/w/a_etl",), ("/w/e_etl",), ("/w/in/c_sql_etl",)]


def test_exports(world):
    latest = extract.latest_export_per_path(world["exports"])
    assert plain(latest, "path") == [
        ("/gone", 8, 2, at(103), "bad_base64", 2), ("/w/a_etl", 2, 2, at(100), "ok", 2), ("/w/e_etl", 9, 2, at(104), "ok", 1),
        ("/w/in/b_etl_test", 3, 1, at(2), "empty", 1), ("/w/in/c_sql_etl", 6, 2, at(101), "export_failed", 3)]
    assert plain(extract.export_error_breakdown(world["exports"]), "kind") == [(2, "TIMEOUT", 2, 1)]
    funnel = extract.extraction_funnel(world["roots"], world["objects"], world["exports"])
    assert plain(funnel, "found") == [(5, 4, 4, 2, 1, 1)]
    assert plain(extract.size_histogram(world["inventory"]), "bucket") == [("python", 2, 1, 2), ("python", 8, 1, 8)]


def test_who_was_reviewed(world):
    assert plain(reports.unanalyzed_notebooks(world["inventory"], world["replies"]), "notebook_path") == [("/w/e_etl", "python", 2)]
    assert plain(reports.orphan_replies(world["inventory"], world["replies"], world["objects"]), "notebook_path") == [
        ("/gone", 2, at(111), False), ("/old/d", 1, at(112), True), ("/w/in/c_sql_etl", 1, at(7), True)]
    twice = world["inventory"].union(world["inventory"])
    assert plain(reports.analyzed_paths(twice), "notebook_path") == [("/w/a_etl",), ("/w/e_etl",)]


def test_runs(world):
    assert plain(runs.token_usage_by_run(world["replies"], world["audits"]), "run_id") == [
        (1, "m", "full", at(0), 3, 1, 30, 10), (2, "m", "full", at(99), 2, 2, 20, 0), (3, "m", "resume", at(199), 1, 0, 10, 5),
        (9, "m", None, None, 1, 0, 10, 5)]
    assert plain(runs.retry_outcomes(world["replies"]), "run_id") == [
        (1, 2, 1, 1, 0, 2), (2, 1, 1, 0, 1, 3), (3, 1, 0, 0, 0, 1), (9, 1, 0, 0, 0, 1)]
    assert plain(runs.late_replies(world["replies"], world["audits"]), "call_id") == [
        (3, 1, "/w/in/c_sql_etl", at(97), at(60), 37.0)]
    # The resume run settles /w/a_etl for the stopped run, which still misses /w/e_etl.
    assert plain(runs.run_coverage(world["audits"], world["exports"], world["replies"]), "run_id") == [
        (1, "full", 3, 2, 2, 2, 0), (2, "full", 4, 3, 1, 0, 1), (3, "resume", 0, 0, 1, 1, 0)]
    assert plain(runs.resume_stopped_run(world["audits"], world["exports"], world["replies"]), "notebook_path") == [
        (2, "/w/a_etl", 2), (2, "/w/e_etl", 9)]
