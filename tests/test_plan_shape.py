"""Plan checks: the core jobs stay in the JVM and read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from codetrawl.jobs import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

JVM_ONLY = ["extract_inventory", "reply_parse", "results_from_replies", "aggregate_patterns",
            "priority_matrix", "severity_distribution", "export_change_feed",
            "run_failure_rates", "directory_subtree_rollup", "category_cooccurrence",
            "offline_rule_detection", "near_duplicate_notebooks"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_stage(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_listing_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(catalog.notebook_discovery(spark, sf001))
    scan = [line for line in plan.splitlines() if "workspace_objects" in line][0]
    assert "EqualTo(object_type,NOTEBOOK)" in scan
    assert "listed_at" not in scan and "created_at" not in scan


def test_sample_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.review_sample_by_band(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["severity_by_language", "code_comparison", "stale_analyses", "approx_severity_quantiles"])
def test_reports_extract_once(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "payload" in line]) == 1, plan
