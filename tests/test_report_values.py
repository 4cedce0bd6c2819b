"""Reports whose values follow from a few made-up results."""

from __future__ import annotations

from datetime import datetime

import pytest

from codetrawl.operators import patterns, reports
from codetrawl.schemas import PATTERNS, RESULTS

TS = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        ("1", "/w/b", 8, "high", ["SKEW", None, "SKEW"], "r1", "c", "m1", TS),
        ("2", "/w/a", 8, "high", ["SELECT_STAR"], "r2", "c", "m2", TS),
        ("3", "/w/c", 3, "low", ["SKEW"], "r3", "c", "m1", TS),
        ("4", "/w/d", 0, "unknown", [], "Analysis failed", "", None, TS)], RESULTS)


def test_issue_mentions_keep_their_positions(results):
    assert sorted(map(tuple, patterns.issue_mentions(results).collect()), key=str) == [
        ("/w/a", 1, "SELECT_STAR", 8), ("/w/b", 1, "SKEW", 8), ("/w/b", 2, None, 8), ("/w/b", 3, "SKEW", 8),
        ("/w/c", 1, "SKEW", 3)]


def test_issues_by_category_count_every_mention(results):
    assert [tuple(r) for r in patterns.issues_by_category(results).collect()] == [
        ("SKEW", 3, 6.3), ("SELECT_STAR", 1, 8.0), (None, 1, 8.0)]


def test_guidance_comes_most_frequent_first(spark):
    rows = [("B", 2, 4.0, ["/w/a"], "fix b", TS), (None, 5, 1.0, ["/w/a"], "look", TS), ("A", 2, 9.0, ["/w/b"], "fix a", TS),
            ("C", 5, 2.5, ["/w/c"], "fix c", TS)]
    got = patterns.guidance_by_frequency(spark.createDataFrame(rows, PATTERNS)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [
        (1, "C", 5, 2.5, "fix c"), (2, None, 5, 1.0, "look"), (3, "A", 2, 9.0, "fix a"), (4, "B", 2, 4.0, "fix b")]


def test_provenance_names_model_and_time(results):
    got = reports.all_results_provenance(results).orderBy("rank").collect()
    assert [(r["rank"], r["notebook_path"], r["severity_score"], r["model_used"], r["analyzed_at"]) for r in got] == [
        (1, "/w/a", 8, "m2", TS), (2, "/w/b", 8, "m1", TS), (3, "/w/c", 3, "m1", TS), (4, "/w/d", 0, None, TS)]
