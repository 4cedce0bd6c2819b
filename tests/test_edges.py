"""Empty inputs, ties and the scan-spreading rule, on rows built here."""

from __future__ import annotations

from datetime import datetime, timezone

from codetrawl.operators import extract, patterns, reports
from codetrawl.schemas import FIX_GUIDANCE, INVENTORY, RESULTS

TS = datetime(2026, 7, 1, tzinfo=timezone.utc)


def test_empty_inventory_and_results(spark):
    inventory = spark.createDataFrame([], INVENTORY)
    results = spark.createDataFrame([], RESULTS)
    assert extract.inventory_summary(inventory).collect() == []
    row = reports.severity_distribution(results).collect()
    assert [tuple(r) for r in row] == [(0, None, None, None, None)]
    guidance = spark.createDataFrame([("OTHER", "look closer", TS)], FIX_GUIDANCE)
    assert patterns.build_patterns(results, guidance, TS).collect() == []
    errors = spark.createDataFrame([], "path string, reason string, error string")
    assert extract.error_sample(errors).collect() == []


def test_error_sample_counts_the_rest(spark):
    errors = spark.createDataFrame([(f"/p/{i:02d}", "no_export", None) for i in range(13)],
                                   "path string, reason string, error string")
    rows = extract.error_sample(errors).orderBy("path").collect()
    assert [r["path"] for r in rows] == [f"/p/{i:02d}" for i in range(10)]
    assert {r["remaining"] for r in rows} == {3}


def test_largest_notebooks_breaks_ties_by_path(spark):
    # Made-up inventory: 25 notebooks of equal size.
    rows = [(f"id{i}", f"/w/nb{i:02d}", f"nb{i:02d}", "python", "x" * 10, 10, TS) for i in range(25)]
    inventory = spark.createDataFrame(rows, INVENTORY)
    got = [(r["rank"], r["notebook_path"]) for r in
           extract.largest_notebooks(inventory).orderBy("rank").collect()]
    assert got == [(i + 1, f"/w/nb{i:02d}") for i in range(20)]


def test_null_category_takes_other_guidance(spark):
    results = spark.createDataFrame(
        [("id1", "/w/a", 5, "medium", [None, "SKEW"], "", "", "m", TS),
         ("id2", "/w/b", 3, "low", ["SKEW", "SKEW"], "", "", "m", TS)], RESULTS)
    guidance = spark.createDataFrame([("OTHER", "look closer", TS), ("SKEW", "salt keys", TS)],
                                     FIX_GUIDANCE)
    got = {r["pattern_name"]: (r["occurrence_count"], r["avg_severity"], r["affected_notebooks"],
                               r["fix_guidance"])
           for r in patterns.build_patterns(results, guidance, TS).collect()}
    assert got == {None: (1, 5.0, ["/w/a"], "look closer"),
                   "SKEW": (3, round((5 + 3 + 3) / 3, 2), ["/w/a", "/w/b"], "salt keys")}

