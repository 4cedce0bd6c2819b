"""Comparisons between full runs and summaries of spans, against plain Python over the input rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from codetrawl.jobs import catalog
from codetrawl.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_changes_between_full_runs(spark, folder):
    runs = sorted((r for r in read_table(spark, folder, "audit_runs").collect() if r["run_kind"] == "full" and r["ended_at"]),
                  key=lambda r: (r["started_at"], r["run_id"]))
    held = defaultdict(dict)
    for e in sorted(catalog.export_decode(spark, folder).collect(), key=lambda e: (e["exported_at"], e["export_id"])):
        held[e["run_id"]][e["path"]] = {"ok": e["code_content"], "empty": ""}.get(e["status"])
    want = set()
    for before, after in zip(runs, runs[1:]):
        old, new = held[before["run_id"]], held[after["run_id"]]
        gone = defaultdict(list)
        for path in old.keys() - new.keys():
            want.add((after["run_id"], path, "removed", None))
            gone[old[path]].append(path)
        for path, text in new.items():
            if path not in old:
                want.add((after["run_id"], path, "added", min(gone[text]) if text and gone[text] else None))
            elif None not in (text, old[path]) and text != old[path]:
                want.add((after["run_id"], path, "changed", None))
    got = catalog.snapshot_changes(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_span_summaries_stay_within_their_error(spark, folder):
    order = sorted(read_table(spark, folder, "audit_runs").collect(), key=lambda r: (r["started_at"], r["run_id"]))
    place = {r["run_id"]: i for i, r in enumerate(order)}
    named = defaultdict(list)
    for c in catalog.reply_parse(spark, folder).where("success").collect():
        for category in set(c["issue_categories"]) - {None}:
            if c["run_id"] in place:
                named[category].append((place[c["run_id"]], c["notebook_path"], c["severity_score"]))
    got = {(r["first_run"], r["last_run"], r["category"]): r for r in catalog.run_span_summaries(spark, folder).collect()}
    expected = 0
    for category, calls in named.items():
        for first in range(len(order)):
            for last in range(first, len(order)):
                span = [c for c in calls if first <= c[0] <= last]
                if not span:
                    continue
                expected += 1
                r = got[order[first]["run_id"], order[last]["run_id"], category]
                notebooks, scores = len({c[1] for c in span}), sorted(c[2] for c in span)
                assert r["calls"] == len(span) and abs(r["est_notebooks"] - notebooks) <= 0.05 * notebooks + 2
                for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
                    places = [i + 1 for i, s in enumerate(scores) if s == value]
                    wanted = math.ceil(q * len(span))
                    assert min(abs(i - wanted) for i in places) <= 0.02 * len(span) + 1
    assert len(got) == expected > 0
