"""Reports that depend on parsed replies, checked against plain Python.

The expected rows are computed from collected input rows with the Python
statement of the reply rules, so these tests share no code with the jobs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from codetrawl.jobs import catalog
from codetrawl.sources.tables import read_table
from tests import reply_model


def half_up(num, den, digits):
    return float((Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def band(score):
    return "high" if score >= 7 else "medium" if score >= 4 else "low"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    inventory = {r["notebook_path"]: r.asDict() for r in catalog.extract_inventory(spark, folder).collect()}
    replies = {r["call_id"]: r.asDict() for r in read_table(spark, folder, "model_replies").collect()}
    for r in replies.values():
        r["parsed"] = reply_model.parse(r["reply"], r["finish_reason"])
    by_path = defaultdict(list)
    for r in replies.values():
        by_path[r["notebook_path"]].append(r)
    results = {}
    for path in inventory:
        calls = by_path.get(path)
        if calls:
            c = max(calls, key=lambda r: (r["requested_at"], r["call_id"]))
            p = c["parsed"]
            results[path] = dict(p, model_used=c["model"], call=c)
        else:
            results[path] = dict(reply_model.parse(None), model_used=None, call=None)
    return folder, inventory, replies, results


def test_results_from_replies(spark, world):
    folder, inventory, _, results = world
    got = {r["notebook_path"]: r for r in catalog.results_from_replies(spark, folder).collect()}
    assert set(got) == set(results)
    for path, e in results.items():
        g = got[path]
        assert g["notebook_id"] == inventory[path]["notebook_id"]
        for k in ("severity_score", "estimated_impact", "issue_categories", "reasoning",
                  "optimized_code", "model_used"):
            assert g[k] == e[k], (path, k)


def test_analysis_status_and_distribution(spark, world):
    folder, _, _, results = world
    got = {r["notebook_path"]: r["status"] for r in catalog.analysis_status(spark, folder).collect()}
    assert got == {p: "OK" if e["success"] else "FAILED" for p, e in results.items()}
    d = catalog.severity_distribution(spark, folder).collect()[0]
    scores = [e["severity_score"] for e in results.values()]
    assert d["total_notebooks"] == len(scores)
    assert d["high_severity"] == sum(s >= 7 for s in scores)
    assert d["medium_severity"] == sum(4 <= s <= 6 for s in scores)
    assert d["low_severity"] == sum(s <= 3 for s in scores)
    assert d["avg_severity"] == half_up(sum(scores), len(scores), 1)


def test_ranked_results(spark, world):
    folder, _, _, results = world
    order = sorted(results, key=lambda p: (-results[p]["severity_score"], p.encode("utf-8")))
    got = [(r["rank"], r["notebook_path"]) for r in
           catalog.results_by_severity(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, p) for i, p in enumerate(order)]
    high = [p for p in order if results[p]["severity_score"] >= 7]
    got = [(r["rank"], r["notebook_path"]) for r in
           catalog.high_priority_notebooks(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, p) for i, p in enumerate(high)]


def _mentions(results):
    out = []
    for path, e in results.items():
        for c in e["issue_categories"]:
            out.append((path, c, e["severity_score"]))
    return out


def test_patterns(spark, world):
    folder, _, _, results = world
    guidance = {r["category"]: r["guidance"] for r in read_table(spark, folder, "fix_guidance").collect()}
    groups = defaultdict(list)
    for path, c, s in _mentions(results):
        groups[c].append((path, s))
    expected = {c: (len(v), half_up(sum(s for _, s in v), len(v), 2), sorted({p for p, _ in v}),
                    guidance.get(c, guidance.get("OTHER"))) for c, v in groups.items()}
    got = {r["pattern_name"]: (r["occurrence_count"], r["avg_severity"], r["affected_notebooks"],
                               r["fix_guidance"])
           for r in catalog.aggregate_patterns(spark, folder).collect()}
    assert got == expected
    matrix = catalog.priority_matrix(spark, folder).collect()
    for r in matrix:
        a = r["avg_severity"]
        assert r["priority"] == ("HIGH" if a >= 7 else "MEDIUM" if a >= 4 else "LOW")
    assert [r["avg_severity"] for r in matrix] == sorted((r["avg_severity"] for r in matrix), reverse=True)


def test_pattern_summary_ranks(spark, world):
    folder, _, _, results = world
    counts = Counter(c for _, c, _ in _mentions(results))
    order = sorted(counts, key=lambda c: (-counts[c], c is None, (c or "").encode("utf-8")))
    got = [(r["rank"], r["issue_category"], r["occurrences"]) for r in
           catalog.pattern_summary(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, c, counts[c]) for i, c in enumerate(order)]


def test_cooccurrence(spark, world):
    folder, _, _, results = world
    expected = Counter()
    for e in results.values():
        cats = sorted({c for c in e["issue_categories"] if c is not None})
        for i, a in enumerate(cats):
            for b in cats[i + 1:]:
                expected[(a, b)] += 1
    got = {(r["category_a"], r["category_b"]): r["notebooks"]
           for r in catalog.category_cooccurrence(spark, folder).collect()}
    assert got == dict(expected)


def test_subtree_rollup(spark, world):
    folder, _, _, results = world
    expected = {}
    for path, e in results.items():
        for i, ch in enumerate(path):
            if ch == "/" and i > 0:
                f = path[:i]
                n, h, fl, mx = expected.get(f, (0, 0, 0, None))
                s = e["severity_score"]
                expected[f] = (n + 1, h + (s >= 7), fl + (not e["success"]), s if mx is None else max(mx, s))
    got = {r["folder"]: (r["notebooks"], r["high_severity"], r["failed"], r["max_severity"])
           for r in catalog.directory_subtree_rollup(spark, folder).collect()}
    assert got == expected


def test_reply_run_reports(spark, world):
    folder, _, replies, _ = world
    outcomes = Counter((r["run_id"], r["parsed"]["outcome"]) for r in replies.values())
    got = {(r["run_id"], r["outcome"]): r["calls"]
           for r in catalog.reply_failure_reasons(spark, folder).collect()}
    assert got == dict(outcomes)
    got = {r["run_id"]: r for r in catalog.reply_cutoffs(spark, folder).collect()}
    for run in {r["run_id"] for r in replies.values()}:
        calls = [r for r in replies.values() if r["run_id"] == run]
        cut = [r for r in calls if r["finish_reason"] == "length"]
        replied = sum(r["reply"] is not None for r in calls)
        assert got[run]["cut"] == len(cut)
        assert got[run]["cut_failed"] == sum(not r["parsed"]["success"] for r in cut)
        assert got[run]["cut_share"] == (len(cut) / replied if replied else None)


def test_impact_mismatch_and_changes(spark, world):
    folder, _, replies, _ = world
    ok = [r for r in replies.values() if r["parsed"]["success"]]
    expected = {r["call_id"] for r in ok
                if r["parsed"]["estimated_impact"] != band(r["parsed"]["severity_score"])}
    got = {r["call_id"] for r in catalog.impact_mismatch(spark, folder).collect()}
    assert got == expected
    by_path = defaultdict(list)
    for r in ok:
        by_path[r["notebook_path"]].append(r)
    expected = {}
    for calls in by_path.values():
        calls.sort(key=lambda r: (r["requested_at"], r["call_id"]))
        for prev, cur in zip(calls, calls[1:]):
            expected[cur["call_id"]] = cur["parsed"]["severity_score"] - prev["parsed"]["severity_score"]
    got = {r["call_id"]: r["change"] for r in catalog.severity_change_between_runs(spark, folder).collect()}
    assert got == expected


def test_results_merge_latest(spark, world):
    folder, inventory, replies, _ = world
    by_path = defaultdict(list)
    for r in replies.values():
        by_path[r["notebook_path"]].append(r)
    got = {r["notebook_path"]: (r["run_id"], r["severity_score"], r["analyzed_at"])
           for r in catalog.results_merge_latest(spark, folder).collect()}
    for path in inventory:
        calls = by_path.get(path, [])
        if not calls:
            assert got[path] == (None, 0, None)
            continue
        k = max(calls, key=lambda r: (r["parsed"]["success"], r["requested_at"], r["call_id"]))
        assert got[path] == (k["run_id"], k["parsed"]["severity_score"], k["requested_at"])


def test_approximate_reports_within_bounds(spark, world):
    folder, inventory, _, results = world
    exact = defaultdict(set)
    for path, c, _ in _mentions(results):
        if c is not None:
            exact[c].add(path)
    got = {r["issue_category"]: r["est_notebooks"]
           for r in catalog.approx_notebooks_per_category(spark, folder).collect()}
    assert set(got) == set(exact)
    for c, paths in exact.items():
        assert abs(got[c] - len(paths)) <= 0.05 * len(paths) + 2
    sizes = defaultdict(list)
    for e in inventory.values():
        sizes[e["language"]].append(e["size_bytes"])
    for r in catalog.approx_code_size_quantiles(spark, folder).collect():
        vals = sorted(sizes[r["language"]])
        n = len(vals)
        assert r["n"] == n and r["max_size"] == vals[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_review_sample(spark, world):
    folder, _, _, results = world
    a = catalog.review_sample_by_band(spark, folder, k=5, seed=7).collect()
    b = catalog.review_sample_by_band(spark, folder, k=5, seed=7).collect()
    assert sorted(a) == sorted(b)
    sizes = Counter(band(e["severity_score"]) for e in results.values())
    got = Counter(r["band"] for r in a)
    assert got == Counter({k: min(5, v) for k, v in sizes.items()})
    for r in a:
        assert band(results[r["notebook_path"]]["severity_score"]) == r["band"]


def test_rule_model_agreement(spark, world):
    folder, _, _, results = world
    from codetrawl.operators.rules import DEFAULT_RULES

    got = {r["category"]: (r["both"], r["rule_only"], r["model_only"])
           for r in catalog.rule_model_agreement(spark, folder).collect()}
    rule_rows = {r["notebook_path"]: set(r["issue_categories"])
                 for r in catalog.offline_rule_detection(spark, folder).collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for path, e in results.items():
        if not e["success"]:
            continue
        model = {c for c in e["issue_categories"] if c is not None}
        rule = rule_rows[path]
        for c in model | rule:
            expected[c][0 if (c in model and c in rule) else 1 if c in rule else 2] += 1
    assert got == {c: tuple(v) for c, v in expected.items()}
    assert {r.category for r in DEFAULT_RULES} >= {c for c, v in got.items() if v[1]}


def test_model_agreement(spark, world):
    folder, _, replies, _ = world
    runs = read_table(spark, folder, "audit_runs").collect()
    firsts = {}
    for r in runs:
        firsts[r["model"]] = min(firsts.get(r["model"], r["started_at"]), r["started_at"])
    model_a, model_b = sorted(firsts, key=lambda m: (firsts[m], m))[:2]
    latest = {}
    for r in replies.values():
        if r["parsed"]["success"] and r["model"] in (model_a, model_b):
            k = (r["notebook_path"], r["model"])
            if k not in latest or (r["requested_at"], r["call_id"]) > (latest[k]["requested_at"], latest[k]["call_id"]):
                latest[k] = r
    expected = {}
    for (path, model), r in latest.items():
        if model != model_a or (path, model_b) not in latest:
            continue
        a, b = r["parsed"], latest[(path, model_b)]["parsed"]
        ca = sorted({c for c in a["issue_categories"] if c is not None})
        cb = sorted({c for c in b["issue_categories"] if c is not None})
        expected[path] = (a["severity_score"], b["severity_score"],
                          band(a["severity_score"]) == band(b["severity_score"]), ca, cb, ca == cb)
    got = {r["notebook_path"]: (r["score_a"], r["score_b"], r["same_band"], r["categories_a"],
                                r["categories_b"], r["same_categories"])
           for r in catalog.model_agreement(spark, folder).collect()}
    assert got == expected


def test_language_and_root_rollups(spark, world):
    folder, inventory, _, results = world
    by_lang = defaultdict(list)
    for path, e in results.items():
        by_lang[inventory[path]["language"]].append(e)
    expected = {lang: (len(es), sum(not e["success"] for e in es),
                       sum(e["severity_score"] >= 7 for e in es),
                       half_up(sum(e["severity_score"] for e in es), len(es), 2))
                for lang, es in by_lang.items()}
    got = {r["language"]: (r["notebooks"], r["failed"], r["high_severity"], r["avg_severity"])
           for r in catalog.severity_by_language(spark, folder).collect()}
    assert got == expected
    found = defaultdict(set)
    for r in catalog.notebook_discovery(spark, folder).collect():
        if r["notebook_path"] in results:
            found[r["root_id"]].add(r["notebook_path"])
    expected = {}
    for root, paths in found.items():
        es = [results[p] for p in paths]
        expected[root] = (len(es), sum(e["severity_score"] >= 7 for e in es),
                          sum(not e["success"] for e in es), max(e["severity_score"] for e in es),
                          half_up(sum(e["severity_score"] for e in es), len(es), 2))
    got = {r["root_id"]: (r["notebooks"], r["high_severity"], r["failed"], r["max_severity"],
                          r["avg_severity"]) for r in catalog.severity_by_root(spark, folder).collect()}
    assert got == expected


def test_directory_hotspots(spark, world):
    folder, _, _, results = world
    per = defaultdict(lambda: [0, 0, 0])
    for path, e in results.items():
        f = path[:path.rfind("/")]
        per[f][0] += 1
        per[f][1] += e["severity_score"] >= 7
        per[f][2] += len(e["issue_categories"])
    order = sorted(per, key=lambda f: (-per[f][1], -per[f][0], f.encode("utf-8")))[:20]
    got = [(r["rank"], r["folder"], r["notebooks"], r["high_severity"], r["mentions"])
           for r in catalog.directory_hotspots(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, f, *per[f]) for i, f in enumerate(order)]


def test_comparison_and_lookup(spark, world):
    folder, inventory, _, results = world
    got = {r["notebook_path"]: (r["original_code"], r["optimized_code"])
           for r in catalog.code_comparison(spark, folder).collect()}
    assert got == {p: (inventory[p]["code_content"], e["optimized_code"] or "No optimization provided")
                   for p, e in results.items()}
    path = sorted(results)[0]
    rows = catalog.notebook_lookup(spark, folder, path=path).collect()
    assert len(rows) == 1 and rows[0]["code_content"] == inventory[path]["code_content"]
    # Made-up paths that would break text-pasted SQL or match as patterns.
    for odd in ["x' OR '1'='1", path.replace("/", "_"), path + " ", "%"]:
        assert catalog.notebook_lookup(spark, folder, path=odd).collect() == []


def test_spelling_variants(spark, world):
    folder, _, replies, _ = world
    known = {r["category"] for r in read_table(spark, folder, "fix_guidance").collect()}
    expected = {}
    for r in replies.values():
        p = r["parsed"]
        if not p["success"]:
            continue
        counts = Counter(c for c in p["issue_categories"] if c is not None)
        for c, n in counts.items():
            canon = c.strip(" \t\n\r\x0b\x0c").upper()
            if c not in known and canon in known:
                m, calls = expected.get(c, (0, set()))
                expected[c] = (m + n, calls | {r["call_id"]})
    got = {r["variant"]: (r["canonical"], r["mentions"], r["calls"])
           for r in catalog.category_spelling_variants(spark, folder).collect()}
    assert got == {c: (c.strip(" \t\n\r\x0b\x0c").upper(), m, len(calls))
                   for c, (m, calls) in expected.items()}


def test_trend_and_failure_rates(spark, world):
    folder, _, replies, _ = world
    last = {}
    for r in replies.values():
        k = (r["run_id"], r["notebook_path"])
        if k not in last or (r["requested_at"], r["call_id"]) > (last[k]["requested_at"], last[k]["call_id"]):
            last[k] = r
    expected = defaultdict(lambda: [0, set()])
    for (run, path), r in last.items():
        if r["parsed"]["success"]:
            for c in r["parsed"]["issue_categories"]:
                expected[(run, c)][0] += 1
                expected[(run, c)][1].add(path)
    got = {(r["run_id"], r["category"]): (r["mentions"], r["notebooks"])
           for r in catalog.pattern_trend_by_run(spark, folder).collect()}
    assert got == {k: (m, len(p)) for k, (m, p) in expected.items()}
    rates = {r["run_id"]: r for r in catalog.run_failure_rates(spark, folder).collect()}
    for run, row in rates.items():
        calls = [r for r in replies.values() if r["run_id"] == run]
        te = sum(r["reply"] is None for r in calls)
        pf = sum(r["reply"] is not None and not r["parsed"]["success"] for r in calls)
        assert (row["calls"], row["transport_errors"], row["parse_failures"]) == (len(calls), te, pf)
        assert row["failure_rate"] == ((te + pf) / len(calls) if calls else None)


def test_severity_quantiles_within_rank_error(spark, world):
    folder, inventory, _, results = world
    scores = defaultdict(list)
    for path, e in results.items():
        scores[inventory[path]["language"]].append(e["severity_score"])
    for r in catalog.approx_severity_quantiles(spark, folder).collect():
        vals = sorted(scores[r["language"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n


def test_quarantines(spark, world):
    folder, _, replies, _ = world
    got = {r["call_id"]: r["outcome"] for r in catalog.reply_quarantine(spark, folder).collect()}
    assert got == {c: r["parsed"]["outcome"] for c, r in replies.items()
                   if r["parsed"]["outcome"] != "ok"}
    counts = Counter(r["outcome"] for r in catalog.listing_quarantine(spark, folder).collect())
    expected = {r["outcome"]: r["rows"] for r in catalog.listing_validation(spark, folder).collect()
                if r["outcome"] != "valid"}
    assert dict(counts) == expected
