"""Include graph, copies, near copies, prompts and rules against brute force."""

from __future__ import annotations

import itertools
import re
from collections import deque

import pytest

from codetrawl.jobs import catalog
from codetrawl.operators import includes
from codetrawl.schemas import CATEGORIES

INCLUDE_MARKERS = ("# MAGIC %run ", "-- MAGIC %run ", "// MAGIC %run ")
WS = " \t\n\r\x0b\x0c"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def inventory_rows(request, spark):
    folder = request.getfixturevalue(request.param)
    inv = catalog.extract_inventory(spark, folder)
    return folder, {r["notebook_path"]: r["code_content"] for r in inv.collect()}


def _targets(path, code):
    out = []
    for line in code.split("\n"):
        body = line.lstrip(" \t")
        for marker in INCLUDE_MARKERS:
            if body.startswith(marker):
                t = body[len(marker):].strip(WS)
                if t.startswith("./"):
                    t = path.rsplit("/", 1)[0] + "/" + t[2:]
                out.append(t)
                break
    return out


def _brute_graph(rows):
    direct = {p: _targets(p, c) for p, c in rows.items()}
    edges = {p: sorted({t for t in ts if t in rows}) for p, ts in direct.items()}
    missing = {p: {t for t in ts if t not in rows} for p, ts in direct.items()}
    return direct, edges, missing


def _bfs(edges, src):
    dist, q = {}, deque([(n, 1) for n in edges[src]])
    while q:
        n, d = q.popleft()
        if n in dist:
            continue
        dist[n] = d
        q.extend((m, d + 1) for m in edges[n] if m not in dist)
    return dist


def test_include_closure(spark, inventory_rows):
    folder, rows = inventory_rows
    direct, edges, missing = _brute_graph(rows)
    expected = {}
    for p, ts in direct.items():
        if not ts:
            continue
        dist = _bfs(edges, p)
        miss = set(missing[p])
        for n in dist:
            miss |= missing[n]
        expected[p] = (edges[p], sorted(dist), sorted(miss), max(dist.values(), default=0))
    got = {r["notebook_path"]: (r["includes"], r["reachable"], r["missing"], r["depth"])
           for r in catalog.run_include_closure(spark, folder).collect()}
    assert got == expected


def test_include_cycles(spark, inventory_rows):
    folder, rows = inventory_rows
    _, edges, _ = _brute_graph(rows)
    expected = {}
    for p in rows:
        d = _bfs(edges, p)
        if p in d:
            expected[p] = d[p]
    got = {r["notebook_path"]: r["cycle_length"] for r in catalog.include_cycles(spark, folder).collect()}
    assert got == expected


def test_include_components(spark, inventory_rows):
    folder, rows = inventory_rows
    _, edges, _ = _brute_graph(rows)
    adj = {}
    for a, bs in edges.items():
        for b in bs:
            if a != b:
                adj.setdefault(a, set()).add(b)
                adj.setdefault(b, set()).add(a)
    expected, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        comp, stack = set(), [start]
        while stack:
            n = stack.pop()
            if n not in comp:
                comp.add(n)
                stack.extend(adj[n] - comp)
        seen |= comp
        for n in comp:
            expected[n] = (min(comp), len(comp))
    got = {r["notebook_path"]: (r["component"], r["component_size"])
           for r in catalog.include_graph_components(spark, folder).collect()}
    assert got == expected


def test_include_graph_small(spark):
    # Made-up notebooks forming a cycle, a self include and a missing target.
    rows = [
        ("/w/a", "# MAGIC %run ./b\n  -- MAGIC %run /w/zz \r\n"),
        ("/w/b", "// MAGIC %run /w/a\n"),
        ("/w/c", "# MAGIC %run /w/c\n# MAGIC %run   \n"),
        ("/w/d", "print(1)  # MAGIC %run /w/a\n"),
    ]
    inv = spark.createDataFrame(rows, "notebook_path string, code_content string")
    cycles = {r[0]: r[1] for r in includes.include_cycles(inv).collect()}
    assert cycles == {"/w/a": 2, "/w/b": 2, "/w/c": 1}
    closure = {r[0]: tuple(r[1:]) for r in includes.include_closure(inv).collect()}
    assert closure["/w/a"] == (["/w/b"], ["/w/a", "/w/b"], ["/w/zz"], 2)
    assert closure["/w/c"] == (["/w/c"], ["/w/c"], [""], 1)
    assert "/w/d" not in closure


def test_include_closure_reads_each_source_once(spark, counted):
    # Made-up notebooks in a chain, each of which includes the next.
    rows = [(f"/w/{i}", f"# MAGIC %run ./{i + 1}\n") for i in range(6)]
    inv, reads = counted(spark.createDataFrame(rows, "notebook_path string, code_content string"), "code_content")
    depth = {r["notebook_path"]: r["depth"] for r in includes.include_closure(inv).collect()}
    assert depth == {f"/w/{i}": 5 - i for i in range(6)}
    assert reads.value == 6


def _lines(code):
    return {l.strip(WS) for l in code.split("\n")} - {""}


def test_identical_code_groups(spark, inventory_rows):
    folder, rows = inventory_rows
    groups = {}
    for p, c in rows.items():
        groups.setdefault(c, []).append(p)
    expected = {min(ps): (sorted(ps), len(ps), len(c)) for c, ps in groups.items() if len(ps) > 1}
    got = {r["first_path"]: (r["paths"], r["copies"], r["size_bytes"])
           for r in catalog.identical_code_groups(spark, folder).collect()}
    assert got == expected


def test_near_duplicates(spark, inventory_rows):
    folder, rows = inventory_rows
    groups = {}
    for p, c in rows.items():
        groups.setdefault(c, []).append(p)
    texts = [(min(ps), len(ps), _lines(c)) for c, ps in groups.items() if _lines(c)]
    sims = {}
    for (pa, ca, la), (pb, cb, lb) in itertools.combinations(texts, 2):
        a, b = sorted([(pa, ca, la), (pb, cb, lb)])
        sims[(a[0], b[0])] = (a[1], b[1], len(la & lb) / len(la | lb))
    got = {(r["path_a"], r["path_b"]): (r["copies_a"], r["copies_b"], r["similarity"])
           for r in catalog.near_duplicate_notebooks(spark, folder).collect()}
    required = {k for k, v in sims.items() if v[2] >= 0.9}
    assert required <= set(got)
    for k, (ca, cb, s) in got.items():
        assert sims[k][2] >= 0.8
        assert (ca, cb) == sims[k][:2] and s == pytest.approx(sims[k][2])


def test_prompts_hold_whole_source(spark, sf001):
    inv = {r["notebook_path"]: r for r in catalog.extract_inventory(spark, sf001).collect()}
    prompts = catalog.prompt_build(spark, sf001).collect()
    assert len(prompts) == len(inv)
    for p in prompts:
        src = inv[p["notebook_path"]]
        assert src["code_content"] in p["prompt"] and src["language"] in p["prompt"]
        for word in [*CATEGORIES, "issues", "reasoning", "optimized_code", "estimated_impact",
                     "severity", "low", "medium", "high", "1", "10"]:
            assert word in p["prompt"]


def test_rules_match_python_regexes(spark, sf001):
    from codetrawl.operators.rules import DEFAULT_RULES

    inv = {r["notebook_path"]: r["code_content"]
           for r in catalog.extract_inventory(spark, sf001).collect()}
    got = {r["notebook_path"]: (r["issue_categories"], r["severity_score"])
           for r in catalog.offline_rule_detection(spark, sf001).collect()}
    for path, code in inv.items():
        cats, score = [], 0
        for rule in DEFAULT_RULES:
            hit = len(re.findall(rule.fires, code)) >= rule.min_count
            if hit and rule.unless and re.search(rule.unless, code):
                hit = False
            if hit:
                cats.append(rule.category)
                score = max(score, rule.severity)
        assert got[path] == (cats, score), path
