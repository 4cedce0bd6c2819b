"""Findings, reviews by source text and budgets, against plain Python over the input rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from codetrawl.jobs import catalog
from codetrawl.operators import includes
from codetrawl.sources.tables import read_table
from tests import reply_model


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    read = lambda name: [r.asDict() for r in read_table(spark, folder, name).collect()]
    calls = {r["call_id"]: r | {"parsed": reply_model.parse(r["reply"], r["finish_reason"])} for r in read("model_replies")}
    exports = {}
    for e in sorted((r.asDict() for r in catalog.export_decode(spark, folder).where("status = 'ok'").collect()),
                    key=lambda e: (e["exported_at"], e["export_id"])):
        exports[e["run_id"], e["path"]] = e
    inventory = {r["notebook_path"]: r["code_content"] for r in catalog.extract_inventory(spark, folder).collect()}
    return folder, inventory, sorted(calls.values(), key=lambda c: (c["requested_at"], c["call_id"])), exports, \
        {r["run_id"]: r for r in read("audit_runs")}, {r["category"]: r["guidance"] for r in read("fix_guidance")}


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def issues(inventory, calls):
    latest = {c["notebook_path"]: c for c in calls}
    for path in inventory:
        c = latest.get(path)
        if c and c["parsed"]["success"]:
            text = c["reply"]
            listed = json.loads(text[text.find("{"):text.rfind("}") + 1]).get("issues", [])
            for i, issue in enumerate(listed):
                said = issue.get("description")
                yield (path, i + 1, issue.get("category", "OTHER"), int(issue.get("severity", 0)),
                       said if isinstance(said, str) else None)


def test_worklist_and_severity_profile(spark, world):
    folder, inventory, calls, _, _, guidance = world
    want = list(issues(inventory, calls))
    assert want and rows(catalog.fix_worklist(spark, folder)) == Counter(
        (*i, guidance.get(i[2], guidance.get("OTHER"))) for i in want)
    mentions, total = Counter((i[2], i[3]) for i in want), Counter(i[2] for i in want)
    paths = defaultdict(set)
    for i in want:
        paths[i[2], i[3]].add(i[0])
    assert rows(catalog.category_severity_profile(spark, folder)) == Counter(
        (c, s, n, len(paths[c, s]), n / total[c]) for (c, s), n in mentions.items())


def test_finding_lifecycle(spark, world):
    folder, _, calls, _, _, _ = world
    history = defaultdict(list)
    for c in calls:
        if c["parsed"]["success"]:
            history[c["notebook_path"]].append((c["requested_at"], set(c["parsed"]["issue_categories"]) - {None}))
    want = Counter()
    for path, reviews in history.items():
        for category in set().union(*(found for _, found in reviews)):
            episodes, is_open = [], False
            for at, found in reviews:
                if category in found and is_open:
                    episodes[-1][1:3] = at, episodes[-1][2] + 1
                elif category in found:
                    episodes.append([at, at, 1, None])
                elif is_open:
                    episodes[-1][3] = at
                is_open = category in found
            want.update((path, category, n, *e) for n, e in enumerate(episodes, 1))
    assert want and rows(catalog.finding_lifecycle(spark, folder)) == want


def test_reviews_by_source_text_and_the_queue(spark, world):
    folder, inventory, calls, exports, runs, _ = world
    newest, tried = {}, set()
    for c in calls:
        source_run = runs.get(c["run_id"], {}).get("resumed_run_id") or c["run_id"]
        export = exports.get((source_run, c["notebook_path"]))
        if export:
            tried.add(export["code_content"])
            if c["parsed"]["success"]:
                newest[export["code_content"]] = c
    fields = ["severity_score", "estimated_impact", "issue_categories", "reasoning", "optimized_code"]
    value = lambda c, f: tuple(c["parsed"][f]) if f == "issue_categories" else c["parsed"][f]
    assert newest and rows(catalog.results_by_source_text(spark, folder)) == Counter(
        (path, c["call_id"], c["notebook_path"], *(value(c, f) for f in fields)) if (c := newest.get(text)) else (path,) + (None,) * 7
        for path, text in inventory.items())

    called, waiting = {c["notebook_path"] for c in calls}, defaultdict(list)
    for path, text in inventory.items():
        if text not in newest:
            waiting[text].append(path)
    assert rows(catalog.next_review_queue(spark, folder)) == Counter(
        (min(paths), len(paths), len(text), "failed" if text in tried else "changed" if called & set(paths) else "new")
        for text, paths in waiting.items())


def test_prompt_budget(spark, world):
    folder, _, _, exports, runs, _ = world
    want = Counter()
    for (run, path), e in exports.items():
        tokens = -(-(len(e["code_content"]) + 2000) // 4)
        if run in runs and tokens > runs[run]["max_tokens"]:
            want[run, path, e["export_id"], len(e["code_content"]), tokens, runs[run]["max_tokens"]] += 1
    assert rows(catalog.prompt_budget_by_run(spark, folder)) == want


def test_run_report_adds_up(spark, world):
    folder, inventory, calls, _, _, _ = world
    r = catalog.audit_run_report(spark, folder).collect()[0]
    mine = {p for p in inventory if "_etl" in p.split("/")[-1] and "_test" not in p.split("/")[-1]}
    latest = {c["notebook_path"]: c["parsed"] for c in calls}
    assert r["extracted"] == len(mine) and r["kept"] == r["extracted"] + r["failed"] + r["empty"]
    assert r["succeeded"] == sum(latest[p]["success"] for p in mine & set(latest))
    assert r["extracted"] == r["succeeded"] + r["analysis_failed"]
    assert (r["high_severity"] or 0) == sum(latest[p]["severity_score"] >= 7 for p in mine & set(latest))
    none = catalog.audit_run_report(spark, folder, include="no such name").collect()[0]
    assert (none["extracted"], none["succeeded"], none["analysis_failed"], none["high_severity"], none["avg_severity"]) == (0, 0, 0, None, None)


def test_severity_is_inherited_through_includes(spark):
    # a runs b, b and c run each other, c runs d; e stands alone.
    run = lambda *targets: "".join(f"# MAGIC %run ./{t}\n" for t in targets) or "x = 1"
    code = {"a": run("b"), "b": run("c"), "c": run("b", "d"), "d": run("gone"), "e": run("e")}
    scores = {"a": 5, "b": 2, "c": 5, "d": 5, "e": 1}
    inventory = spark.createDataFrame([(f"/w/{p}", c) for p, c in code.items()], "notebook_path string, code_content string")
    results = spark.createDataFrame([(f"/w/{p}", s) for p, s in scores.items()], "notebook_path string, severity_score int")
    assert rows(includes.inherited_severity(inventory, results)) == Counter([
        ("/w/a", 5, 5, "/w/a", 0), ("/w/b", 2, 5, "/w/c", 2), ("/w/c", 5, 5, "/w/c", 2), ("/w/d", 5, 5, "/w/d", 3),
        ("/w/e", 1, 1, "/w/e", 0)])


def test_fix_verification(spark, world):
    folder, _, calls, exports, runs, _ = world
    text = lambda c: exports.get((runs.get(c["run_id"], {}).get("resumed_run_id") or c["run_id"], c["notebook_path"]))
    reviews, want = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for c in calls:
        if c["parsed"]["success"]:
            reviews[c["notebook_path"]].append(c)
    for history in reviews.values():
        for now, after in zip(history, [*history[1:], None]):
            for category in set(now["parsed"]["issue_categories"]) - {None}:
                if after is None:
                    want[category][3] += 1
                elif category not in after["parsed"]["issue_categories"]:
                    old, new = text(now), text(after)
                    want[category][2 if not (old and new) else int(old["code_content"] == new["code_content"])] += 1
    assert want and rows(catalog.fix_verification(spark, folder)) == Counter((c, *n) for c, n in want.items())


def test_inherited_severity_reads_results_once(spark, counted):
    inventory = spark.createDataFrame([("/w/a", "# MAGIC %run ./b"), ("/w/b", "# MAGIC %run ./c"), ("/w/c", "x")],
                                      "notebook_path string, code_content string")
    results, reads = counted(spark.createDataFrame([("/w/a", "1"), ("/w/b", "2"), ("/w/c", "9")], "notebook_path string, score string"), "score")
    results = results.withColumn("severity_score", F.col("score").cast("int"))
    got = {r["notebook_path"]: (r["inherited_severity"], r["dependents"]) for r in includes.inherited_severity(inventory, results).collect()}
    assert got == {"/w/a": (9, 0), "/w/b": (9, 1), "/w/c": (9, 2)}
    assert reads.value == 3
