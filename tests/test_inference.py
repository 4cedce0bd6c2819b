"""Model calls with several requests open at once, against made-up backends."""

from __future__ import annotations

import glob
import tempfile
import time

import pytest

from codetrawl.jobs import catalog
from codetrawl.operators import analysis, inference
from codetrawl.plans import audit
from codetrawl.plans.tables import AuditTables
from codetrawl.sources.tables import read_table
from tests import reply_model

PROMPTS = "notebook_path string, language string, prompt string"


def backend(folder, seconds=0.0, fails=()):
    """Notes each request's beginning and end in a file, and answers after ``seconds``."""
    def factory():
        import time
        import uuid

        def call(request):
            start = time.time()
            time.sleep(seconds)
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
                f.write(f"{request['notebook_path']}\t{request['attempt']}\t{start}\t{time.time()}")
            if (request["notebook_path"], request["attempt"]) in fails:
                raise ConnectionError("made-up outage")
            return '{"issues": []}'
        return call
    return factory


def requests_in(folder):
    rows = []
    for name in glob.glob(f"{folder}/*"):
        with open(name) as f:
            path, attempt, start, end = f.read().split("\t")
        rows.append((path, int(attempt), float(start), float(end)))
    return sorted(rows)


def test_open_requests_save_time_and_keep_their_limit(spark):
    prompts = spark.createDataFrame([(f"/w/{i}", "python", "x") for i in range(40)], PROMPTS)
    seconds = {}
    for window in (1, 8):
        folder = tempfile.mkdtemp(prefix="requests-")
        start = time.time()
        calls = inference.run_inference(prompts, backend(folder, 0.2), "m", 1, open_requests=window).collect()
        seconds[window] = time.time() - start
        sent = requests_in(folder)
        assert len(calls) == len(sent) == len({path for path, *_ in sent}) == 40
        most = max(sum(s <= start < e for _, _, s, e in sent) for _, _, start, _ in sent)
        assert most <= window and (window == 1 or most > 4)
    assert seconds[8] < seconds[1] / 2


def test_memory_of_a_task_does_not_grow_with_its_prompts(spark):
    def factory():
        import os

        def used():
            with open("/proc/self/statm") as f:
                return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
        start = used()
        return lambda request: str(used() - start)

    # 300 MB of made-up prompts for one task.
    prompts = spark.range(600).selectExpr("concat('/w/', id) AS notebook_path", "'python' AS language", "repeat('x', 500000) AS prompt")
    calls = inference.run_inference(prompts, factory, "m", 1, open_requests=4).select("reply").collect()
    assert len(calls) == 600
    assert max(int(r["reply"]) for r in calls) < 100e6


def test_errors_are_tried_again_after_growing_pauses(spark):
    prompts = spark.createDataFrame([(f"/w/{i}", "python", "x") for i in range(4)], PROMPTS)
    folder, journal = (tempfile.mkdtemp(prefix=p) for p in ("requests-", "journal-"))
    fails = {("/w/1", 1), ("/w/1", 2), *(("/w/2", n) for n in (1, 2, 3))}
    review = lambda fails: {r["notebook_path"]: (r["attempt"], r["reply"] is not None) for r in inference.review_all(
        prompts, backend(folder, 0, fails), "m", 2, journal, attempts=3, pause=0.2, open_requests=2).collect()}
    assert review(fails) == {"/w/0": (1, True), "/w/1": (3, True), "/w/2": (3, False), "/w/3": (1, True)}
    first, second, third = (start for path, _, start, _ in requests_in(folder) if path == "/w/1")
    assert second - first >= 0.2 and third - second >= 0.4
    # Another call sends only what has no reply yet.
    before = len(requests_in(folder))
    assert review(set())["/w/2"] == (1, True) and len(requests_in(folder)) == before + 1


def test_replies_outlive_a_task_that_fails(spark):
    prompts = spark.createDataFrame([(f"/w/{i}", "python", "x") for i in range(6)], PROMPTS)
    journal = tempfile.mkdtemp(prefix="journal-")

    def stops():
        def call(request):
            if request["notebook_path"] == "/w/5":
                raise SystemExit("made-up loss of the task")
            return "answer"
        return call

    with pytest.raises(Exception):
        inference.review_all(prompts, stops, "m", 1, journal)
    kept = inference.read_journal(spark, journal).collect()
    assert kept and {r["reply"] for r in kept} == {"answer"}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_review_against_recorded_calls(spark, request, tables):
    folder = request.getfixturevalue(tables)
    calls = {r["call_id"]: r for r in read_table(spark, folder, "model_replies").collect()}.values()
    history = {}
    for c in sorted(calls, key=lambda c: (c["requested_at"], c["call_id"])):
        history.setdefault(c["notebook_path"], []).append(c)
    want = {}
    for path in (r["notebook_path"] for r in catalog.extract_inventory(spark, folder).collect()):
        script = [c for c in history.get(path, []) if c["run_id"] == history[path][-1]["run_id"]][:3]
        n, answer = next(((i, c) for i, c in enumerate(script, 1) if c["reply"] is not None), (3, None))
        parsed = reply_model.parse(answer and answer["reply"], answer and answer["finish_reason"])
        want[path] = (n, answer is not None, *(parsed[f] for f in analysis.ANALYSIS_FIELDS))
    got = {r["notebook_path"]: tuple(r)[1:] for r in catalog.concurrent_review(spark, folder).collect()}
    assert got == want


def test_second_live_audit_reviews_everything_again(spark, sf0001):
    inventory = catalog.extract_inventory(spark, sf0001)
    n = inventory.count()
    tables = AuditTables(spark, "audit_twice", root=tempfile.mkdtemp(prefix="twice-"))
    for said in ("first", "second"):
        answer = f'{{"issues": [], "reasoning": "{said}"}}'
        results = audit.analyze_live(inventory, lambda answer=answer: lambda request: answer, "m", 2, tables)
        assert results.where(f"reasoning = '{said}'").count() == n
    # Resuming a run sends only notebooks whose source has changed since.
    changed = inventory.selectExpr("notebook_id", "notebook_path", "notebook_name", "language", "size_bytes", "extracted_at",
                                   "CASE WHEN size_bytes % 2 = 0 THEN code_content || '#' ELSE code_content END AS code_content")
    results = audit.analyze_live(changed, lambda: lambda request: '{"issues": [], "reasoning": "third"}', "m", 2, tables, resumes=2)
    odd_sizes = inventory.where("size_bytes % 2 = 1").count()
    assert {r[0]: r[1] for r in results.groupBy("reasoning").count().collect()} == {"second": odd_sizes, "third": n - odd_sizes}
