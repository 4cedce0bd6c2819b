"""Rewrites judged, written out as files, and compared line by line with their originals."""

from __future__ import annotations

import glob
import os
import random
import tempfile

from codetrawl.jobs import catalog
from codetrawl.operators import rewrites
from codetrawl.sources.files import write_sources
from codetrawl.tasks.lines import changed_blocks, common_lines

REVIEWS = "notebook_path string, call_id bigint, optimized_code string"
INVENTORY = "notebook_path string, language string, code_content string"


def apply(old, blocks):
    out, at = [], 0
    for b in blocks:
        start = b["start"] - 1
        assert old[start:start + len(b["removed"])] == b["removed"] and (start > at or (start == at == 0))
        out += old[at:start] + b["added"]
        at = start + len(b["removed"])
    return out + old[at:]


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_blocks_turn_the_original_into_the_rewrite():
    rng = random.Random(2)
    for _ in range(1500):
        old, new = (rng.choices(["a", "b", "c", "a\r"], k=rng.randint(0, 15)) for _ in range(2))
        blocks = changed_blocks(old, new)
        assert apply(old, blocks) == new
        assert len(common_lines(old, new)) == longest(old, new) == len(old) - sum(len(b["removed"]) for b in blocks)
    assert changed_blocks(["x"], ["x"]) == []


def test_outcomes(spark):
    # Made-up notebooks and rewrites, one for each outcome and for the order of the checks.
    code = "x = 1\n# MAGIC %run ./lib\n"
    cases = {
        "/w/null": (None, "missing"), "/w/blank": (" \t\r\n", "missing"), "/w/same": (code, "unchanged"),
        "/w/fence": ("y\n \t```python\n# MAGIC %run ./lib", "fenced"), "/w/lost": ("# MAGIC %run ./other\n", "lost_include"),
        "/w/good": ("y = 2\n  # MAGIC %run /w/lib \n", "ready"), "/w/inline": ("s = '```'\n# MAGIC %run ./lib", "ready")}
    inventory = spark.createDataFrame([(p, "python", code) for p in cases] + [("/w/none", "sql", code)], INVENTORY)
    reviews = spark.createDataFrame([(p, i, text) for i, (p, (text, _)) in enumerate(cases.items())] + [("/w/none", None, None)], REVIEWS)
    folder = tempfile.mkdtemp(prefix="rewrites-")
    judged = rewrites.publish_rewrites(rewrites.judge_rewrites(inventory, reviews), f"{folder}/out").collect()
    assert {r["notebook_path"]: (r["optimized_code"], r["outcome"]) for r in judged} == cases
    index = {r["notebook_path"]: r["file_path"] for r in spark.read.parquet(f"{folder}/out/index").collect()}
    texts = {}
    for path, file in index.items():
        with open(f"{folder}/out/files/{file}", encoding="utf-8", newline="") as f:
            texts[path] = f.read()
    assert texts == {p: text for p, (text, outcome) in cases.items() if outcome == "ready"}


def test_each_notebook_has_a_whole_file_of_its_own(spark):
    paths = ["/a", "/a/b", "/A", "/a.py/b", "/../../up", "/x/./y", "/long/" + "é" * 200, "/sp ace/q'uote"]
    sources = spark.createDataFrame([(p, "python", f"text of {p}\r\n") for p in paths], INVENTORY)
    folder = tempfile.mkdtemp(prefix="sources-")
    for _ in range(2):  # a task that runs again replaces its files
        written = {r["notebook_path"]: r["file_path"] for r in write_sources(sources, f"{folder}/in").collect()}
    assert len(set(written.values())) == len(paths)
    for path, file in written.items():
        with open(f"{folder}/in/{file}", encoding="utf-8", newline="") as f:
            assert f.read() == f"text of {path}\r\n"
    found = [f for f in glob.glob(f"{folder}/**/*", recursive=True, include_hidden=True) if os.path.isfile(f) and "crc" not in f]
    assert len(found) == len(paths)


def test_diff_of_recorded_rewrites(spark, sf0001):
    texts = {r["notebook_path"]: r["code_content"] for r in catalog.extract_inventory(spark, sf0001).collect()}
    new = {r["notebook_path"]: r["optimized_code"] for r in catalog.results_by_source_text(spark, sf0001).collect()}
    got = catalog.rewrite_diff(spark, sf0001).collect()
    assert {r["notebook_path"] for r in got} == {p for p, text in new.items() if text}
    for r in got:
        blocks = [b.asDict() for b in r["changes"]]
        assert "\n".join(apply(texts[r["notebook_path"]].split("\n"), blocks)) == new[r["notebook_path"]]
        assert (r["removed_lines"], r["added_lines"]) == tuple(sum(len(b[k]) for b in blocks) for k in ("removed", "added"))
