"""Method calls and DataFrames found in Python code, whatever surrounds them."""

from __future__ import annotations

import random

from codetrawl.operators import code_structure
from codetrawl.tasks.python_code import antipattern_sites, uncached_reuse

# Made-up notebook text, with calls in places where they count and where they don't.
CODE = '''df.limit(5).collect()  # x.collect()
df.join(x.limit(5)).collect()
s = "a.collect()" + f"{df.collect()}" + 'it\\'s b.collect()'
# MAGIC df.collect()
(df
  .limit(3)  # and then
  . toPandas \\
  ())
", ".join(x).crossJoin(y.limit(3).collect())
df.collect_list(); df.collect; collect()
text = """ a.collect()
" \'\'\' b.collect() """.collect()
df.limit(1)
df.collect()
b[df.limit(2)].collect(
  "unclosed.collect()
  c.toPandas()
d = """ never closed
d.collect()'''


def sites(code):
    return [(s["line"], s["category"].split("_")[0], s["limited"]) for s in antipattern_sites(code)]


def test_calls_count_only_in_code():
    assert sites(CODE) == [
        (1, "COLLECT", True), (2, "COLLECT", False), (7, "TOPANDAS", True), (9, "CROSS", False), (9, "COLLECT", True),
        (12, "COLLECT", False), (14, "COLLECT", False), (15, "COLLECT", False), (17, "TOPANDAS", False)]
    assert [s["position"] for s in antipattern_sites(CODE)] == list(range(1, 10))
    assert sites("a.b\r\n.collect()\r#x\rc.collect()") == [(2, "COLLECT", False), (2, "COLLECT", False)]


def test_any_text_is_read():
    rng = random.Random(8)
    parts = ["(", ")", "[", "]", '"', "'", '"""', "'''", "\\", "\n", "\r", "#", ".", " ", "collect", "limit", "=", "df", "é", "1.5", ";"]
    for _ in range(2000):
        code = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        antipattern_sites(code), uncached_reuse(code)


def test_words_in_comments_and_strings_change_nothing():
    assert sites(CODE.replace("a.collect()", "some words").replace("x.collect()", "limit(3)")) == sites(CODE)


def test_reuse_is_judged_per_dataframe():
    # Made-up code: 'busy' is computed three times, the others once or from a kept result.
    found = uncached_reuse("""
raw = spark.read.parquet("p")
busy = raw.where("a > 1")
print(busy.count())
busy.write.parquet("out")
wide = busy.join(other, "k")
wide.show()
kept = spark.table("t").cache()
kept.count(); kept.show()
later = spark.sql("select 1")
later.persist()
later.count()
later.show()
once = spark.table("u")
n = once.count()
once = spark.table("v")
once.show()  # another table by the same name
assert once.where("a is null").limit(1).count() == 0
words.count("a"); words.count("b")
print(shared.count())
shared.show(20)
# busy.count()
", ".join(names)
""")
    assert found == [{"dataframe": "busy", "line": 3, "times_computed": 3, "action_lines": [4, 5, 7]},
                     {"dataframe": "shared", "line": 20, "times_computed": 2, "action_lines": [20, 21]}]


def test_notebooks_in_other_languages_and_broken_ones(spark):
    rows = [("/a", "python", "df.collect()\nif ("), ("/b", "sql", "df.collect()"), ("/c", "python", "# df.collect()"),
            ("/d", "python", "x = spark.table('t')\nx.count()\nx.show()\nx.limit(9).collect()")]
    inventory = spark.createDataFrame(rows, "notebook_path string, language string, code_content string")
    assert [tuple(r) for r in code_structure.antipattern_sites(inventory).orderBy("notebook_path").collect()] == [
        ("/a", 1, 1, "COLLECT_ANTIPATTERN", False), ("/d", 1, 4, "COLLECT_ANTIPATTERN", True)]
    assert {r[0]: r[1] for r in code_structure.structural_findings(inventory).collect()} == {
        "/a": ["COLLECT_ANTIPATTERN"], "/c": [], "/d": ["MISSING_CACHE"]}
    assert code_structure.uncached_reuse(inventory.limit(0)).count() == 0
