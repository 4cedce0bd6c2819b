from collections import Counter

from codetrawl.llm.shards import assign_shards, write_shards


def test_every_shard_fits_unless_one_document_is_larger(spark):
    rows = [(i, "é" * (i % 50)) for i in range(2000)]
    rows += [(7, "same row " * 3)] * 900 + [(None, "x" * 30)] * 50 + [(5000, "long " * 2000), (5001, None), (5002, "")]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, shard string")
    got = assign_shards(docs, limit=4000).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in got) == Counter((i, len((t or "").encode())) for i, t in rows)
    total, members = Counter(), Counter()
    for r in got:
        total[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert all(total[r.shard] == r.shard_bytes for r in got)
    assert all(n <= 4000 or members[s] == 1 for s, n in total.items())
    # Only full shards are split: every pair of sibling shards is over the limit together.
    for s in total:
        if s:
            assert sum(n for t, n in total.items() if t.startswith(s[:-1])) > 4000
            assert not any(t != s and t.startswith(s) for t in total)


def test_small_and_empty_tables_need_no_split(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {r.shard for r in assign_shards(docs).collect()} == {""}
    assert assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, "word " * 20) for i in range(200)], "doc_id long, text string")
    write_shards(docs, str(tmp_path / "out"), limit=5000)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("doc_id", "text").exceptAll(docs).isEmpty() and back.count() == 200
    assert back.select("shard").distinct().count() >= 4
