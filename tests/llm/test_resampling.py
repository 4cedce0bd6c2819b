import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from codetrawl.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 300)
    rows = [(i, f"Common Words {i % 7} Écoute {'target ' * (i % 5)}" * (i % 9)) for i in range(150)]
    rows += [(150, None), (151, ""), (152, "?!"), (7, rows[7][1]), (None, "one " * 25)]
    target = ["target words", None, "TARGET écoute", "x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, weight int").repartition(3)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25, longest)

    found = [(i, *features(t, longest)) for i, t in rows]
    s = Counter(zlib.crc32(f) % 10_000 for _, _, own in found for f in own)
    t = Counter(zlib.crc32(f) % 10_000 for text in target for f in features(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scores = []
    for i, n, own in found:
        weight = sum(gain(zlib.crc32(f) % 10_000) for f in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scores.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    may = sorted((r for r in scores if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    want = [(*r, k + 1) for k, r in enumerate(may[:len(may) * 25 // 100])]
    drawn = got.where("rank is not null").orderBy("rank")
    assert [tuple(r) for r in drawn.collect()] == want
    assert Counter(tuple(r)[:5] for r in got.collect()) == Counter(scores)


def test_equal_hashes_of_different_features_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda feature: len(feature))
    words = [b"aa", b"bb", b"aa", b"c", b"cc", b"bb", b"c"]
    slots, used, holder = resampling.intern_features(words)
    assert len(used) == len(set(slots.tolist())) == 4
    assert [words[dict(zip(used.tolist(), holder.tolist()))[s]] for s in slots.tolist()] == words


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 30)], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0
    assert [tuple(r) for r in resampling.resample(some, docs, 100).select("n_features", "rank").collect()] == [(60, 1)]
