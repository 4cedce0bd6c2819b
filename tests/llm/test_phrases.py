import random

from codetrawl.llm import phrases


def test_phrases_are_the_shortest_unknown_stretches():
    assert phrases.phrases("abababa") == {"a", "b", "ab", "aba"}
    rng = random.Random(3)
    for _ in range(200):
        text, known, start = "".join(rng.choices("abé", k=rng.randint(0, 80))), set(), 0
        while start < len(text):
            end = next((e for e in range(start + 1, len(text) + 1) if text[start:e] not in known), len(text) + 1)
            known.add(text[start:end])
            start = end
        assert phrases.phrases(text) | {""} >= known - {text[-1:]} and phrases.phrases(text) <= known


def test_likeness_estimates_the_share_of_common_phrases(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    pairs = [("", ""), ("", "x"), (None, ""), ("x", "x"), ("ab ab", "ab ba"), ("a" * 300_000, "a" * 300_000)]
    for kept in range(0, 601, 60):
        text = rng.choices(words, k=600)
        pairs.append((" ".join(text), " ".join(text[:kept] + rng.choices(words, k=600 - kept))))
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    marked = df.select("i", phrases.fingerprint("a").alias("x"), phrases.fingerprint("b").alias("y"))
    got = {r.i: r for r in marked.select("*", phrases.likeness("x", "y").alias("near")).collect()}
    errors = []
    for i, (a, b) in enumerate(pairs):
        own, other = phrases.phrases(a or ""), phrases.phrases(b or "")
        exact = len(own & other) / len(own | other) if own | other else 1.0
        errors.append(abs(got[i].near - exact))
        if len(own | other) <= phrases.HASHES:
            assert got[i].near == exact
        assert (a or "") != (b or "") or got[i].x == got[i].y
    assert max(errors) < 0.15 and sum(errors) / len(errors) < 0.05
    assert marked.limit(0).select(phrases.likeness("x", "y")).count() == 0


def test_long_texts_start_dictionaries_afresh(monkeypatch):
    whole = phrases.smallest_hashes("abcab" * 40)
    monkeypatch.setattr(phrases, "DICTIONARY_CHARACTERS", 50)
    assert phrases.smallest_hashes("abcab" * 40) == phrases.smallest_hashes("abcab" * 10) != whole
