import random
from collections import defaultdict

import numpy as np

from codetrawl.llm import near_copies
from codetrawl.llm.components import components


def similarity(a, b):
    """Aligned shingles over all shingles, by the textbook table."""
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1] / (len(a) + len(b) - best[-1, -1])


def test_alignment_equals_the_full_table_above_the_threshold():
    rng = random.Random(2)
    near = 0
    for _ in range(600):
        a = rng.choices(range(rng.choice([3, 50])), k=rng.randint(1, 40))
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 2)] = rng.choices(range(50), k=rng.randint(0, 2))
        if b:
            want = similarity(a, b)
            got = near_copies.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
            assert got == (want if want >= 0.8 else 0.0), (a, b)
            near += got > 0
    assert near > 100


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, rows, group = text(60), [], {}
    for g in range(60):
        words = text(rng.randint(150, 900))
        for c in range(rng.choice([1, 2, 4])):
            group[len(rows)] = g
            rows.append((len(rows), " ".join(edited(words, rng, c and len(words) // 120))))
    for _ in range(60):  # documents that only share a passage
        group[len(rows)] = -len(rows)
        rows.append((len(rows), " ".join(text(150) + passage + text(150))))
    words = text(300)
    for c in range(400):  # one large group
        group[len(rows)] = "large"
        rows.append((len(rows), " ".join(edited(words, rng, bool(c) * 2))))
    rows += [(5000 + i, "Just four words here!") for i in range(30)] + [(6000, "just four WORDS here"), (6001, "just four words")]
    rows += [(7000, None), (7001, ""), (7002, " .,\u0301"), (None, "an unnumbered note on something else"), (3, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "mine", 0, 0) for i, t in rows],
                                 "doc_id long, text string, key string, count int, rows int")

    found = defaultdict(set)
    for r in near_copies.near_copy_classes(docs).collect():
        found[r.class_id].add(r.doc_id)
    want = defaultdict(set)
    for i, g in group.items():
        want[g].add(i)
    want = {frozenset(g) for g in want.values()} | {frozenset([*range(5000, 5030), 6000]), frozenset([6001]), frozenset([None])}
    want |= {frozenset([i]) for i in (7000, 7001, 7002)}
    assert {frozenset(g) for g in found.values()} == want

    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(map(str, ids)) == sorted(str(min(g)) for g in want)


def test_rarest_shingles_are_shared_by_near_copies():
    rng = random.Random(4)
    counted = np.array([rng.randrange(5) for _ in range(64)])
    near = 0
    for _ in range(2000):
        a = rng.choices(range(60), k=rng.randint(1, 60))
        b = list(a)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 2)] = rng.choices(range(60), k=rng.randint(0, 2))
        a, b = sorted((np.array(a, np.uint64), np.array(b, np.uint64)), key=len)
        if len(a) and near_copies.aligned_similarity(a, b):
            (short, first), (long, _) = near_copies.rarest_shingles(a, counted), near_copies.rarest_shingles(b, counted)
            assert set(short[:first].tolist()) & set(long.tolist()), (a, b)
            near += 1
    assert near > 500


def test_pairs_within_a_template_family_are_found(spark):
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    template, rows = text(84), []
    for pair in range(300):  # pairs share 89 of 100 shingles, 80 of them with the whole family
        own = text(9)
        rows += [(2 * pair + i, " ".join(template + own + text(11))) for i in range(2)]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_wordless_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "-----"), (4, "-----"), (5, "***"), (6, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.class_id, r.kept) for r in near_copies.near_copy_classes(docs).collect())
    assert got == [(1, 1, True), (2, 2, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True), (6, 6, True)]
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(docs).collect()) == [1, 2, 2, 3, 5, 6]
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(70) if i != 40] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 40 else 41 for i in range(71)} | {100: 100, 101: 100}


def test_lightly_edited_copies_share_a_class(spark):
    rng = random.Random(12)
    rows, pairs = [], {}
    for percent in (3, 5):
        for _ in range(200):
            words = [f"w{int(3000 * rng.random() ** 3)}" for _ in range(rng.randint(100, 400))]
            pairs.setdefault(percent, []).append(len(rows))
            copy = list(words)
            for at in rng.sample(range(len(words)), len(words) * percent // 100):
                copy[at] = f"new{rng.randrange(10 ** 6)}"
            rows += [(len(rows) + i, " ".join(w)) for i, w in enumerate((words, copy))]
    classes = {r.doc_id: r.class_id for r in
               near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for found in pairs.values():
        assert sum(classes[i] == classes[i + 1] for i in found) >= 0.9 * len(found)
    assert all(c in (i, i - i % 2) for i, c in classes.items())


def test_classes_equal_aligning_all_pairs(spark):
    rng = random.Random(13)
    families = [[f"w{rng.randrange(500)}" for _ in range(rng.randint(40, 90))] for _ in range(12)]
    texts = [edited(rng.choice(families), rng, rng.choice([0, 1, 2, 40])) for _ in range(70)]
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if similarity(a, b) >= near_copies.SIMILARITY:
                label = [min(label[i], label[j]) if c in (label[i], label[j]) else c for c in label]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()} == dict(enumerate(label))
