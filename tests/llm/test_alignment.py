import os
from collections import Counter

import numpy as np
import pytest

from codetrawl.llm import alignment

TEXTS = ["", None, " ", "The quick brown fox\n\njumps  over it's 42nd fence.", "<|endoftext|> and </s><s> are text",
         "naïve 漢字かな é 👩‍👩‍👧", "a▁b", "tabs\tand\r\nreturns \x00\x1f", "   ", "don't " * 9000, "The fox"]


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_common_ends_equal_the_intersection(piece):
    rng = np.random.default_rng(piece)
    for _ in range(300):
        a, b = (np.unique(rng.integers(1, 90, rng.integers(0, 50))) for _ in "ab")
        _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
        got = alignment.common_ends(a, b, piece)
        assert [g.tolist() for g in got] == [at_a.tolist(), at_b.tolist()]


def whole_text_groups(text):
    """Groups by tokenising the whole text with each library and comparing byte ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_ = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bytes_.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        length = {i: len(t) for t, i in alignment.byte_tokens(f.read()).items()}
    whole = f" {text}"
    ids_b = pieces.encode(text or "")
    parts = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in zip(ids_b, pieces.encode(text or "", out_type=str))]
    if not text or b"".join(parts) != whole.encode():
        return []
    ids_a = bytes_.encode(whole, add_special_tokens=False).ids
    groups, end_a, end_b, a, b = [], 0, 0, [], []
    left_a, left_b = list(ids_a), list(zip(ids_b, parts))
    while left_a or left_b:
        if end_a <= end_b:
            a.append(left_a.pop(0))
            end_a += length[a[-1]]
        else:
            i, part = left_b.pop(0)
            b.append(i)
            end_b += len(part)
        if end_a == end_b:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_groups_and_link_counts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 40)
    rows = [*enumerate(TEXTS), (10, TEXTS[10]), (None, "The fox")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, links int").repartition(3)
    aligned = alignment.align_tokens(docs)
    want = [(i, whole_text_groups(t)) for i, t in rows]
    written = sorted((str(i), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)) for i, g in want)
    assert sorted((str(r.doc_id), r.groups) for r in aligned.collect()) == written

    linked = Counter((a[-1], b[-1]) for _, g in want for a, b in g)
    most = {b: max(n for (_, other), n in linked.items() if other == b) for _, b in linked}
    counts = sorted((str(i), len(g), sum(linked[a[-1], b[-1]] == most[b[-1]] for a, b in g),
                     sum(linked[a[-1], b[-1]] for a, b in g)) for i, g in want)
    scored = alignment.score_links(aligned.withColumn("count", aligned.n_a))
    assert sorted((str(r.doc_id), r.n_groups, r.n_best, r.count_sum) for r in scored.collect()) == counts
    assert alignment.score_links(alignment.align_tokens(docs.limit(0))).count() == 0


def test_vocabularies_out_of_order_are_refused():
    with pytest.raises(ValueError):
        alignment.byte_tokens('{"normalizer": null, "added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "ab": 3, '
                              '"ba": 2}, "merges": ["a b", "b a"]}}')
