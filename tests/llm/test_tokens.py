import math
import os
import random
import zlib
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pytest

from codetrawl.llm import packing, token_counts


def greedy(word, vocabulary):
    count = 0
    while word:
        piece = next((word[:n] for n in range(len(word), 0, -1) if word[:n] in vocabulary), None)
        count += 1 if piece else len(word[0].encode())
        word = word[len(piece or word[0]):]
    return count


def test_counts_equal_greedy_longest_match():
    rng = random.Random(4)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("abé▁", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 25))}
        count = token_counts.piece_counter(sorted(vocabulary))
        for _ in range(60):
            word = "".join(rng.choices("▁abéx", k=rng.randint(0, 14)))
            assert count(word) == greedy(word, vocabulary), (word, vocabulary)


def test_counts_over_whole_texts(spark):
    vocabulary = token_counts.default_vocabulary()
    rows = [(1, "The cat sat\ton  the mat."), (2, None), (3, ""), (None, " \n"), (3, "naïve 漢字 " * 20_000)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, n_tokens int")
    pieces = set(vocabulary)
    want = sorted((str(i), len((t or "").split()), sum(greedy("▁" + w, pieces) for w in (t or "").split()))
                  for i, t in rows)
    assert sorted((str(r.doc_id), r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, vocabulary).collect()) == want
    assert token_counts.token_counts(docs.limit(0), vocabulary).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


TEXTS = ["", " ", "Hello, World's end\n\nit's 42", "a\x1cb\u2028c\u00a0d e\u0301 \u0301x", "<|endoftext|> x<|startoftext|>y < |endoftext|>",
         "ΑΣ ΑΣ. ß İ", "Word word, word. word.. .word , . Word.,", "漢字かな交じり文 and emoji 👩‍👩‍👧", "x" * 5000, "\r\n\t tabs\tand more ", "word " * 9000]


def test_word_by_word_ids_equal_those_of_the_whole_text(tokenizer):
    for text, ids in zip(TEXTS, packing.token_ids(TEXTS, tokenizer)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_remembered_words_start_afresh(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 8)
    known = packing._Words(tokenizer)
    for text in TEXTS * 2:
        ids, = packing.token_ids([text], tokenizer, known)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def _threads_started(definition):
    known = packing._load(definition)
    before = len(os.listdir("/proc/self/task"))
    ids = list(packing.token_ids([f"word{i} and more{i}, x" for i in range(2000)], known.tokenizer, known))
    assert len(ids) == 2000
    return len(os.listdir("/proc/self/task")) - before


def test_tokenising_stays_in_the_thread_of_its_task(tokenizer):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(_threads_started, tokenizer.to_str()).result() == 0


def test_packing_is_gapless_and_round_trips(spark, tokenizer):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, None)] + [(100 + i, "some words here " * (i % 90)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, offset string")
    packed = packing.pack_documents(docs, capacity=256, with_ids=True).cache()
    got = packed.collect()
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows]
    parts = sorted((str(i), s // 256, s, len(ids[s:s + 256]), zlib.crc32(np.array(ids[s:s + 256], "<u4").tobytes()))
                   for (i, _), ids in zip(rows, want) for s in range(0, len(ids), 256))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == parts
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids))
    for s in sequences.values():
        s.sort()
        assert [o for o, _, _ in s] == [sum(n for _, n, _ in s[:i]) for i in range(len(s))]
        assert sum(n for _, n, _ in s) <= 256
    assert len(sequences) <= math.ceil(sum(map(len, want)) / 256) + 1
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert joined == {k: [i for _, _, ids in s for i in ids] for k, s in sequences.items()}
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_exchanges_save_sequences_over_best_fit():
    saved = 0
    for seed in range(40):
        lengths = np.random.default_rng(seed).integers(150, 500, 120)
        with pytest.MonkeyPatch.context() as patch:
            bins = packing.pack(lengths, 1000)
            patch.setattr(packing, "_exchange", lambda bins, *a: bins)
            start = packing.pack(lengths, 1000)
        assert np.bincount(bins, lengths).max() <= 1000
        assert len(set(bins.tolist())) <= len(set(start.tolist()))
        saved += len(set(start.tolist())) - len(set(bins.tolist()))
    assert saved >= 20
