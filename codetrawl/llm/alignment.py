"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, the tokens up to there form a group, and the two ending tokens
are linked.  How often two ids are linked in the whole corpus tells which
tokens of one vocabulary stand for which of the other.

The ends of both sides are merged along the merge path: binary searches on
its diagonals cut the merging into pieces of equal work that need nothing from
each other, so all pieces advance together, one end at a time, as array
operations.  Pieces report the ends that coincide; put in a row, these stitch
the groups that reach from one piece into the next.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from codetrawl.llm.tables import keep, per_worker, text_runs

# How a byte-level vocabulary splits text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ends that one piece of the merge path takes.
PIECE = 256
# Bytes of text that are aligned together and share a list of linked ids.
BYTES_AT_ONCE = 1 << 20


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the ascending ends ``a`` and ``b`` hold the same value: the places in each."""
    total = len(a) + len(b)
    diagonals = np.arange(0, total, piece)
    # The path crosses a diagonal after the ends of a that are not above their counterpart in b.
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    last = np.iinfo(np.int64).max  # beyond all ends, and different on both sides
    a, b = np.append(a, last), np.append(b, last - 1)
    while (low < high).any():
        middle = (low + high) // 2
        further = (low < high) & (a[middle] <= b[np.maximum(diagonals - middle - 1, 0)])
        low, high = np.where(further, middle + 1, low), np.where(further, high, np.minimum(middle, high))
    i, j = low, diagonals - low
    found = np.full((min(piece, total), len(diagonals)), -1)
    for report in found:
        end_a, end_b = a[i], b[j]
        np.copyto(report, j, where=end_a == end_b)
        take_a = end_a <= end_b  # of equal ends, that of a comes first and meets the other
        i, j = i + take_a, np.minimum(j + ~take_a, len(b) - 1)
    at_b = found.T[found.T >= 0]
    return np.searchsorted(a, b[at_b]), at_b


class _Tokenizers:
    """Both tokenizers, the length of every token in bytes, and ids written out."""

    def __init__(self, byte_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        tokens = byte_tokens(byte_json)
        self.bytes = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.piece_bytes = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.length_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.length_a[list(tokens.values())] = [len(t) for t in tokens]
        self.length_b = np.array([len(t) for t in self.piece_bytes], np.int64)
        # A's ids are followed by a comma or, at a group's end, a bar; B's by a comma, a semicolon or nothing.
        written = [f"{i}{end}" for i in range(len(self.length_a)) for end in ",|"]
        written += [f"{i}{end}" for i in range(len(self.length_b)) for end in (",", ";", "")]
        self.written_length = np.array([len(w) for w in written])
        width = int(self.written_length.max())
        self.written = np.array(written, f"S{width}").view(np.uint8).reshape(-1, width)

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """The text's ids in both vocabularies; none if its pieces don't give the text back."""
        pieces = self.pieces.encode(text, num_threads=1) if text else []
        if not pieces or b"".join(map(self.piece_bytes.__getitem__, pieces)) != f" {text}".encode():
            return [], []
        return self.bytes.encode_ordinary(f" {text}"), pieces


def byte_tokens(byte_json: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE definition as bytes, with their ids.

    Merges must have ascending ids, as a merge's id is taken for its rank.
    """
    definition = json.loads(byte_json)
    model = definition["model"]
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {
        chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"] for t in definition["added_tokens"]}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if definition["normalizer"] or merged != sorted(merged):
        raise ValueError("the byte-level vocabulary normalises text, or its ids don't follow its merges")
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def _align(texts: list[str | None], known: _Tokenizers) -> dict[str, pa.Array]:
    """Token counts, groups and links of each text."""
    ids = [known.ids(text) for text in texts]
    n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(pair[side] for pair in ids), np.int64) for side in (0, 1))
    at_a, at_b = common_ends(known.length_a[a].cumsum(), known.length_b[b].cumsum())

    # Each text ends with a common end, so groups never reach over it.
    text_a, text_b = n_a.cumsum(), n_b.cumsum()
    groups = np.searchsorted(at_b, text_b)  # common ends up to the end of each text
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[at_a] = ends_b[at_b] = 1
    ends_b[text_b[n_b > 0] - 1] = 2
    # A group's tokens of a come before those of b.
    before_a = np.concatenate([[0], at_b + 1])[ends_a.cumsum() - ends_a]
    before_b = (at_a + 1)[(ends_b > 0).cumsum() - (ends_b > 0)]
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + before_a] = 2 * a + ends_a
    codes[np.arange(len(b)) + before_b] = 2 * len(known.length_a) + 3 * b + ends_b
    letters = known.written[codes].ravel()
    written = np.concatenate([[0], known.written_length[codes].cumsum()])
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(groups, prepend=0)),
        "groups": pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(np.concatenate([[0], written[text_a + text_b]]).astype(np.int64)),
            pa.py_buffer(letters[letters > 0])).cast(pa.string()),
        "links": pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], groups]), pa.int32()), pa.array((a[at_a] << 32) + b[at_b])),
    }


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every document in vocabularies A (bytes) and B (pieces), aligned.

    Returns the document's id, ``n_a`` and ``n_b`` (its tokens), ``n_groups``,
    ``groups`` (their ids, as in ``a1,a2|b1;a3|b2,b3``), ``links`` (for each
    group the last id of A times 2**32 plus that of B) and ``part``, a number
    that some neighbouring documents share.  Both tokenizers read the text
    after a blank; names of special tokens are plain text.  Null and empty
    texts, and those that B's pieces don't give back, have no tokens.
    Repeated rows and null ids stay as they are.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_json = f.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    files = docs.sparkSession.sparkContext.broadcast((byte_json, piece_model))
    name = f"alignment {zlib.crc32(byte_json.encode())} {zlib.crc32(piece_model)}"
    rows = docs.select(id_col, text_col)
    id_type = to_arrow_type(rows.schema[0].dataType)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = per_worker(name, lambda: _Tokenizers(*files.value))
        first = TaskContext.get().partitionId() << 32
        for part, run in enumerate(text_runs(batches, BYTES_AT_ONCE), first):
            columns = {id_col: run.column(0).cast(id_type)} | _align(run.column(1).to_pylist(), known)
            columns["part"] = pa.array(np.full(run.num_rows, part))
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(align, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, "
                                  "n_groups long, groups string, links array<long>, part long")


def score_links(aligned: DataFrame) -> DataFrame:
    """How common the links of every document are in the corpus.

    ``aligned`` holds ``links`` and ``part`` of :func:`align_tokens` and any
    other columns, which stay.  ``count_sum`` adds up, over the document's
    links, how often the corpus links their two ids; ``n_best`` counts the
    links that are the most frequent of their id of B, ties included.

    Counts go back to the documents part by part: a part asks once for each
    link it holds, so the links of the most common words are no hot keys.
    """
    aligned = keep(aligned)
    held = keep(aligned.select("part", F.explode("links").alias("link")).groupBy("part", "link").count())
    of_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    totals = (held.groupBy("link").agg(F.sum("count").alias("total"))
              .withColumn("best", F.col("total") == F.max("total").over(of_b)))
    counts = held.drop("count").join(totals, "link")
    others = [c for c in aligned.columns if c not in ("links", "part")]

    def score(documents: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["link"].to_numpy())
        links = documents["links"].combine_chunks()
        at = order[np.searchsorted(counts["link"].to_numpy(), links.flatten().to_numpy(), sorter=order)]
        ends = links.value_lengths().to_numpy().cumsum()
        out = documents.select(others)
        for name, source in (("n_best", "best"), ("count_sum", "total")):
            sums = np.concatenate([[0], counts[source].to_numpy()[at].cumsum(dtype=np.int64)])
            out = out.append_column(name, pa.array(np.diff(sums[ends], prepend=0)))
        return out

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in others)
    return (aligned.groupBy("part").cogroup(counts.groupBy("part"))
            .applyInArrow(score, f"{fields}, n_best long, count_sum long"))
