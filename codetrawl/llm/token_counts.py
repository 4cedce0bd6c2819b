"""Count the word pieces of whole texts in linear time.

Greedy longest-match splitting takes the longest vocabulary piece at the
start of what is left of a word, again and again.  Here no piece is ever
built: the vocabulary is a trie whose nodes carry a failure link and the
number of pieces that are settled when the link is taken, so one pass over
the characters yields the count.

Words are what white space separates.  Each is read with the marker U+2581
before it, as piece vocabularies mark word starts, and a character that no
piece covers counts one token per UTF-8 byte.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from codetrawl.llm.tables import per_worker

WORD_START = "▁"
# Distinct words whose counts a task remembers at once; beyond it the memory starts afresh.
REMEMBERED = 500_000


def sentencepiece_vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def piece_counter(vocabulary: Iterable[str]) -> Callable[[str], int]:
    """A function that counts the pieces of one marked word."""
    children: list[dict[str, int]] = [{}]
    is_piece = [False]
    for piece in vocabulary:
        node = 0
        for char in piece:
            if char not in children[node]:
                children[node][char] = len(children)
                children.append({})
                is_piece.append(False)
            node = children[node][char]
        is_piece[node] = node > 0

    link, settled = [0] * len(children), [0] * len(children)
    level = [(0, char, node) for char, node in children[0].items()]
    while level:
        for parent, char, node in level:
            if is_piece[node]:
                settled[node] = 1
                continue
            # The text up to the parent splits as it did there; the new character follows.
            at, count = parent, 0
            while at:
                count += settled[at]
                at = link[at]
                if char in children[at]:
                    break
            if at == 0 and (parent == 0 or char not in children[0]):
                count += len(char.encode("utf-8", "surrogatepass"))
            else:
                at = children[at][char]
                link[node] = at
            settled[node] = count
        level = [(node, c, n) for _, _, node in level for c, n in children[node].items()]

    def count(word: str) -> int:
        node = total = 0
        for char in word:
            while char not in children[node]:
                if not node:
                    total += len(char.encode("utf-8", "surrogatepass"))
                    break
                total += settled[node]
                node = link[node]
            else:
                node = children[node][char]
        while node:
            total += settled[node]
            node = link[node]
        return total

    return count


class _Remembered(dict):
    def __init__(self, count):
        self.count = count

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.count(WORD_START + word)
        return n


def token_counts(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens`` (long).

    Whole texts are counted.  Null, empty and blank texts have 0 words and 0
    tokens; repeated rows and null ids are kept; other columns are ignored.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = f"pieces {zlib.crc32(chr(0).join(vocabulary).encode())}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = per_worker(name, lambda: _Remembered(piece_counter(pieces.value)))
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                n_words.append(len(words))
                n_tokens.append(sum(map(tokens.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                [id_col, "n_words", "n_tokens"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(count, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, n_tokens long")


def default_vocabulary(folder: str | None = None) -> list[str]:
    """The pieces of ``piece_bpe_32k.model`` in ``folder`` or in $TOKENIZER_DIR."""
    return sentencepiece_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
