"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; every
piece goes whole into one sequence.  Pieces are dealt into blocks of some ten
thousand, each packed by itself: a best-fit start, then a local search that
exchanges documents between sequences with room left (moves, one for one, two
for one), always towards a higher sum of squared fills, so fuller sequences
fill up and the emptiest drain until they vanish.  At that block size the loss against
packing everything together is less than one sequence per block.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from codetrawl.llm.tables import keep, per_worker

SEQUENCE_TOKENS = 4096
# The id that ends every document.
END_ID = 1
# Pieces that are packed together.
BLOCK_PIECES = 16_384
# Texts that a task tokenises together.
TEXTS_AT_ONCE = 256
# Words whose token ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_200_000
# New words that are tokenised as one text.
WORDS_AT_ONCE = 200
# What may follow a word's letters without changing their ids; the blank stands for nothing.
ENDINGS = " .,"


def _spelling(word: str) -> tuple[str, int]:
    """A word's letters in lower case, and which of :data:`ENDINGS` follows them.

    Letters and punctuation are tokenised apart, so spellings of a word share
    its ids.  Other words are left whole, and so are those with a capital
    sigma, whose lower case depends on its neighbours in Python only.
    """
    end = ENDINGS.find(word[-1:]) if word[-1:] in ENDINGS else 0
    letters = word[:-1] if end else word
    return (letters.lower(), end) if letters.isalpha() and "\u03a3" not in letters else (word, 0)


class _Words(dict):
    """Words by the place of their token ids, times four, plus their ending.

    The ids lie end to end in one array, once for all spellings of a word.
    """

    def __init__(self, tokenizer, remembered: int | None = None):
        self.tokenizer, self.remembered = tokenizer, remembered or REMEMBERED_WORDS
        self.ends, self.ids, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32), 0
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.closes_word = np.array([(tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.ending = np.array([0, *(tokenizer.encode(e, add_special_tokens=False).ids[0] for e in ENDINGS[1:])], np.uint32)

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known."""
        new = [w for w in words if w not in self]
        if len(self) > self.remembered:
            self.clear()
            self.used = 0
            new = list(words)
        spelled = list(map(_spelling, new))
        unknown = {letters for letters, _ in spelled if letters not in self}
        if unknown:
            unknown, ids, lengths = self._encode(unknown)
            start = int(self.ends[self.used - 1]) if self.used else 0
            ends = start + np.cumsum(lengths, dtype=np.int64)
            used = self.used + len(unknown)
            self.ends, self.ids = _room(self.ends, used), _room(self.ids, int(ends[-1]))
            self.ends[self.used:used] = ends
            self.ids[start:ends[-1]] = ids
            self.update(zip(unknown, range(4 * self.used, 4 * used, 4)))
            self.used = used
        self.update((w, self[letters] + end) for w, (letters, end) in zip(new, spelled))

    def _encode(self, words: set[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in a new order, their ids end to end, and the number of ids of each.

        A word of letters alone is one word to the tokenizer too, so many are
        tokenised as one text, and each ends where a token closes a word.
        """
        plain = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        joined = [" ".join(plain[i:i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)]
        codes = [code.ids for code in self.tokenizer.encode_batch_fast(joined + others, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(codes), np.uint32)
        together = sum(map(len, codes[:len(joined)]))
        lengths = np.diff(np.flatnonzero(self.closes_word[ids[:together]]) + 1, prepend=0)
        return plain + others, ids, np.concatenate([lengths, [len(c) for c in codes[len(joined):]]]).astype(np.int64)

    def text(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        end, at = at & 3, at >> 2
        stop = self.ends[at]
        length = stop - np.where(at > 0, self.ends[at - 1], 0) + (end > 0)
        total = np.cumsum(length)
        # An ending reads one id too far and is put right after.
        place = np.arange(total[-1]) + np.repeat(stop + (end > 0) - total, length)
        out = np.append(self.ids.take(place, mode="clip"), np.uint32(END_ID))
        ended = np.flatnonzero(end)
        out[total[ended] - 1] = self.ending[end[ended]]
        return out


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, len(array)), array.dtype)])


def token_ids(texts: list[str], tokenizer, known: _Words | None = None) -> Iterator[np.ndarray]:
    """The ids of each text, followed by :data:`END_ID`.

    For tokenizers that drop white space and never join text across a blank,
    like the word-end BPE this module uses: each distinct word is then
    tokenised once and the result equals tokenising the whole text.
    """
    known = _Words(tokenizer) if known is None else known
    words = [text.replace("\n", " ").split(" ") for text in texts]
    known.learn(set(chain.from_iterable(words)))
    return map(known.text, words)


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, using as few bins of ``capacity`` as the search finds."""
    sizes = lengths.tolist()
    bins = _best_fit(range(len(sizes)), sizes, capacity)
    least = math.ceil(sum(sizes) / capacity)
    before = len(bins) + 1
    while least < len(bins) < before:
        before, bins = len(bins), _exchange(bins, sizes, capacity)
    out = np.empty(len(sizes), np.int64)
    for b, members in enumerate(bins):
        out[members] = b
    return out


def _best_fit(documents: Iterable[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each document, in the order given, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free space, bin) of bins with room, ascending
    for i in documents:
        at = bisect_left(room, (sizes[i], -1))
        free, b = room.pop(at) if at < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        if free > sizes[i]:
            insort(room, (free - sizes[i], b))
    return bins


def _exchange(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Fill bins up, fullest first, with documents of the emptier ones.

    A bin takes one document for nothing, for one of its own or for two of its
    own, whichever leaves it fullest, until it is full or nothing helps.  As it
    is the fuller side, every exchange raises the sum of squared fills.  What
    the bins with room hold in the end is packed anew if that saves one.
    """
    fill = lambda b: sum(sizes[i] for i in b)
    done = [b for b in bins if fill(b) == capacity]
    open_ = sorted((b for b in bins if fill(b) < capacity), key=fill)
    others = sorted((sizes[i], i) for b in open_ for i in b)  # documents of the emptier bins
    home = {i: b for b in open_ for i in b}
    rest = []
    while open_:
        own = open_.pop()
        for i in own:
            del others[bisect_left(others, (sizes[i], i))]
        free = capacity - fill(own)
        while own and free:
            gain, taken, given = 0, None, ()
            for give in chain([()], ((i,) for i in own), combinations(own, 2)):
                size = fill(give)
                at = bisect_left(others, (size + free + 1, -1)) - 1
                if at >= 0 and others[at][0] - size > gain:
                    gain, taken, given = others[at][0] - size, others[at][1], give
            if not gain:
                break
            other = home[taken]
            other.remove(taken)
            own.append(taken)
            del others[bisect_left(others, (sizes[taken], taken))]
            for i in given:
                own.remove(i)
                other.append(i)
                home[i] = other
                insort(others, (sizes[i], i))
            free -= gain
        if own:
            (rest if free else done).append(own)
    again = _best_fit(sorted(chain.from_iterable(rest), key=lambda i: -sizes[i]), sizes, capacity)
    return done + min(rest, again, key=len)


def _load(definition: str, remembered: int | None = None) -> _Words:
    """The tokenizer for tasks, which works in the task's own thread.

    Spark runs a task on every core already, so the tokenizer's own threads
    would only take time and memory from the other tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return _Words(Tokenizer.from_str(definition), remembered)


def _pieces(docs: DataFrame, tokenizer_json: str, capacity: int, with_ids: bool,
            id_col: str, text_col: str, remembered: int | None) -> DataFrame:
    rows = docs.select(id_col, text_col)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    name = f"tokens {zlib.crc32(tokenizer_json.encode())}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = per_worker(name, lambda: _load(definition.value, remembered))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column(1).to_pylist()]
                out = []
                for owner, ids in zip(part.column(0).to_pylist(), token_ids(texts, known.tokenizer, known)):
                    for piece, begin in enumerate(range(0, len(ids), capacity)):
                        cut_ids = ids[begin:begin + capacity].astype("<u4")
                        out.append((owner, piece, begin, len(cut_ids), zlib.crc32(cut_ids.tobytes()),
                                    cut_ids if with_ids else None))
                yield _batch(out)

    def _batch(out):
        columns = list(zip(*out))
        types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    id_type = to_arrow_type(rows.schema[0].dataType)
    names = [id_col, "piece", "start", "length", "ids_crc32", "ids"]
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
                   remembered: int | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``piece`` (from 0),
    ``start`` (its document's tokens before it), ``length``, ``ids_crc32`` of
    its ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset``
    (its place there, without gaps), and with ``with_ids`` the token ``ids``.
    ``remembered`` bounds the words a worker keeps in memory, for less memory
    at the cost of time.  Null and empty texts are one closing token; repeated rows and null ids are
    packed like any other; no rows give no pieces.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        pieces = _pieces(docs, f.read(), capacity, with_ids, id_col, text_col, remembered)
    pieces = keep(pieces if with_ids else pieces.drop("ids"))
    blocks = max(1, math.ceil(pieces.count() / BLOCK_PIECES))
    columns = [c for c in pieces.columns if c != id_col]
    kind = pieces.schema[id_col].dataType.simpleString()
    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)

    def place(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        bins = pack(block["length"].to_numpy(), capacity)
        block = block.assign(sequence_id=(int(key[0]) << 32) + bins).drop(columns="block")
        return block.assign(offset=block.groupby("sequence_id")["length"].transform(lambda n: n.cumsum() - n))

    return (pieces.withColumn("block", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32", F.monotonically_increasing_id()),
                                              F.lit(blocks)))
            .groupBy("block").applyInPandas(place, f"`{id_col}` {kind}, {fields}, sequence_id long, offset long"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed ``ids`` of each sequence, from pieces packed ``with_ids``."""
    return (pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))
