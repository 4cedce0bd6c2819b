"""Fingerprints by Lempel-Ziv phrases, for likeness in the sense of compression.

A text is parsed from left to right: each phrase is the shortest stretch that
is not yet in the text's own dictionary, and joins it.  Texts that would
compress well together share many phrases.  The share of common phrases is
estimated from the smallest hashes of both phrase sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashes in a fingerprint; the likeness is then off by 0.04 on average at most.
HASHES = 128
# Hexadecimal digits of a hash.
DIGITS = 8
# Longer phrases are not added, so that parsing stays linear in a text of one repeated letter.
LONGEST_PHRASE = 64
# After so many characters the dictionary starts afresh, so that its size is bounded.
DICTIONARY_CHARACTERS = 1 << 22


def phrases(text: str) -> set[str]:
    """The dictionary that parsing ``text`` builds."""
    known: set[str] = set()
    phrase = ""
    for letter in text:
        phrase += letter
        if phrase not in known:
            if len(phrase) <= LONGEST_PHRASE:
                known.add(phrase)
            phrase = ""
    return known


def smallest_hashes(text: str) -> str:
    """The fingerprint of one text."""
    kept = np.empty(0, np.uint32)
    for start in range(0, len(text), DICTIONARY_CHARACTERS):
        found = phrases(text[start:start + DICTIONARY_CHARACTERS])
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, found), np.uint32, len(found))
        kept = np.unique(np.concatenate([kept, hashes]))[:HASHES]
    return kept.astype(">u4").tobytes().hex()


def fingerprints(*texts: str | Column) -> Column:
    """The fingerprints of one or more text columns, as an array in their order.

    A fingerprint holds the smallest phrase hashes, ascending, in hexadecimal.
    Equal texts have equal fingerprints; null and empty texts have the empty
    one.  Every character of a text counts, however long it is.  A text that
    the row before had too, in any of the columns, is not parsed again.
    """
    @F.pandas_udf("array<string>")
    def parsed(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        known: dict[str | None, str] = {}
        for batch in batches:
            found = []
            for row in zip(*(batch if isinstance(batch, tuple) else (batch,))):
                known = {text: known[text] if text in known else smallest_hashes(text or "") for text in row}
                found.append([known[text] for text in row])
            yield pd.Series(found, dtype=object)

    return parsed(*texts)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of one text column."""
    return fingerprints(text)[0]


def common_share(a: list[str], b: list[str]) -> np.ndarray:
    """The likeness of each pair of fingerprints.

    Both fingerprints of a pair are sorted into one row, where common hashes
    stand side by side.
    """
    none = np.iinfo(np.uint32).max  # fills rows up
    sides = [np.frombuffer(bytes.fromhex("".join(f.ljust(HASHES * DIGITS, "f") for f in side)), ">u4")
             .reshape(len(side), HASHES) for side in (a, b)]
    both = np.sort(np.concatenate(sides, axis=1).astype(np.uint32), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != none)
    first = ~again & (both != none)
    smallest = first.cumsum(axis=1) <= HASHES
    every, common = ((hashes & smallest).sum(axis=1) for hashes in (first, again))
    return np.where(every == 0, 1.0, common / np.maximum(every, 1))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The estimated share of phrases that two fingerprints' texts have in common, 0 to 1.

    Counted are the smallest hashes of both together.  Two empty fingerprints
    are alike (1), an empty one is like no other (0), and null gives null.
    """
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        return pd.Series(common_share(a.fillna("").tolist(), b.fillna("").tolist())).where(known.to_numpy())

    return compare(a, b)
