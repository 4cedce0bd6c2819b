"""Shortest edit scripts between two lists of lines."""

from __future__ import annotations

import math
from collections.abc import Iterator


def common_lines(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """A longest common subsequence of two lists, as pairs of places, ascending.

    A row of the table of lengths is one whole number with a bit per old line,
    which is 0 where the length grows, so a new line costs a few operations on
    such numbers.  Every so many rows are kept, and those between them are
    computed again on the way back, which bounds memory.
    """
    at: dict[str, int] = {}
    for i, line in enumerate(old):
        at[line] = at.get(line, 0) | 1 << i
    full = (1 << len(old)) - 1

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            match = row & at.get(line, 0)
            row = ((row + match) | (row - match)) & full
            yield row

    step = math.isqrt(len(new)) + 1
    kept = [full]
    for start in range(0, len(new), step):
        *_, last = rows(kept[-1], new[start:start + step])
        kept.append(last)

    pairs = []
    i = len(old) - 1
    for block in reversed(range(len(kept) - 1)):
        start = block * step
        stretch = [kept[block], *rows(kept[block], new[start:start + step])]
        j = len(stretch) - 1
        while j and i >= 0:
            if stretch[j] >> i & 1:
                i -= 1
            elif not stretch[j - 1] >> i & 1:
                j -= 1
            else:
                j -= 1
                pairs.append((i, start + j))
                i -= 1
    return pairs[::-1]


def changed_blocks(old: list[str], new: list[str]) -> list[dict]:
    """What to replace in ``old`` to get ``new``, with as few lines removed and added as possible.

    Blocks go from top to bottom with a kept line between any two: ``start``
    (the old line, from 1, where the block begins), ``removed`` and ``added``.
    """
    blocks, i, j = [], 0, 0
    for a, b in [*common_lines(old, new), (len(old), len(new))]:
        if a > i or b > j:
            blocks.append({"start": i + 1, "removed": old[i:a], "added": new[j:b]})
        i, j = a + 1, b + 1
    return blocks
