"""Meet a set of queries with all candidates, block by block.

Candidates are cut into blocks of bounded size, and each is shuffled once.
The far fewer queries are sent to every block that they search, where they
follow the candidates in slices, so a task holds one block and one slice.  The
best k per query of all blocks are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def part_sizes(candidates: DataFrame, size: str = "1") -> dict[int, int]:
    """The size of each ``part``, by an expression for a candidate's own size."""
    return {r["part"]: r["n"] for r in candidates.groupBy("part").agg(F.sum(F.expr(size)).alias("n")).collect()}


def best_in_blocks(candidates: DataFrame, queries: DataFrame, score, k: int, score_type: str,
                   sizes: dict[int, int], block_size: int) -> DataFrame:
    """The ``k`` best candidates of every query, as query_id, rank, vec_id and score.

    ``candidates`` has ``id``, ``part`` (of few, numbered from 0) and what
    ``score`` reads; ``queries`` has ``id``, ``parts`` (those to search) and
    the same.  ``sizes`` are those of the parts, and a block holds about
    ``block_size``.  ``score`` takes a block and a slice of queries as pandas
    frames and returns a frame of query_id, vec_id and score with the best k
    per query.  Higher scores rank first and ties go to the smaller id.
    """
    counts = [max(1, math.ceil((sizes.get(p) or 0) / block_size)) for p in range(max(sizes, default=0) + 1)]
    blocks = F.get(F.array(*[F.lit(c) for c in counts]), F.col("part"))
    dealt = candidates.withColumn("asks", F.lit(False)).withColumn(
        "block", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), blocks).cast("int"))
    asked = (queries.withColumn("asks", F.lit(True)).withColumn("part", F.explode("parts")).drop("parts")
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, block = None, []
        for batch in batches:
            for (*at, asks), rows in batch.groupby(["part", "block", "asks"], sort=False):
                if at != place:
                    place, block = at, []
                if not asks:
                    block.append(rows)
                elif block:
                    block = [pd.concat(block, ignore_index=True)] if len(block) > 1 else block
                    yield score(block[0], rows)

    found = (dealt.unionByName(asked).repartition("part", "block").sortWithinPartitions("part", "block", "asks")
             .mapInPandas(search, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
