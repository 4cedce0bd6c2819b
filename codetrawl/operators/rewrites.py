"""What becomes of the notebooks that the model has rewritten.

A rewrite is judged against what the prompt demands (complete, clean code)
and against its original, before owners get to see it.  Differences between
the two are shortest edit scripts over lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.operators.includes import include_targets
from codetrawl.sources.files import write_sources
from codetrawl.tasks.lines import changed_blocks

READY = "ready"


def judge_rewrites(inventory: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each reviewed notebook's rewrite and whether it can be published.

    ``reviews`` has notebook_path, call_id and optimized_code, made of the
    notebook's current source; rows without a call are left out.  ``outcome``
    is the first that applies:

    * 'missing': the rewrite is null or holds nothing but blanks, tabs and line breaks;
    * 'unchanged': it is the original, character by character;
    * 'fenced': a line begins with three backticks, so the code is still wrapped in a reply's markup;
    * 'lost_include': it no longer includes a notebook that the original includes;
    * 'ready'.

    Returns notebook_path, language, call_id, outcome and optimized_code.
    """
    rewrite, original, path = F.col("optimized_code"), F.col("code_content"), F.col("notebook_path")
    lost = F.array_except(include_targets(original, path), include_targets(rewrite, path))
    outcome = (
        F.when(rewrite.isNull() | rewrite.rlike(r"\A[ \t\r\n]*\z"), "missing")
        .when(rewrite == original, "unchanged")
        .when(rewrite.rlike(r"(?dm)^[ \t]*```"), "fenced")
        .when(F.size(lost) > 0, "lost_include")
        .otherwise(READY))
    reviewed = reviews.where("call_id IS NOT NULL").select("notebook_path", "call_id", "optimized_code")
    return (reviewed.join(inventory.select("notebook_path", "language", "code_content"), "notebook_path")
            .select("notebook_path", "language", "call_id", outcome.alias("outcome"), "optimized_code"))


def rewrite_diff(inventory: DataFrame, reviews: DataFrame) -> DataFrame:
    """The fewest lines to remove and add that turn each original into its rewrite.

    One row per notebook whose rewrite isn't empty: notebook_path, call_id,
    removed_lines, added_lines and ``changes``, the changed blocks from top to
    bottom.  A block has ``start`` (the original's line, from 1, where it
    begins), ``removed`` and ``added``.  Lines are what lies between line
    feeds, and equal only if every character is.
    """
    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, call_id, old, new in zip(*(batch[c] for c in batch.columns)):
                blocks = changed_blocks(old.split("\n"), new.split("\n"))
                yield pd.DataFrame({
                    "notebook_path": [path], "call_id": [call_id],
                    "removed_lines": [sum(len(b["removed"]) for b in blocks)],
                    "added_lines": [sum(len(b["added"]) for b in blocks)], "changes": [blocks]})

    pairs = reviews.where("optimized_code <> ''").join(inventory, "notebook_path").select(
        "notebook_path", "call_id", "code_content", reviews.optimized_code)
    return pairs.mapInPandas(differ, "notebook_path string, call_id bigint, removed_lines int, added_lines int, "
                                     "changes array<struct<start: int, removed: array<string>, added: array<string>>>")


def publish_rewrites(judged: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`judge_rewrites` below ``folder``, and return them from there.

    ``folder``/files gets one source file per ready rewrite, ``folder``/index
    the file of each notebook, and ``folder``/judged all rewrites by outcome,
    so rejected ones are kept for a look.
    """
    spark = judged.sparkSession
    judged.write.partitionBy("outcome").parquet(f"{folder}/judged")
    stored = spark.read.schema(judged.schema).parquet(f"{folder}/judged")
    ready = stored.where(F.col("outcome") == READY).withColumnRenamed("optimized_code", "code_content")
    write_sources(ready, f"{folder}/files").write.parquet(f"{folder}/index")
    return stored
