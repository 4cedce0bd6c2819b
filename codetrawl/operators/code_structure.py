"""Anti-patterns found in the structure of Python notebooks, with the lines they stand on.

Comments and strings never count, and what is judged is the single call or
DataFrame, not the whole file.  Each notebook is read by itself, in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.tasks import python_code


def _read_python(inventory: DataFrame, read: Callable[[str], list[dict]], columns: str) -> DataFrame:
    """The rows that ``read`` finds in each Python notebook, after its path."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"notebook_path": batch["notebook_path"], "found": batch["code_content"].map(read)})

    python = inventory.where("language = 'python'").select("notebook_path", "code_content")
    return (python.mapInPandas(find, f"notebook_path string, found array<struct<{columns}>>")
            .select("notebook_path", F.inline("found")))


def antipattern_sites(inventory: DataFrame) -> DataFrame:
    """Every call that brings a DataFrame to the driver or cross joins.

    notebook_path, position (from 1, in text order), line, category and
    ``limited``: whether the same chain calls ``limit`` before.
    """
    return _read_python(inventory, python_code.antipattern_sites,
                        "position: int, line: int, category: string, limited: boolean")


def uncached_reuse(inventory: DataFrame) -> DataFrame:
    """DataFrames that a notebook computes more than once without keeping them.

    notebook_path, dataframe (its name), line (where it is assigned),
    times_computed and action_lines (what computes it).
    """
    return _read_python(inventory, python_code.uncached_reuse,
                        "dataframe: string, line: int, times_computed: int, action_lines: array<int>")


def structural_findings(inventory: DataFrame) -> DataFrame:
    """The categories that a notebook's structure gives, in the shape that reviews are compared in.

    notebook_path and issue_categories, for every Python notebook; a call
    behind a ``limit`` is no issue.
    """
    sites = antipattern_sites(inventory).where("NOT limited").select("notebook_path", "category")
    reuse = uncached_reuse(inventory).select("notebook_path", F.lit("MISSING_CACHE").alias("category"))
    found = sites.union(reuse).groupBy("notebook_path").agg(F.collect_set("category").alias("found"))
    return (inventory.where("language = 'python'").select("notebook_path").join(found, "notebook_path", "left")
            .select("notebook_path", F.coalesce("found", F.array().cast("array<string>")).alias("issue_categories")))
