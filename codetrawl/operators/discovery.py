"""Notebook discovery from a workspace crawl listing.

A crawl lists every object under each scan root.  Roots may nest, so an
object under nested roots is listed once per root; replayed listing pages
repeat rows exactly.  Discovery keeps notebooks of enabled roots only and
counts each (root, path) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.functions.text import is_below, language_or_default, name_filter, name_of
from codetrawl.schemas import OBJECT_TYPES

NOTEBOOK = "NOTEBOOK"


def notebook_rows(workspace_objects: DataFrame) -> DataFrame:
    """Listing rows of notebooks, narrowed to the columns discovery needs."""
    return (workspace_objects
            .filter(F.col("object_type") == NOTEBOOK)
            .select("scan_root_id", "path", "language"))


def notebook_discovery(scan_roots: DataFrame, workspace_objects: DataFrame) -> DataFrame:
    """One row per (enabled root, notebook path).

    Columns: root_id, root_path, notebook_path, notebook_name, language.
    The aggregation on (root, path) is partial before its shuffle, so exact
    repeats and per-root copies collapse map-side.
    """
    roots = (
        scan_roots.filter(F.col("enabled")).select("root_id", "root_path"))
    per_root = (notebook_rows(workspace_objects)
                .groupBy("scan_root_id", "path")
                .agg(F.min(language_or_default(F.col("language"))).alias("language")))
    return (per_root
            .join(roots, per_root.scan_root_id == roots.root_id, "inner")
            .select("root_id", "root_path",
                    F.col("path").alias("notebook_path"),
                    name_of(F.col("path")).alias("notebook_name"),
                    "language"))


def found_per_root(scan_roots: DataFrame, workspace_objects: DataFrame) -> DataFrame:
    """Distinct notebook paths listed per scan root, enabled or not (0 if none)."""
    found = (notebook_rows(workspace_objects)
             .groupBy("scan_root_id")
             .agg(F.count_distinct("path").alias("found")))
    roots = scan_roots.select("root_id", "root_path", "enabled")
    return (roots
            .join(found, roots.root_id == found.scan_root_id, "left")
            .select("root_id", "root_path", "enabled",
                    F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found")))


def discovered_paths(discovery: DataFrame) -> DataFrame:
    """Distinct notebook paths of a discovery, with name and language."""
    return (discovery.groupBy("notebook_path")
            .agg(F.min("notebook_name").alias("notebook_name"),
                 F.min("language").alias("language")))


def filter_by_name(paths: DataFrame, include: str | None = None,
                   exclude: str | None = None, name_col: str = "notebook_name") -> DataFrame:
    """Keep rows whose notebook name passes the include/exclude filter."""
    return paths.filter(name_filter(F.col(name_col), include, exclude))


def candidate_notebooks(scan_roots: DataFrame, workspace_objects: DataFrame,
                        include: str | None = None, exclude: str | None = None) -> DataFrame:
    """Distinct in-scope notebook paths passing the name filter."""
    return filter_by_name(discovered_paths(notebook_discovery(scan_roots, workspace_objects)),
                          include, exclude)


def validate_listing(scan_roots: DataFrame, workspace_objects: DataFrame) -> DataFrame:
    """Every listing row with the first failing check as ``outcome``.

    Checks, in order: repeat, unknown_root, disabled_root, outside_root,
    not_in_dir, unknown_type, no_language; rows passing all are 'valid'.

    Exact copies are found by numbering the rows of each group of identical
    rows; the group key is the whole row, so the shuffle is spread over all
    distinct rows and a replayed page never forms a hot key.
    """
    cols = workspace_objects.columns
    copies = (workspace_objects
              .groupBy(*cols)
              .agg(F.count(F.lit(1)).alias("_copies")))
    # One copy of each group passes; the others are 'repeat'.  Expand the
    # extra copies back to rows with a sequence, which keeps the row count.
    rows = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    roots = scan_roots.select("root_id", "root_path", "enabled")
    joined = rows.join(roots, rows.scan_root_id == roots.root_id, "left")
    name = name_of(F.col("path"))
    outcome = (
        F.when(F.col("_copy") > 1, F.lit("repeat"))
        .when(F.col("root_id").isNull(), F.lit("unknown_root"))
        .when(~F.coalesce(F.col("enabled"), F.lit(False)), F.lit("disabled_root"))
        .when(~F.coalesce(is_below(F.col("path"), F.col("root_path")), F.lit(False)),
              F.lit("outside_root"))
        .when(~F.coalesce(
            (F.col("path") == F.concat(F.col("listed_dir"), F.lit("/"), name))
            & (F.length(name) > 0), F.lit(False)), F.lit("not_in_dir"))
        .when(~F.coalesce(F.col("object_type").isin(*OBJECT_TYPES), F.lit(False)),
              F.lit("unknown_type"))
        .when((F.col("object_type") == NOTEBOOK)
              & F.coalesce(F.col("language") == "", F.col("language").isNull()),
              F.lit("no_language"))
        .otherwise(F.lit("valid"))
    )
    return joined.select(*cols, outcome.alias("outcome"))


def listing_validation(scan_roots: DataFrame, workspace_objects: DataFrame) -> DataFrame:
    """Count listing rows per validation outcome (outcome, rows)."""
    return (validate_listing(scan_roots, workspace_objects)
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")))
