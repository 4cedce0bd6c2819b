"""The include graph of notebooks: closure, connected components and cycles.

An include line, after leading spaces and tabs, starts with ``# MAGIC %run ``,
``-- MAGIC %run `` or ``// MAGIC %run ``; its target is the rest of the line
with surrounding white space (CR included) removed.  A target starting with
``./`` is relative to the including notebook's folder.  A target resolves
when it equals an inventory path exactly.

Graph algorithms run as iterated DataFrame joins: breadth-first expansion for
reachability and minimum-label propagation for components.  Each iteration
is a join on the node key plus an anti join against what is already known;
the loop ends when an iteration adds nothing, after as many rounds as the
longest shortest path.  Sources are read once, for their include lines, and
every round is stored once in the session's checkpoint folder, so no round
reads sources or earlier rounds' joins again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.functions.text import folder_of
from codetrawl.session import checkpoint_dir, keep

_INCLUDE = r"(?dm)^[ \t]*(?:# |-- |// )MAGIC %run (.*)$"
_EDGE_SPACE = r"^\s+|\s+$"

# Rounds between reliable checkpoints of the iterated frames.
CHECKPOINT_EVERY = 2


def include_targets(code: Column, path: Column) -> Column:
    """Resolved-path candidates of every include line of a source text."""
    raw = F.regexp_extract_all(code, F.lit(_INCLUDE), 1)
    targets = F.transform(raw, lambda t: F.regexp_replace(t, _EDGE_SPACE, ""))
    return F.transform(
        targets,
        lambda t: F.when(t.startswith("./"),
                         F.concat(folder_of(path), F.lit("/"), F.substring(t, 3, F.length(t))))
        .otherwise(t))


@dataclass
class IncludeGraph:
    """Include lines of the inventory split into resolved edges and misses."""

    edges: DataFrame      # src, dst: distinct resolved includes
    missing: DataFrame    # src, target: distinct unresolved targets
    sources: DataFrame    # src: notebooks with at least one include line


def include_graph(inventory: DataFrame) -> IncludeGraph:
    """The include lines, from one pass over the sources."""
    notebooks = keep(inventory.select(
        "notebook_path", include_targets(F.col("code_content"), F.col("notebook_path")).alias("targets")))
    lines = notebooks.select(F.col("notebook_path").alias("src"), F.explode("targets").alias("target"))
    nodes = notebooks.select(F.col("notebook_path").alias("target"), F.lit(True).alias("known"))
    judged = keep(lines.distinct().join(nodes, "target", "left"))
    edges = judged.filter(F.col("known").isNotNull()).select("src", F.col("target").alias("dst"))
    missing = judged.filter(F.col("known").isNull()).select("src", "target")
    sources = lines.select("src").distinct()
    return IncludeGraph(edges, missing, sources)


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoint every few rounds to keep the lineage of iterated frames short."""
    if round_no % CHECKPOINT_EVERY == 0:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def reachability(edges: DataFrame) -> DataFrame:
    """All (src, node, dist): node reachable from src in dist >= 1 steps, with
    dist the fewest steps.  (src, src) appears only through a cycle."""
    spark = edges.sparkSession
    folder = f"{checkpoint_dir(spark)}/reached-{uuid.uuid4()}"
    steps = keep(edges.select("src", "dst").distinct())
    fresh = steps.select("src", F.col("dst").alias("node"), F.lit(1).alias("dist"))

    def found(first: int, last: int) -> DataFrame:
        """The pairs stored in these rounds."""
        return spark.read.schema(fresh.schema).parquet(*[f"{folder}/{i}" for i in range(first, last + 1)])

    step = 1
    fresh.write.parquet(f"{folder}/1")
    while not found(step, step).isEmpty():
        reached = (found(step, step).select("src", "node").join(steps.withColumnsRenamed({"src": "node", "dst": "next"}), "node")
                   .select("src", F.col("next").alias("node")).distinct())
        step += 1
        (reached.join(found(1, step - 1).select("src", "node"), ["src", "node"], "left_anti")
         .withColumn("dist", F.lit(step)).write.parquet(f"{folder}/{step}"))
    return found(1, step)


def _sorted_set(c: str) -> Column:
    return F.array_sort(F.collect_set(c))


def include_closure(inventory: DataFrame) -> DataFrame:
    """Per notebook with include lines: direct resolved includes, everything
    reachable, every unresolved target of it and of what it reaches, and the
    greatest fewest-steps distance."""
    g = include_graph(inventory)
    reach = reachability(g.edges)
    includes = g.edges.groupBy("src").agg(_sorted_set("dst").alias("includes"))
    reachable = reach.groupBy("src").agg(_sorted_set("node").alias("reachable"),
                                         F.max("dist").alias("depth"))
    # Unresolved targets of the notebook itself and of every notebook it reaches.
    own = g.missing.select("src", "target")
    inherited = (reach.select("src", "node")
                 .join(g.missing.select(F.col("src").alias("node"), "target"), "node", "inner")
                 .select("src", "target"))
    missing = own.unionByName(inherited).groupBy("src").agg(_sorted_set("target").alias("missing"))
    empty = F.array().cast("array<string>")
    return (g.sources.join(includes, "src", "left").join(reachable, "src", "left")
            .join(missing, "src", "left")
            .select(F.col("src").alias("notebook_path"),
                    F.coalesce("includes", empty).alias("includes"),
                    F.coalesce("reachable", empty).alias("reachable"),
                    F.coalesce("missing", empty).alias("missing"),
                    F.coalesce("depth", F.lit(0)).cast("int").alias("depth")))


def include_cycles(inventory: DataFrame) -> DataFrame:
    """Notebooks that reach themselves, with the fewest edges of such a path."""
    edges = _cut(include_graph(inventory).edges.select("src", "dst").distinct(), 0)
    # A notebook that nothing includes, or that includes nothing, lies on no cycle; without
    # those the next ones drop out, until little more than the cycles is left to search.
    before, left = None, edges.count()
    while left != before:
        inner = edges.select("dst").intersect(edges.select("src")).select(F.col("dst").alias("n"))
        edges = _cut(edges.join(inner, F.col("src") == F.col("n"), "left_semi")
                     .join(inner, F.col("dst") == F.col("n"), "left_semi"), 0)
        before, left = left, edges.count()
    reach = reachability(edges)
    return (reach.filter(F.col("src") == F.col("node"))
            .select(F.col("src").alias("notebook_path"), F.col("dist").cast("int").alias("cycle_length")))


def inherited_severity(inventory: DataFrame, results: DataFrame) -> DataFrame:
    """Each notebook's own score, the worst of anything it runs, and who depends on it.

    ``results`` has notebook_path and severity_score for every notebook of the
    inventory.  ``worst_path`` is the notebook itself if nothing it reaches is
    worse, else the smallest path with the worst score.
    """
    reach = reachability(include_graph(inventory).edges).where("src <> node").select("src", "node")
    scores = keep(results.select("notebook_path", F.col("severity_score").alias("own_severity")))
    below = (reach.join(scores.withColumnRenamed("notebook_path", "node"), "node").groupBy("src")
             .agg(F.min(F.struct((-F.col("own_severity")).alias("negated"), "node")).alias("worst")))
    dependents = reach.groupBy("node").agg(F.count("*").alias("dependents"))
    worse = F.coalesce(-F.col("worst.negated") > F.col("own_severity"), F.lit(False))
    return (scores.join(below.withColumnRenamed("src", "notebook_path"), "notebook_path", "left")
            .join(dependents.withColumnRenamed("node", "notebook_path"), "notebook_path", "left")
            .select("notebook_path", "own_severity",
                    F.when(worse, -F.col("worst.negated")).otherwise(F.col("own_severity")).alias("inherited_severity"),
                    F.when(worse, F.col("worst.node")).otherwise(F.col("notebook_path")).alias("worst_path"),
                    F.coalesce("dependents", F.lit(0).cast("bigint")).alias("dependents")))


def include_components(inventory: DataFrame) -> DataFrame:
    """Connected components of the undirected include graph.

    Minimum-label propagation: every node starts with its own path as label
    and repeatedly takes the smallest label among itself and its neighbours,
    and then the label that the notebook of this name has.  So long chains
    shorten exponentially; the loop ends when no label changes.
    """
    edges = include_graph(inventory).edges.filter(F.col("src") != F.col("dst"))
    undirected = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct()
    undirected = _cut(undirected, 0)
    labels = _cut(undirected.select(F.col("a").alias("node")).distinct()
                  .withColumn("label", F.col("node")), 0)
    step = 0
    while True:
        step += 1
        offered = (undirected.join(labels.select(F.col("node").alias("b"), F.col("label").alias("l")),
                                   "b", "inner")
                   .groupBy(F.col("a").alias("node")).agg(F.min("l").alias("offer")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("new_label"),
                           "label"))
        beyond = labels.select(F.col("node").alias("new_label"), F.col("label").alias("beyond"))
        updated = (updated.join(beyond, "new_label", "left")
                   .select("node", F.least("new_label", "beyond").alias("new_label"), "label"))
        updated = _cut(updated, step)
        if updated.filter(F.col("new_label") < F.col("label")).isEmpty():
            break
        labels = updated.select("node", F.col("new_label").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label", "inner").select(
        F.col("node").alias("notebook_path"), F.col("label").alias("component"),
        F.col("component_size").cast("bigint"))
