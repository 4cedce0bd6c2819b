"""Judge URLs by allow and block rules on hosts and path prefixes.

A rule names a host and a path prefix, written together (``example.org/es/``).
It fits a URL when the URL's host is the rule's host or a subdomain of it and
the URL's path starts with the rule's path; the longest fitting rule decides,
and ``block`` wins between rules of one length.

Rule sets may hold millions of entries, so URLs are never compared with rules
one by one.  Each URL is expanded into the host-suffix and path-prefix
expressions that some rule could have, and distinct URLs meet the rules in an
equi-join on the first eight hex digits of the expressions' SHA-256.  The few
rules behind one such prefix come along, and full digests confirm which of
them fit.  Everything stays in built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty when it is null or has no ``://``.

    The host is the text after the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path runs from there up to ``?``, ``#``
    or the end.
    """
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with its ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  Columns
    of ``pages`` with one of the four result names are replaced.  URLs that no
    rule fits, null URLs and texts without ``://`` get a null rule and the
    ``default`` verdict; rules with a null part fit nothing; repeated rows stay
    repeated, and repeated rules count once.

    The expressions to build per URL are the distinct pairs (number of host
    labels, path length) among the rules, of which there are at most 127 times
    the longest rule path, whatever the number of rules.
    """
    known = rules.select("host", "path", "verdict").dropna().distinct()
    shapes = known.select(F.struct(_labels(F.col("host")).alias("labels"),
                                   F.length("path").alias("chars")).alias("shape"))
    shapes = shapes.agg(F.collect_set("shape")).scalar()

    host, path = split_url(F.col("_url"))
    possible = F.filter("_shapes", lambda s: (_labels(F.col("_host")) >= s["labels"]) & (F.length("_path") >= s["chars"]))
    digests = F.transform(possible, lambda s: _digest(F.concat(
        F.call_function("substring_index", F.col("_host"), F.lit("."), -s["labels"]), F.left("_path", s["chars"]))))
    # The digests are worked out before equal URLs are shuffled together, where the URLs are read.
    expressions = (
        pages.select(F.col(url).alias("_url")).dropna().select("_url", host.alias("_host"), path.alias("_path"), shapes.alias("_shapes"))
        .select("_url", digests.alias("_digests")).distinct()
        .select("_url", F.explode("_digests").alias("_digest"))
        .withColumn("_prefix", F.left("_digest", F.lit(8)))
    )
    rule = F.concat("host", "path")
    hashed = known.select(rule.alias("rule"), "verdict", _digest(rule).alias("digest"))
    by_prefix = (hashed.groupBy(F.left("digest", F.lit(8)).alias("_prefix"))
                 .agg(F.collect_list(F.struct("digest", "rule", "verdict")).alias("_rules")))
    fitting = (expressions.join(by_prefix, "_prefix")
               .select("_url", F.inline(F.filter("_rules", lambda r: r["digest"] == F.col("_digest")))))
    decided = (
        fitting.groupBy("_url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("b"), "rule", "verdict"))
             .alias("_best"))
        .withColumn("_hash", F.xxhash64("_url"))
    )
    # Joining on a hash besides the URL makes Spark shuffle both sides, which lets adaptive
    # execution split a URL that a large share of all pages has.
    host, path = split_url(F.col(url))
    judged = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("_page"), F.col(url),
                          host.alias("_page_host"), path.alias("_page_path"))
    keys = (F.xxhash64(F.col(url)) == F.col("_hash")) & (F.col(url) == F.col("_url"))
    return (
        judged.join(decided, keys, "left")
        .select(*[F.col("_page")[c].alias(c) for c in pages.columns
                  if c not in ("host", "path", "rule", "verdict")],
                F.col("_page_host").alias("host"), F.col("_page_path").alias("path"), F.col("_best.rule").alias("rule"),
                F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
    )
