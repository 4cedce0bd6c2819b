"""Offline anti-pattern detection with text rules instead of a model.

The rules are heuristics of this library: each fires on a regular
expression, may be suppressed by another, and yields at most one issue.  They
can match comments or unrelated calls and know nothing about table sizes, so
they are a cheap first pass, not a replacement for a review.  The output has
the same analysis shape as a parsed model reply, so every report works on it.

Everything runs as JVM regular expressions over the whole source text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.functions.text import severity_band


@dataclass(frozen=True)
class Rule:
    category: str
    severity: int
    fires: str
    unless: str | None = None
    min_count: int = 1


# Built-in rules, in the order their issues are reported.
DEFAULT_RULES = [
    Rule("COLLECT_ANTIPATTERN", 8, r"\.collect\(\s*\)"),
    Rule("TOPANDAS_ANTIPATTERN", 8, r"\.toPandas\(\s*\)"),
    Rule("PYTHON_UDF", 6, r"(?<![\w.])udf\s*\(|@(?:\w+\.)?udf\b|\.udf\.register\("),
    Rule("MISSING_BROADCAST", 5, r"\.join\(", unless=r"(?i)broadcast"),
    Rule("SELECT_STAR", 3, r"(?i)select\s+\*"),
    Rule("NO_PARTITION_FILTER", 5, r"spark\.(?:table|read)\b",
         unless=r"\.(?:filter|where)\(|(?i:\bwhere\b)"),
    Rule("MISSING_CACHE", 4, r"\.(?:count|show)\(", unless=r"\.(?:cache|persist)\(", min_count=2),
    Rule("CROSS_JOIN", 9, r"\.crossJoin\(|(?i:cross\s+join)"),
]


def _fires(code: Column, rule: Rule) -> Column:
    hit = (F.regexp_count(code, F.lit(rule.fires)) >= rule.min_count) if rule.min_count > 1 \
        else code.rlike(rule.fires)
    if rule.unless:
        hit = hit & ~code.rlike(rule.unless)
    return hit


def detect_issues(inventory: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Analysis per notebook from text rules.

    Columns: notebook_path, success, severity_score, estimated_impact,
    issue_categories, reasoning, optimized_code.
    """
    rules = rules or DEFAULT_RULES
    code = F.col("code_content")
    hits = F.array(*[F.when(_fires(code, r), F.struct(F.lit(r.category).alias("category"),
                                                      F.lit(r.severity).alias("severity")))
                     for r in rules])
    found = inventory.select("notebook_path", F.filter(hits, lambda h: h.isNotNull()).alias("_hits"))
    categories = F.transform("_hits", lambda h: h["category"])
    score = F.coalesce(F.array_max(F.transform("_hits", lambda h: h["severity"])), F.lit(0))
    reasoning = F.when(F.size("_hits") == 0, F.lit("No rule matched."))\
        .otherwise(F.concat(F.lit("Rules matched: "), F.array_join(categories, ", "), F.lit(".")))
    return found.select(
        "notebook_path",
        F.lit(True).alias("success"),
        score.cast("int").alias("severity_score"),
        severity_band(score).alias("estimated_impact"),
        categories.alias("issue_categories"),
        reasoning.alias("reasoning"),
        F.lit("").alias("optimized_code"))


def rule_model_agreement(rule_findings: DataFrame, analyses: DataFrame) -> DataFrame:
    """Per category, how the offline rules compare with model reviews.

    Over notebooks with a successful review: ``both`` (rule and review name
    the category), ``rule_only``, ``model_only``, and the rule's precision
    and recall against the review.  Pairs are formed inside each notebook's
    own category sets, so no notebook is compared with another.
    """
    reviewed = analyses.filter(F.col("success")).select(
        "notebook_path",
        F.array_distinct(F.filter("issue_categories", lambda c: c.isNotNull())).alias("model"))
    rules_set = rule_findings.select("notebook_path", F.col("issue_categories").alias("rule"))
    joined = reviewed.join(rules_set, "notebook_path", "inner")
    tagged = joined.select(F.explode(F.array_union("model", "rule")).alias("category"),
                           "model", "rule")
    in_model = F.array_contains("model", F.col("category"))
    in_rule = F.array_contains("rule", F.col("category"))
    agg = tagged.groupBy("category").agg(
        F.count_if(in_model & in_rule).alias("both"),
        F.count_if(in_rule & ~in_model).alias("rule_only"),
        F.count_if(in_model & ~in_rule).alias("model_only"))
    both = F.col("both")
    return agg.select(
        "category", "both", "rule_only", "model_only",
        F.when(both + F.col("rule_only") > 0, both / (both + F.col("rule_only"))).alias("precision"),
        F.when(both + F.col("model_only") > 0, both / (both + F.col("model_only"))).alias("recall"))
