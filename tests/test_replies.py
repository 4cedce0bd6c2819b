"""The Spark reply parser agrees with the plain-Python statement of the rules."""

from __future__ import annotations

import pytest

from codetrawl.functions.replies import PARSE_FIELDS, with_parsed_reply
from codetrawl.operators import analysis
from codetrawl.sources.tables import read_table
from tests import reply_model

# Replies below are made up for the test; they imitate what a model returns.
CASES = [
    ("{}", None),
    ('{"issues": []}', None),
    ('Here you go:\n```json\n{"issues": [{"category": "COLLECT_ANTIPATTERN", "severity": 8}]}\n```', None),
    ("no json at all", None),
    ("", None),
    (None, None),
    ('{"issues": [{"category": "X", "severity": 3}', "length"),
    ('{"issues": [{"category": "X", "severity": 3}', None),
    ("{'issues': []}", None),
    ('{"reasoning": "a\nb"}', None),
    ('{"a": 1} {"b": 2}', None),
    ('{"a": 1} and then } more', None),
    ('{"a": 1}] junk [{"b": 2}', None),
    ('{"a": 1}, 1] [{}', None),
    ('{"issues": null}', None),
    ('{"issues": [3]}', None),
    ('{"issues": {}}', None),
    ('{"issues": ""}', None),
    ('{"issues": [{"severity": null}]}', None),
    ('{"issues": [{"severity": "7.5"}]}', None),
    ('{"issues": [{"severity": [1]}]}', None),
    ('{"issues": [{"severity": true}]}', None),
    ('{"issues": [{"severity": " 7 "}]}', None),
    ('{"issues": [{"severity": -2}]}', None),
    ('{"issues": [{"severity": 15}]}', None),
    ('{"issues": [{"severity": 7.5}]}', None),
    ('{"issues": [{"severity": -7.5}]}', None),
    ('{"issues": [{"severity": 1e1}]}', None),
    ('{"issues": [{"severity": "high"}]}', None),
    ('{"issues": [{"severity": 99999999999}]}', None),
    ('{"issues": [{"category": null, "severity": 4}]}', None),
    ('{"issues": [{"category": 5, "severity": 4}]}', None),
    ('{"issues": [{"category": " select_star ", "severity": 2}, {"severity": 1}]}', None),
    ('{"issues": [{"category": "A", "severity": 7}, {"category": "A", "severity": 9}]}', None),
    ('{"estimated_impact": null}', None),
    ('{"estimated_impact": 3}', None),
    ('{"reasoning": null, "optimized_code": null}', None),
    ('{"optimized_code": ["x"]}', None),
    ('{"a": 1, "a": 2}', None),
    ('{"a": NaN}', None),
    ('{"a": Infinity}', None),
    ('{"issues": [{"severity": 1e400}]}', None),
    ('} backwards {', None),
    ('{"nested": {"x": [1, {"y": "}"}]}, "issues": [{"severity": "+3"}]}', None),
    ('{"issues": [{"severity": 5}], "estimated_impact": "High", "reasoning": "r", "optimized_code": "c"}', None),
]


def _spark_parse(spark, rows):
    df = spark.createDataFrame(list(enumerate(rows)), "i int, pair struct<reply string, finish string>")
    df = df.select("i", "pair.reply", "pair.finish")
    parsed = with_parsed_reply(df, "reply", "finish")
    return {r["i"]: {k: r[k] for k in PARSE_FIELDS} for r in parsed.collect()}


def _expected(reply, finish):
    e = reply_model.parse(reply, finish)
    return {k: e[k] for k in PARSE_FIELDS}


def test_edge_cases(spark):
    got = _spark_parse(spark, CASES)
    for i, (reply, finish) in enumerate(CASES):
        assert got[i] == _expected(reply, finish), reply


@pytest.mark.parametrize("reply,expected_score,expected_success", [
    ('{"issues": [{"severity": " 7 "}]}', 7, True),
    ('{"issues": [{"severity": -2}]}', 0, True),
    ('{"issues": [{"severity": 15}]}', 15, True),
    ('{"issues": [{"severity": 7.5}]}', 7, True),
    ('{"issues": [{"severity": "7.5"}]}', 0, False),
    ('{"a": 1} {"b": 2}', 0, False),
])
def test_scores(spark, reply, expected_score, expected_success):
    got = _spark_parse(spark, [(reply, None)])[0]
    assert got["severity_score"] == expected_score
    assert got["success"] is expected_success


def test_missing_versus_null(spark):
    got = _spark_parse(spark, [('{"estimated_impact": null}', None), ("{}", None)])
    assert got[0]["success"] and got[0]["estimated_impact"] is None
    assert got[1]["estimated_impact"] == "medium" and got[1]["reasoning"] == ""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_recorded_reply(spark, request, folder):
    """Brute force: every recorded reply parses as the Python rules say."""
    path = request.getfixturevalue(folder)
    replies = read_table(spark, path, "model_replies")
    parsed = analysis.parse_replies(replies).select("call_id", *PARSE_FIELDS)
    got = {r["call_id"]: {k: r[k] for k in PARSE_FIELDS} for r in parsed.collect()}
    for r in replies.select("call_id", "reply", "finish_reason").collect():
        assert got[r["call_id"]] == _expected(r["reply"], r["finish_reason"]), r["call_id"]
