"""A plain-Python statement of the reply rules, used to check the Spark parser.

It favours clarity over speed and runs only in tests, on collected rows.
"""

from __future__ import annotations

import json
import math
import re

_MISSING = object()
_INT = re.compile(r"[+-]?[0-9]+")
_WS = " \t\n\r\x0b\x0c"
INT_MAX = 2**31 - 1


class _Reject(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def _failure(outcome):
    return {"success": False, "outcome": outcome, "severity_score": 0,
            "estimated_impact": "unknown", "issue_categories": [],
            "reasoning": "Analysis failed", "optimized_code": ""}


def _severity(value):
    if value is _MISSING:
        return 0
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value if abs(value) <= INT_MAX else None
    if isinstance(value, float):
        if not math.isfinite(value) or abs(value) >= 2**31:
            return None
        return math.trunc(value)
    if isinstance(value, str):
        text = value.strip(_WS)
        if _INT.fullmatch(text):
            n = int(text)
            return n if abs(n) <= INT_MAX else None
    return None


def _text_ok(value):
    return value is _MISSING or value is None or isinstance(value, str)


def parse(reply, finish_reason=None):
    if reply is None:
        return _failure("transport_error")
    first, last = reply.find("{"), reply.rfind("}")
    if first < 0 or last < first:
        return _failure("no_json")
    try:
        obj = json.loads(reply[first:last + 1], object_pairs_hook=_no_duplicates,
                         parse_constant=_no_constants)
    except ValueError:
        return _failure("cut_off" if finish_reason == "length" else "bad_json")
    issues = obj.get("issues", _MISSING)
    if issues is _MISSING:
        issues = []
    elif not (isinstance(issues, list) and all(isinstance(i, dict) for i in issues)):
        return _failure("bad_issues")
    severities = [_severity(i.get("severity", _MISSING)) for i in issues]
    if any(s is None for s in severities):
        return _failure("bad_severity")
    if not all(_text_ok(i.get("category", _MISSING)) for i in issues):
        return _failure("bad_field")
    if not all(_text_ok(obj.get(k, _MISSING))
               for k in ("estimated_impact", "reasoning", "optimized_code")):
        return _failure("bad_field")
    return {
        "success": True, "outcome": "ok",
        "severity_score": max([0, *severities]),
        "estimated_impact": obj.get("estimated_impact", "medium"),
        "issue_categories": [i.get("category", "OTHER") for i in issues],
        "reasoning": obj.get("reasoning", ""),
        "optimized_code": obj.get("optimized_code", ""),
    }
