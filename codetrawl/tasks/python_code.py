"""Read the structure of Python notebooks without running or compiling them.

The lexer knows comments, strings, names and brackets, which is enough to find
method calls and assignments, and never refuses a text: an unclosed string
ends with its line, an unclosed triple-quoted one with the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""(?P<skip>[ \t\f]+|\\(?:\r\n|\n|\r)|\#[^\r\n]*)
      | (?P<string>\"{3}(?:\\.|[^\\])*?(?:\"{3}|\\?\Z) | '{3}(?:\\.|[^\\])*?(?:'{3}|\\?\Z)
          | "(?:\\(?:\r\n|.)|[^\\"\r\n])*"? | '(?:\\(?:\r\n|.)|[^\\'\r\n])*'?)
      | (?P<number>\d(?:\w|\.(?=\d))*)
      | (?P<name>\w+)
      | (?P<line>\r\n|\n|\r)
      | (?P<sign>==|!=|<=|>=|:=|[-+*/%&|^@]=|.)""", re.S | re.X)

# Methods that bring a DataFrame's rows to the driver or multiply them, by issue category.
SITES = {"collect": "COLLECT_ANTIPATTERN", "toPandas": "TOPANDAS_ANTIPATTERN", "crossJoin": "CROSS_JOIN"}


@dataclass
class Token:
    kind: str
    text: str
    at: int


def tokens(code: str) -> Iterator[Token]:
    """Strings, numbers, names, signs and the line ends between statements.

    Line ends within brackets are left out, as they end no statement.
    """
    depth = 0
    for match in _TOKEN.finditer(code):
        kind, text = match.lastgroup, match.group()
        if kind == "skip" or (kind == "line" and depth):
            continue
        depth = max(0, depth + (text in tuple("([{")) - (text in tuple(")]}"))) if kind == "sign" else depth
        yield Token(kind, text, match.start())


def method_calls(code: str) -> Iterator[tuple[str, int, bool]]:
    """Each method call in text order: its name, where that stands, and whether the same chain calls limit before.

    Calls within a chain's brackets belong to chains of their own.
    """
    found = [*tokens(code), Token("line", "", len(code))]
    limited = [False]  # of the chain in progress, per open bracket
    operand = False  # whether the last token can be followed by a call or a dot
    for n, token in enumerate(found[:-1]):
        text, after = token.text, found[n + 1].text
        if token.kind == "name" and n and found[n - 1].text == "." and found[n - 1].kind == "sign":
            if after == "(":
                yield text, token.at, limited[-1]
                limited[-1] |= text == "limit"
            operand = True
        elif token.kind in ("name", "string", "number"):
            limited[-1], operand = False, True
        elif text in ("(", "[", "{"):
            if not operand:
                limited[-1] = False
            limited.append(False)
            operand = False
        elif text in (")", "]", "}"):
            if len(limited) > 1:
                limited.pop()
            operand = True
        elif text != ".":
            limited[-1] = operand = False


def antipattern_sites(code: str) -> list[dict]:
    """The calls of :data:`SITES`: position (from 1), line, category and limited."""
    sites, line, counted = [], 1, 0
    for name, at, limited in method_calls(code):
        if name in SITES:
            line, counted = line + code.count("\n", counted, at), at
            sites.append({"position": len(sites) + 1, "line": line, "category": SITES[name], "limited": limited})
    return sites


# ------------------------------------------------------------ reuse of DataFrames
# Methods that compute a whole DataFrame, those that only need some of its rows, and those that keep what was computed.
ACTIONS = {"count", "collect", "show", "toPandas", "foreach", "foreachPartition", "save", "saveAsTable", "insertInto",
           "toLocalIterator", "display"}
FEW_ROWS = {"limit", "take", "head", "first", "isEmpty"}
KEEPS = {"cache", "persist", "checkpoint", "localCheckpoint"}
# Actions that no other object is likely to have.
OWN_ACTIONS = {"show", "toPandas", "collect"}
# Actions of a writer, which make a DataFrame when a reader has them.
FORMATS = {"parquet", "json", "csv", "orc"}
KEEPS = {"cache", "persist", "checkpoint", "localCheckpoint"}
# What a chain that makes a DataFrame begins with, and what it then asks for.
SESSIONS = {"spark", "sqlContext"}
READS = {"read", "table", "sql", "range", "createDataFrame"}


@dataclass
class Frame:
    """One assignment of a DataFrame to a name, or the first use of one that comes from elsewhere."""

    name: str
    line: int
    sources: list[Frame] = field(default_factory=list)
    kept: bool = False
    action_lines: list[int] = field(default_factory=list)


def _statements(code: str) -> Iterator[list[Token]]:
    statement: list[Token] = []
    depth = 0
    for token in tokens(code):
        if token.kind == "sign":
            depth = max(0, depth + (token.text in tuple("([{")) - (token.text in tuple(")]}")))
        if token.kind == "line" or (token.text == ";" and not depth):
            yield statement
            statement = []
        else:
            statement.append(token)
    yield statement


def _is_computed(after: list[str]) -> bool:
    """Whether what follows a name is a call that only DataFrames have; lists and strings count something."""
    dot, method, *call = after
    return dot == "." and (call == ["(", ")"] if method == "count" else method in OWN_ACTIONS and call[0] == "(")


def frames(code: str) -> list[Frame]:
    """Every DataFrame with a name in the code, with what it is made of and where it is computed.

    A name without an assignment, such as one from an included notebook, is
    taken for a DataFrame once it is computed like one.  A name stands for its latest assignment above.  Branches, loops and
    functions are read as if each line ran once, in order.
    """
    current: dict[str, Frame] = {}
    made: list[Frame] = []
    for statement in _statements(code):
        if not statement:
            continue
        texts = [t.text if t.kind != "string" else "" for t in statement] + [""] * 4
        line = code.count("\n", 0, statement[0].at) + 1
        target = texts[0] if texts[1] == "=" and statement[0].kind == "name" else None
        names = [n for n, t in enumerate(statement) if t.kind == "name" and texts[n + 1] != "="]
        members = {texts[n] for n in names if n and texts[n - 1] == "."}
        called = {texts[n] for n in names if texts[n + 1] == "("}
        objects = [n for n in names if not n or texts[n - 1] != "."]
        computes = called & (ACTIONS if "read" in members else ACTIONS | FORMATS)
        for n in objects if computes else ():
            if texts[n] not in current and _is_computed(texts[n + 1:n + 5]):
                current[texts[n]] = Frame(texts[n], line)
                made.append(current[texts[n]])
        used = [current[texts[n]] for n in objects if texts[n] in current]

        if computes:
            for frame in () if called & FEW_ROWS else used:
                frame.action_lines.append(line)
        elif target and (used or (members & READS and SESSIONS & {texts[n] for n in objects})):
            current[target] = Frame(target, line, used, bool(called & KEEPS))
            made.append(current[target])
            continue
        elif called & KEEPS:
            for frame in used:
                frame.kept = True
        if target:
            current.pop(target, None)
    return made


def uncached_reuse(code: str) -> list[dict]:
    """DataFrames that are computed more than once and kept nowhere: name, line, times and action_lines.

    A DataFrame is computed for each of its own actions, for each time that one
    made from it is computed, and once for one made from it that is kept.  Of
    a chain that only passes through, just the last is named, as keeping it
    saves the most.
    """
    made = frames(code)
    users: dict[int, list[Frame]] = defaultdict(list)
    for frame in made:
        for source in frame.sources:
            users[id(source)].append(frame)
    times: dict[int, int] = {}
    lines: dict[int, list[int]] = {}
    found = []
    for frame in reversed(made):  # what a frame is used for comes after it
        of_users = [(min(times[id(u)], 1) if u.kept else times[id(u)]) for u in users[id(frame)]]
        times[id(frame)] = len(frame.action_lines) + sum(of_users)
        lines[id(frame)] = sorted({*frame.action_lines, *(n for u in users[id(frame)] for n in lines[id(u)])})
        branches = len(frame.action_lines) + sum(n > 0 for n in of_users)
        if times[id(frame)] > 1 and branches > 1 and not frame.kept:
            found.append({"dataframe": frame.name, "line": frame.line, "times_computed": times[id(frame)],
                          "action_lines": lines[id(frame)]})
    return found[::-1]
