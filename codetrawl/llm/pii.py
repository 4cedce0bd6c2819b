"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed formats with their checks (card checksums, address ranges, digit
counts) give the base spans.  They miss what is written a little differently,
so wide patterns propose further, overlapping candidates, and boosted trees
judge each by its format and its surroundings.  The trees learn from the
corpus itself.  Positives are the spans that the strict formats confirm, as
they stand and rewritten the way people also write them, where they stand.
Negatives fail a check, belong to another kind, or follow words that announce
some other number.  What is neither teaches nothing.  A candidate is redacted
from the score on at which held-out candidates of its kind are
:data:`PRECISION` pure; a kind without such a score adds nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Candidates of each kind that the trees are fitted on at most.
FIT_CANDIDATES = 5_000
# Share of documents that the candidates for fitting are read from.
FIT_SHARE = 0.1
TREES, DEPTH, RATE = 30, 3, 0.3
PRECISION = 0.98

_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: its later digits can't succeed where that failed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WIDE = {
    "email": re.compile(r"(?<![^\s<>()\",;:])[^\s<>()\",;:@]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![\w])"),
    "card": re.compile(r"(?<![\w])[0-9](?:[ ./-]?[0-9]){11,18}(?![\w])"),
    "phone": re.compile(r"(?<![\w])(?:(?:\+|00)?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ ./-]?[0-9]{3,4}[ ./-]?[0-9]{3,5}(?![\w])"),
}


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def checksum_holds(digits: str) -> bool:
    """The Luhn check of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strict formats, leftmost and without overlap per kind."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        # The name is the run of name characters that ends at the sign.
        start = at
        while start > done and _EMAIL_NAME.match(text, start - 1, start):
            start -= 1
        host = _EMAIL_HOST.match(text, at) if start < at else None
        if host:
            found.append((start, 0, host.end()))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    if any(d in text for d in "0123456789"):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and checksum_holds(d):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


_CUES = (
    re.compile(r"mail|contact|write|@", re.I), re.compile(r"\bip\b|server|host|address", re.I),
    re.compile(r"card|visa|credit|payment|account", re.I), re.compile(r"phone|tel|call|fax|mobile|\+$", re.I),
    re.compile(r"version|license|v$|no\.|page|isbn|token|key|id\b", re.I),
)


def candidates(text: str) -> Iterator[tuple[int, int, int, list[float]]]:
    """(start, kind, end, features) of everything that may be personal data."""
    numeric = any(d in text for d in "0123456789")
    for kind, name in enumerate(KINDS):
        if "@" not in text if name == "email" else not numeric:
            continue
        for m in _WIDE[name].finditer(text):
            s, digits = m[0], _digits(m[0])
            before = text[max(0, m.start() - 24):m.start()]
            parts = [p for p in re.split(r"[^0-9]+", s) if p]
            yield m.start(), kind, m.end(), [
                kind, min(len(s), 60), len(digits), len(parts), max(map(len, parts), default=0),
                min(max((int(p) for p in parts if len(p) < 5), default=0), 999), s.count("."), s.count(" "), s.count("-"),
                "(" in s, bool(digits) and checksum_holds(digits), *(bool(c.search(before)) for c in _CUES),
                sum(not c.isascii() for c in s), s.count(",") + s.count("/")]


def fit_trees(x: np.ndarray, y: np.ndarray) -> tuple[float, list]:
    """Gradient-boosted trees for yes-or-no labels: the starting score and the trees.

    A node is (feature, cut, node if not above, node if above), a leaf a number.
    """
    bias = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    cuts = [(f, float(c)) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 0.98, 24)))]
    above = np.stack([x[:, f] > c for f, c in cuts], 1).astype(np.float32)
    score, trees = np.full(len(y), bias), []

    def grow(rows: np.ndarray, depth: int):
        g, h = gradient[rows], curve[rows]
        if depth:
            right_g, right_h = g @ above[rows], h @ above[rows]
            gain = (right_g ** 2 / (right_h + 1) + (g.sum() - right_g) ** 2 / (h.sum() - right_h + 1)
                    - g.sum() ** 2 / (h.sum() + 1))
            best = int(gain.argmax())
            if gain[best] > 1e-3:
                right = above[rows, best] > 0
                return (*cuts[best], grow(rows[~right], depth - 1), grow(rows[right], depth - 1))
        value = float(RATE * g.sum() / (h.sum() + 1))
        score[rows] += value
        return value

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        gradient, curve = y - chance, chance * (1 - chance)
        trees.append(grow(np.arange(len(y)), DEPTH))
    return bias, trees


def tree_score(model: tuple[float, list], x: list[float]) -> float:
    total, trees = model
    for node in trees:
        while isinstance(node, tuple):
            node = node[3] if x[node[0]] > node[1] else node[2]
        total += node
    return total


def other_formats(kind: int, span: str) -> list[str]:
    """The same address or number as the strict formats don't have it."""
    digits = _digits(span)
    match KINDS[kind]:
        case "email":
            return [re.sub("[aeiou]", "é", span, count=1, flags=re.I)]
        case "ip":
            return [span.replace(".", " . "), span.replace(".", ",")]
        case "card":
            return [sign.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for sign in "./"]
    groups = re.findall("[0-9]+", span)
    national = groups[1:] if len("".join(groups[1:])) >= 9 else groups
    return [span[1:], "00" + span[1:], "00" + " ".join(groups), "-".join(national), " ".join(national),
            f"({national[0]}) {'-'.join(national[1:])}"]


def _other_number(kind: int, span: str, before: str) -> bool:
    """Whether a candidate fails its kind's check, or follows words that announce some other number."""
    digits = _digits(span)
    match KINDS[kind]:
        case "email":
            return False
        case "ip":
            return any(int(part) > 255 for part in re.findall("[0-9]+", span)) or bool(_CUES[-1].search(before))
        case "card":
            return not (14 <= len(digits) <= 19 and checksum_holds(digits))
    return not 9 <= len(digits) <= 15 or bool(_CUES[-1].search(before))


def _covering(start: int, end: int, base: list[tuple[int, int, int]]) -> set[int]:
    """The kinds of base spans that hold more than half of a candidate."""
    return {k for s, k, e in base if 2 * (min(end, e) - max(start, s)) > end - start}


def labelled_candidates(text: str) -> Iterator[list[float]]:
    """Features and label (1 for personal data) of a text's candidates, as far as the strict formats tell."""
    base = None
    for start, kind, end, x in candidates(text):
        base = base_spans(text) if base is None else base
        kinds = _covering(start, end, base)
        if kinds or _other_number(kind, text[start:end], text[max(0, start - 24):start]):
            yield [*map(float, x), float(kind in kinds)]
    for start, kind, end in base or ():
        before, after = text[max(0, start - 40):start], text[end:end + 10]
        for span in other_formats(kind, text[start:end]):
            for s, k, e, x in candidates(before + span + after):
                if k == kind and 2 * (min(e, len(before) + len(span)) - max(s, len(before))) > len(span):
                    yield [*map(float, x), 1.0]


def fit_detector(docs: DataFrame, text_col: str = "text") -> tuple[tuple[float, list] | None, list[float]]:
    """Trees and the score per kind from which a candidate is redacted.

    Reads a share of the documents, and of each kind's candidates there the
    :data:`FIT_CANDIDATES` that a hash of their text puts first, so every run
    learns the same.  Too few of them, or none confirmed, give no trees.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                out = list(labelled_candidates(text or ""))
                order = [xxhash.xxh64_intdigest(f"{i} {text}") >> 1 for i in range(len(out))]
                yield pa.RecordBatch.from_arrays([pa.array([int(r[0]) for r in out], pa.int32()), pa.array(order, pa.int64()),
                                                  pa.array(out, pa.list_(pa.float64()))], ["kind", "place", "row"])

    sample = docs.select(text_col).where(F.pmod(F.xxhash64(text_col), F.lit(1000)) < int(1000 * FIT_SHARE))
    first = F.row_number().over(Window.partitionBy("kind").orderBy("place", "row"))
    rows = (sample.mapInArrow(read, "kind int, place long, row array<double>").withColumn("n", first)
            .where(F.col("n") <= FIT_CANDIDATES).select("row").toArrow()["row"].to_pylist())
    never = [np.inf] * len(KINDS)
    if len(rows) < 50:
        return None, never
    table = np.array(sorted(rows))
    table = table[np.random.default_rng(3).permutation(len(table))]
    x, y, held = table[:, :-1], table[:, -1], np.arange(len(table)) % 4 == 0
    if not 0 < y[~held].sum() < (~held).sum():
        return None, never
    trees = fit_trees(x[~held], y[~held])
    least = []
    for kind in range(len(KINDS)):
        mine = held & (x[:, 0] == kind)
        scores = np.array([tree_score(trees, r) for r in x[mine]])
        order = np.argsort(-scores, kind="stable")
        pure = np.cumsum(y[mine][order]) / np.arange(1, mine.sum() + 1)
        good = np.flatnonzero((pure >= PRECISION) & (np.append(np.diff(scores[order]), -1) < 0))
        least.append(float(scores[order][good[-1]]) if len(good) and y[mine].sum() >= 5 else np.inf)
    return trees, least


def all_spans(text: str, base: list[tuple[int, int, int]], trees: tuple[float, list] | None, least: list[float]) -> list[tuple[int, int, int]]:
    """The base spans, and the candidates that the trees accept where no base span says it all."""
    added = set()
    if trees:
        for start, kind, end, x in candidates(text):
            inside = any(k == kind and s <= start and end <= e for s, k, e in base)
            if not inside and _covering(start, end, base) <= {kind} and tree_score(trees, x) >= least[kind]:
                added.add((start, kind, end))
    return sorted({*base, *added})


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its personal data.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the base spans,
    ``base_sha256`` is the digest of their list, and ``spans`` lists all spans
    as ``kind:start:end`` in code points, end exclusive, by start and kind.
    Null and empty texts have none; repeated rows and null ids are kept.
    """
    detector = docs.sparkSession.sparkContext.broadcast(fit_detector(docs, text_col))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                counts.append([sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))])
                digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
                spans.append(_written(all_spans(text or "", base, *detector.value)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))),
                 pa.array(digests, pa.string()), pa.array(spans, pa.string())], names)

    names = [id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(find, f"`{id_col}` {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
                           + ", base_sha256 string, spans string")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first.  Null texts stay null,
    texts without personal data stay as they are, and so do all other columns.
    """
    detector = docs.sparkSession.sparkContext.broadcast(fit_detector(docs, text_col))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if not t else _cleaned(t, all_spans(t, base_spans(t), *detector.value)))

    return docs.withColumn(text_col, clean(F.col(text_col)))


def _cleaned(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
