import hashlib
import random
import re

from codetrawl.llm import pii

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checked(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    return sorted((m.start(), k, m.end()) for k, name in enumerate(pii.KINDS)
                  for m in re.finditer(STRICT[name], text) if checked(name, m[0]))


# All addresses and numbers are made up for the tests.
def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "x@y.z", ".", "1", "42", "255", "256", "-", " ", "+1", "(", ")", "4111 1111 1111 1111",
             "+1 (415) 555-0199", "10.0.0.1", "007.1.2.3", "é", "%", "9807915762804490", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert pii.base_spans(text) == plain(text), text


def test_long_runs_are_read_in_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 150_000, "+1" * 100_000, "1 " * 150_000, "0" * 300_000 + ".1.1.1"):
        pii.all_spans(text, pii.base_spans(text), None, [])
        list(pii.candidates(text))


def _corpus(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        n = "".join(rng.choices("0123456789", k=16))
        rows.append((i, rng.choice([
            f"call +1 ({n[:3]}) 555-{n[3:7]} today", f"write to jo{n[:2]}@mail.example.com now", f"order {n} shipped",
            f"version {n[0]}.{n[1]} of {n[2:6]}", f"host 10.{n[0]}.{n[1]}.7 is down", f"chapter {n[:3]} page {n[3:5]}"])))
    rows += [(9000, None), (9001, ""), (None, "ring +44 20 7946 0958"), (9002, "mail zoë.x@mail.example.com please"), (9002, "none")]
    return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, spans string")


def test_all_documents_are_reported_and_base_spans_stay(spark, monkeypatch):
    monkeypatch.setattr(pii, "FIT_SHARE", 1.0)
    docs = _corpus(spark)
    texts = sorted((str(r.doc_id), hashlib.sha256(",".join(f"{pii.KINDS[k]}:{s}:{e}" for s, k, e in plain(r.text or "")).encode())
                    .hexdigest()) for r in docs.collect())
    got = pii.find_personal_data(docs).collect()
    assert sorted((str(r.doc_id), r.base_sha256) for r in got) == texts
    assert {r.spans for r in got if r.doc_id == 9002} == {"email:5:27,email:8:27", ""}
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in got:
        if r.doc_id is not None and r.doc_id < 3000:
            assert bool(r.spans) == bool(plain(text[r.doc_id])), (text[r.doc_id], r.spans)


def test_trees_extend_the_strict_formats(spark, monkeypatch):
    monkeypatch.setattr(pii, "FIT_SHARE", 1.0)
    detector = pii.fit_detector(_corpus(spark).union(spark.createDataFrame(
        [(i, f"paid with 4111 1111 1111 1111, ticket {i * 7919 % 10 ** 9:012}", "") for i in range(400)])))
    assert detector == pii.fit_detector(_corpus(spark).union(spark.createDataFrame(
        [(i, f"paid with 4111 1111 1111 1111, ticket {i * 7919 % 10 ** 9:012}", "") for i in range(400)])).repartition(5))
    rng = random.Random(9)
    found, clean = {}, 0
    number = lambda n: "".join(rng.choices("123456789", k=n))
    for _ in range(200):
        planted = {
            "phone": rng.choice([f"({number(3)}) 555-{number(4)}", f"{number(3)}-555-{number(4)}", f"001 {number(3)} 555 {number(4)}"]),
            "card": rng.choice(["4111.1111.1111.1111", "5500/0000/0000/0004"]),
            "email": f"zoë.{number(2)}@mail.example.com"}
        for kind, value in planted.items():
            text = f"{rng.choice(['please use', 'call or pay with', 'new:', 'it was'])} {value} from now on"
            spans = pii.all_spans(text, pii.base_spans(text), *detector)
            found.setdefault(kind, []).append(any(pii.KINDS[k] == kind and text[s:e] == value for s, k, e in spans))
        text = f"version {number(1)}.{number(1)} of chapter {number(2)}, page {number(3)}, order {number(7)}, in {number(2)} of 1999 cases"
        clean += not pii.all_spans(text, pii.base_spans(text), *detector)
    assert all(sum(hits) >= 0.8 * len(hits) for hits in found.values()), {k: sum(h) for k, h in found.items()}
    assert clean == 200


def test_redaction_replaces_spans_only(spark):
    docs = _corpus(spark)
    got = {(r.doc_id, r.spans): r.text for r in pii.redact(docs).where("doc_id >= 9000 or doc_id is null").collect()}
    assert got[None, "mine"] == "ring [PHONE]" and got[9000, "mine"] is None and got[9001, "mine"] == ""
    assert pii.redact(docs.limit(0)).count() == 0 and pii.find_personal_data(docs.limit(0)).count() == 0
