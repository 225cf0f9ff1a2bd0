"""Personal data against the written rules in Python, and identifiers found by context.
All addresses, numbers and names are made up for the tests."""

import re

from cairn.llm.personal_data import document_personal_data, find_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SCHEMA = "doc_id bigint, text string, base string, _doc int"


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def by_rule(text):
    spans = []
    for order, (kind, form) in enumerate((("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE))):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(spans))


ODD = [
    None, "", "a@b.co_x@d.ef", "ü a.b@c.d.e. x@y", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255", "4111 1111 1111 1111 or 4111-1111-1111-1112",
    "+1 (415) 555-0100, +123 +1-2-3 +49 30 1234567-", "x" * 5_000, "1 " * 5_000, "a." * 2_000, "7" * 5_000, "é😀 +1 415 555 0100 4111111111111111 q@r.st",
    "@@@a@b..c", "1.2.3.4@5.6.7.8", "a@b.c" * 300, "0.0.0.0 00000000000000",
]


def base_of(row):
    return ",".join(f"{x.kind}:{x.start}:{x.end}" for x in row.base)


def test_odd_texts_follow_the_rules(spark):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)] + [(None, "a@b.cd", "x", 1)], SCHEMA)
    found = {r.doc_id: base_of(r) for r in find_personal_data(rows).collect()}
    assert found == {**{i: by_rule(t) for i, t in enumerate(ODD)}, None: "email:0:6"}
    assert find_personal_data(rows.limit(0)).count() == 0


def test_contexts_find_unseen_identifiers(spark):
    known = [f"some words then reach me {i}{i}user{i}@mail.example.org today" for i in range(10)]
    other = [f"we built engine number A{i}77{i}31 last year" for i in range(10)]
    texts = known + other + ["later they reach me handle77x4 instead", "reach me. 123456a"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.spans if x.kind == "id"] for r in find_personal_data(rows).collect()}
    assert {i: own for i, own in found.items() if own} == {20: ["handle77x4"]}


def test_seeds_of_every_form_give_patterns(spark):
    card = lambda i: next(f"4111 1111 11{i} 111{d}" for d in range(10) if luhn(f"4111111111{i}111{d}"))
    texts = [f"you can write to {name}@example.org today" for name in ("anna", "ben", "carla", "dan", "eva", "finn")]
    texts += [f"A line.\nPhone: +44 20 7946 00{i}" for i in range(10, 16)] + [f"he paid with {card(i)} then" for i in range(10, 16)]
    texts += ["or write to handle77x4 instead", "Phone: ext77x41", "she paid with wallet-77x4 then", "my phone: ext77x41"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.spans if x.kind == "id"] for r in find_personal_data(rows).collect()}
    assert {i: own for i, own in found.items() if own} == {18: ["handle77x4"], 19: ["ext77x41"], 20: ["wallet-77x4"]}


def test_documents_follow_the_rules(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    import hashlib

    rows = document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = by_rule(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(expected.count(f"{k}:") for k in ("email", "ip", "card", "phone"))
        assert not expected or set(expected.split(",")) <= set(r.spans.split(","))
