"""Personal data against plain regular expressions, and words that disclose it."""

import random
import re

from tidemark.llm.personal_data import find_personal_data, sanitise

SCHEMA = "doc_id long, text string, spans string"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    values = [int(x) * (1 + place % 2) for place, x in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def brute_force(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_spans_match_plain_patterns(spark):
    draw = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.de", ".", "_", "%", "\U0001f600", "é", " ", "  ", "-", "+", "+4", "(", ")", "\n", "1", "22", "255", "256", "0007",
              "1.2.3.4", "4111111111111111", "4111 1111-1111 1111", "49 30 1234567", "5500005555555559"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(2000)]
    # runs that would take too long, or too deep a stack, with patterns that try again from every character
    texts += ["x" * 200_000, "1" * 200_000, "1 " * 50_000, "a@" + "b." * 50_000, "+" + "1 " * 50_000, "1." * 50_000, "", None]
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind in PLAIN]
           for r in find_personal_data(spark.createDataFrame([(i, x, "") for i, x in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts[:2000]):
        assert got[i] == brute_force(text), text
    assert [len(got[i]) for i in range(2000, len(texts))] == [0, 0, 0, 1, 0, 12500, 0, 0]


def test_disclosing_words_are_removed(spark):
    # made-up people: one name always stands near its address, the other words occur all over
    common = ["write", "to", "or", "call", "soon", "please"]
    rows = [(i, " ".join(random.Random(i).choices(common, k=20)), "x") for i in range(1, 401)]
    rows += [(500 + i, f"{word} Zofia zofia@mail.example {word}", "x") for i, word in enumerate(common)]
    rows += [(None, "Please call", None), (None, None, None)]
    cleaned = sanitise(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert cleaned.columns == ["doc_id", "text", "spans"]
    found = sorted((r.doc_id or -1, r.text) for r in cleaned.collect())
    assert [x for x in found if x[0] >= 500] == [(500 + i, f"{word}  [email] {word}") for i, word in enumerate(common)]
    assert found[:2] == [(-1, ""), (-1, "Please call")] and found[2:402] == [r[:2] for r in rows[:400]]


def test_copies_alone_disclose_nothing(spark):
    rows = [(i, "Ask Quentin: +44 20 5550 1234", None) for i in range(50)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(map(tuple, r.spans)) for r in found} == {(("phone", 13, 29),)} and len(found) == 50


def test_empty_table(spark):
    assert sanitise(spark.createDataFrame([], SCHEMA)).collect() == []
