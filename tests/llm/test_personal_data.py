"""Trusted spans compared with Python's own pattern search. All personal data here is made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marquee.llm.personal_data import KINDS, find_personal_data, running_total

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    for number, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m.group().split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield number, m.start(), m.end()


def found(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kind", F.lit("x"))
    return {row.doc_id: [tuple(s) for s in row.spans] for row in find_personal_data(df).collect()}


def test_trusted_spans_match_a_plain_search(spark):
    draw = random.Random(2)
    bits = ["a.b@c.de", "@", "_x%", "+1 (200) 555-0100", "4111111111111111", "4111 1111 1111 1112", "10.0.0.255", "256.1.1.1",
            "007.1.2.3", ".", " ", "-", "+", "1", "é", "😀", "x", "\n", "(", "2024-01-02", "@mail.example"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "9" * 30_000, "a" * 20_000, "a@b.c " * 3000, "+" + "1 " * 20_000]
    got = found(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s[:3] for s in got[i] if s[3]] == list(plain_spans(text)), text and text[:200]


def test_numbers_hidden_among_others_are_found(spark):
    card, phone = "4111111111111111", "+1 (200) 555-0100"
    lone = [f"Card {card}.", f"Call {phone} now", "Order 4111111111111112 came", "Build +1.2 (3) 4 ok", "Mail ann@example.com soon"] * 4
    texts = lone + [f"{phone} {card} x", f"{card} 10.20.30.40", f"{card[:-1]}2 12 34", "Write to zoé@exämple.com today", f"{card} 34 x"]
    got = found(spark, texts)
    assert [[s[0], texts[i][s[1] : s[2]]] for i in range(20, 25) for s in got[i]] == [
        [KINDS.index("card"), card], [KINDS.index("phone"), phone],
        [KINDS.index("ip"), "10.20.30.40"], [KINDS.index("card"), card],
        [KINDS.index("email"), "zoé@exämple.com"],
        [KINDS.index("card"), card], [KINDS.index("card"), f"{card} 34"],
    ]
    assert got[2] == got[3] == []


def test_nothing_to_learn_from(spark):
    assert found(spark, ["zoé@exämple.com", "no data"]) == {0: [], 1: []}
    assert found(spark, []) == {}


def test_running_total_over_groups(spark):
    numbers = list(range(1000))
    row = spark.createDataFrame([(numbers,)], "n array<int>").select(running_total(F.col("n"))).first()
    assert row[0] == [n * (n + 1) // 2 for n in numbers]
