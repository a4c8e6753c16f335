"""Repairs of conversations compared with trying every edit of short ones."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from marquee.llm.queries import mended_conversations
from marquee.llm.turn_repair import CODES, FAULTS, ROLES, cheapest_repairs, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, codes int"
WORD = re.compile(r"[^ \t-\r]")


def every_edit(turns):
    """Best (cost, edits) by trying all edits; ``turns`` are (role initial, fault)."""
    best = None
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "u", "a"] for _, fault in turns]
    inserts = ["", "u", "a", "ua", "au"]
    for edits in itertools.product(*choices):
        for new in itertools.product(inserts, repeat=len(turns) + 1):
            cost, audit, roles = 0, "", ""
            for k in range(len(turns) + 1):
                cost, audit, roles = cost + 3 * len(new[k]), audit + "I" * len(new[k]), roles + new[k]
                if k < len(turns):
                    (role, fault), edit = turns[k], edits[k]
                    kept = {"D": "", "K": role}.get(edit, edit)
                    cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (edit != "D" and fault == "truncated")
                    audit, roles = audit + (edit if edit in "DK" else "R"), roles + kept
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def code(turns):
    return "".join(CODES[4 * ROLES.index(role) + FAULTS.index(fault)] for role, fault in turns)


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(3)
    cases = [[(draw.choice("suuaao"), draw.choice(FAULTS + ["none"] * 3)) for _ in range(n % 4)] for n in range(80)]
    found = cheapest_repairs([code(c) for c in cases])
    for case in cases:
        assert found[code(case)] == every_edit(case), case


def test_long_conversations_cost_what_their_blocks_cost():
    assert cheapest_repairs(["ei" * 50_000])["ei" * 50_000] == (0, "K" * 100_000)
    cost, audit = cheapest_repairs(["e" * 70_001])["e" * 70_001]
    assert cost == 3 * 35_000 + 3 and len(audit) in (70_001, 70_002)


def plain_report(rows):
    """(gaps, blank, duplicate, truncated, illegal, codes) of one conversation's rows in order."""
    seen, turns = set(), []
    for _, role, text in rows:
        visible = WORD.findall(text or "")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "none" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        initial = (role or " ")[:1]
        turns.append((initial if initial in tuple("sua") else "o", fault))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return (gaps, *(sum(f == fault for _, f in turns) for fault in FAULTS[1:]), illegal), turns


def test_reports_and_repaired_texts_of_odd_conversations(spark):
    # Made-up chat turns with every kind of damage.
    draw = random.Random(11)
    texts = ["Hello.", "Hello.", "Why?", "and then", " \t", "", None, "Très bien!\n", "x" * 5000]
    talks = {c: [(t, draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice(texts)) for t in range(c % 6)] for c in range(40)}
    talks[50] = [(None, "user", "Hi."), (-3, "assistant", "Hi."), (3000, "user", "Bye."), (3000, "user", "Bye."), (3000, "user", "Bye.")]
    df = spark.createDataFrame([(c, *row, 1) for c, rows in talks.items() for row in rows] + [(None, 1, "user", "a", 1)], SCHEMA)
    got = {row.conv_id: row for row in mended_conversations(df.repartition(5)).collect()}
    assert set(got) == {c for c, rows in talks.items() if rows}
    shown = {}
    for row in repaired_turns(df, repair_conversations(df)).collect():
        shown.setdefault(row.conv_id, []).append((row.position, row.role, row.text))
    for c, row in got.items():
        want, turns = plain_report(talks[c])
        assert tuple(row)[1:6] == want, c
        assert (row.cost, row.audit) == cheapest_repairs([code(turns)])[code(turns)]
        lines = [f"{role}:{text}" for _, role, text in sorted(shown.get(c, []))]
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_no_conversations(spark):
    assert mended_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
