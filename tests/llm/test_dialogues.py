"""Rendered dialogues of a small made-up conversation."""

from __future__ import annotations

from marquee.llm.dialogues import rotate_perspectives

# Invented chat turns.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 2, "ben", "Hello Ann"),
    (1, 1, "ann", "Hi, I'm Ann é🙂"),
    (1, 3, None, "who?"),
    (1, 4, "ann", None),
    (1, 4, "ann", None),
    (2, 0, "user", ""),
    (None, 0, "user", "lost"),
    (2, None, "user", "lost"),
    (3, 0, "system", "nobody speaks"),
]


def test_each_speaker_is_the_assistant_once(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "ben"), (2, "user")}
    row = got[1, "ann"]
    assert row.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi, I'm Ann é🙂<|im_end|>\n"
        "<|im_start|>user name=ben\nHello Ann<|im_end|>\n"
        "<|im_start|>user name=unknown\nwho?<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    learned = lambda r: [r.text[m.start : m.end] for m in r.masks]
    assert learned(row) == ["Hi, I'm Ann é🙂<|im_end|>", "<|im_end|>"]
    assert learned(got[1, "ben"]) == ["Hello Ann<|im_end|>"]
    assert "<|im_start|>user name=ann\nHi" in got[1, "ben"].text


def test_long_conversations_stay_whole(spark):
    turns = spark.range(200).selectExpr("7L as conv_id", "id as turn", "concat('s', id % 2) as role", "cast(id as string) as text")
    got = rotate_perspectives(turns).collect()
    assert {(r.perspective, r.part, len(r.masks)) for r in got} == {("s0", 0, 100), ("s1", 0, 100)}


def test_later_parts_begin_with_the_system_turn(spark):
    # Invented chat turns; the system speaks at turn 12, so the first part has nothing to repeat.
    said = "case id when 12 then 'system' else 'user' end as role"
    turns = spark.range(40).selectExpr("7L as conv_id", "id as turn", said, "concat('t', id) as text")
    got = {r.part: r for r in rotate_perspectives(turns, part_bytes=50, part_turns=10).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert [r.text.count("<|im_start|>system\nt12<|im_end|>") for _, r in sorted(got.items())] == [0, 1, 1, 1]
    assert got[3].text.startswith("<|im_start|>system\nt12<|im_end|>\n<|im_start|>assistant\nt30<|im_end|>")
    assert [got[3].text[m.start : m.end] for m in got[3].masks] == [f"t{k}<|im_end|>" for k in range(30, 40)]


def test_too_large_conversations_come_in_parts(spark):
    turns = spark.range(1000).selectExpr("7L as conv_id", "id as turn", "concat('s', id % 3) as role", "cast(id as string) as text")
    got = rotate_perspectives(turns, part_bytes=1000, part_turns=100).collect()
    assert len(got) == 30
    one = "".join(r.text for r in sorted(got, key=lambda r: r.part) if r.perspective == "s1")
    assert [x.split("\n")[1].removesuffix("<|im_end|>") for x in one.split("<|im_start|>")[1:]] == [str(i) for i in range(1000)]
    assert sum(len(r.masks) for r in got) == 1000


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert rotate_perspectives(empty).collect() == []
