"""Cheapest edits that make a conversation alternate between user and assistant again.

A turn matters for the repair by its role and its fault alone, so a conversation is a
short string of symbols, and most conversations share their substrings. The strings of
a task are compressed together by Re-Pair: the commonest pair of neighbours becomes a new
symbol, again and again. For every symbol there is one table of the cheapest edits from each state of the
dialogue to each other one; that of a pair is the min-plus product of its halves'.
Each table is worked out once, however many conversations hold its turns.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
ROLES, FAULTS = "suao", ["none", "blank", "duplicate", "truncated"]
"""Role initials (``o``: any other) and faults; a turn's symbol is ``4 * role + fault``."""
CODES = "abcdefghijklmnop"
"""The same symbols as letters, for strings in a DataFrame."""

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
USER_NEXT = (START, AFTER_SYSTEM, AFTER_ASSISTANT)
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

BLOCK_TURNS = 1 << 16
"""Longer conversations are compressed block by block."""
TURNS_PER_GROUP = 1024
"""Turn numbers whose turns are put in order together."""


class Edits(tuple):
    """``(cost, rope)``: edits as a tree of strings, so longer ones share the shorter ones' text."""

    __slots__ = ()

    def __lt__(self, other: Edits) -> bool:
        return self[0] < other[0] or self[0] == other[0] and comes_first(self[1], other[1])


def comes_first(a, b) -> bool:
    """Whether the text of rope ``a`` sorts before that of ``b``; parts they share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            left += [x[1], x[0]]
            right.append(y)
        elif isinstance(y, tuple):
            right += [y[1], y[0]]
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
    return bool(right)


def text_of(rope) -> str:
    parts, todo = [], [rope]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo += [x[1], x[0]]
        else:
            parts.append(x)
    return "".join(parts)


def joined(a: Edits, b: Edits) -> Edits:
    rope = (a[1], b[1]) if a[1] and b[1] else a[1] or b[1]
    return Edits((a[0] + b[0], rope))


def product(first: dict, second: dict) -> dict:
    """Cheapest edits through both tables; of equally cheap ones the first in ASCII order.

    Equally cheap edits of the same turns are never one a prefix of the other, as whatever is
    longer inserts more. So the best whole is made of the best parts.
    """
    ways = defaultdict(list)
    for (a, b), edits in second.items():
        ways[a].append((b, edits))
    table: dict = {}
    for (a, b), start in first.items():
        for c, rest in ways[b]:
            edits = joined(start, rest)
            if (a, c) not in table or edits < table[a, c]:
                table[a, c] = edits
    return table


def inserts() -> dict:
    """Edits between two turns: nothing, or as many new turns as the next state needs."""
    table = {(s, s): Edits((0, "")) for s in STATES}
    table |= {(s, AFTER_USER): Edits((INSERT, "I")) for s in USER_NEXT}
    table |= {(s, AFTER_ASSISTANT): Edits((2 * INSERT, "II")) for s in (START, AFTER_SYSTEM)}
    return table | {(AFTER_USER, AFTER_ASSISTANT): Edits((INSERT, "I"))}


def one_turn(symbol: int) -> dict:
    """Edits of a single turn, with inserts before it."""
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    table = {(s, s): Edits((DELETE, "D")) for s in STATES}
    if fault in ("none", "truncated"):
        more = TRUNCATED if fault == "truncated" else 0
        steps = [(s, AFTER_USER, "u") for s in USER_NEXT] + [(AFTER_USER, AFTER_ASSISTANT, "a"), (START, AFTER_SYSTEM, "s")]
        for a, b, needed in steps:
            if role == needed:
                table[a, b] = Edits((more, "K"))
            elif needed != "s":
                table[a, b] = Edits((REROLE + more, "R"))
    return product(inserts(), table)


def compress(strings: list[list[int]]) -> tuple[list[list[int]], dict[int, tuple[int, int]]]:
    """Re-Pair: what is left of the strings, and the pair that each new symbol stands for.

    Neighbours are linked lists, and each pair knows where it occurs, so the work is in
    proportion to the length of all strings.
    """
    symbols, after, before = [], [], []
    for string in strings:
        first = len(symbols)
        symbols += string
        after += [*range(first + 1, len(symbols)), -1][: len(string)]
        before += [-1, *range(first, len(symbols) - 1)][: len(string)]
    places = defaultdict(set)
    for i, j in enumerate(after):
        if j >= 0:
            places[symbols[i], symbols[j]].add(i)
    queue = [(-len(at), pair) for pair, at in places.items()]
    heapq.heapify(queue)
    rules: dict[int, tuple[int, int]] = {}
    while queue:
        count, pair = heapq.heappop(queue)
        at = places.get(pair, ())
        if -count != len(at):
            if len(at) > 1:
                heapq.heappush(queue, (-len(at), pair))
            continue
        if len(at) < 2:
            continue
        new = len(CODES) + len(rules)
        rules[new] = pair
        changed = set()
        for i in sorted(places.pop(pair)):
            j = after[i]
            # A run such as aaa holds overlapping pairs; the first one has used up the others' turns.
            if symbols[i] != pair[0] or j < 0 or symbols[j] != pair[1]:
                continue
            left, right = before[i], after[j]
            if left >= 0:
                places[symbols[left], symbols[i]].discard(left)
                places[symbols[left], new].add(left)
                changed.add((symbols[left], new))
            if right >= 0:
                places[symbols[j], symbols[right]].discard(j)
                places[new, symbols[right]].add(i)
                changed.add((new, symbols[right]))
                before[right] = i
            symbols[i], symbols[j], after[i] = new, -1, right
        for pair in changed:
            if len(places[pair]) > 1:
                heapq.heappush(queue, (-len(places[pair]), pair))
    left, first = [], 0
    for string in strings:
        left.append([s for s in symbols[first : first + len(string)] if s >= 0])
        first += len(string)
    return left, rules


def cheapest_repairs(conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of each conversation, given as a string of ``CODES``.

    One letter per edit: ``K`` keep, ``R`` change the role, ``D`` delete, ``I`` insert an empty turn.
    """
    wanted = list(conversations)
    blocks = {c[i : i + BLOCK_TURNS] for c in wanted for i in range(0, len(c), BLOCK_TURNS)}
    blocks = sorted(blocks)
    left, rules = compress([[CODES.index(x) for x in block] for block in blocks])
    tables = {symbol: one_turn(symbol) for symbol in range(len(CODES))}
    for symbol, (a, b) in rules.items():
        tables[symbol] = product(tables[a], tables[b])
    short = dict(zip(blocks, left))
    found = {}
    for conversation in wanted:
        # From the start only, so a row of the table is enough.
        reached = {(START, START): Edits((0, ""))}
        for i in range(0, len(conversation), BLOCK_TURNS):
            for symbol in short[conversation[i : i + BLOCK_TURNS]]:
                reached = product(reached, tables[symbol])
        reached = product(reached, inserts())
        cost, rope = min(reached[START, s] for s in (START, AFTER_ASSISTANT) if (START, s) in reached)
        found[conversation] = cost, text_of(rope)
    return found


DIAGNOSIS = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def diagnose(codes: pd.Series) -> pd.DataFrame:
    """Fault counts and repair of each conversation, each different one worked out once."""
    different = codes.unique()
    repairs = cheapest_repairs(different)
    rows = {}
    for code in different:
        symbols = np.frombuffer(code.encode(), np.uint8) - ord(CODES[0])
        role, faults = symbols // 4, np.bincount(symbols % 4, minlength=4)
        pairs = role[:-1] * 4 + role[1:]
        legal = np.isin(pairs, [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")])
        rows[code] = (*faults[1:].tolist(), int((~legal).sum()), *repairs[code])
    return pd.DataFrame([rows[code] for code in codes], columns=[part.split()[0] for part in DIAGNOSIS.split(", ")])


def plain_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under fixed names, without nulls but for the turn number."""
    known = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )
    return known.withColumn("said", F.unhex(F.md5(F.concat_ws("\n", F.length("role"), "role", "text"))))


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend its order.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted once, for the first that holds;
    ``illegal`` neighbours, other than system-user, user-assistant and assistant-user;
    ``cost`` and ``audit``, one letter per edit (see ``cheapest_repairs``).

    A mended conversation is empty, or goes user, assistant, user, assistant, with a
    system turn before it at most. Blank and duplicate turns must go (4 each); changing a role or
    inserting an empty turn costs 3; a truncated turn that stays costs 3. Of equally
    cheap edits, the first in ASCII order is taken.

    A turn is blank without a visible character (null texts are), a duplicate if role and
    text occurred before in the conversation, truncated unless it ends in ``.``, ``!`` or ``?``. Roles count by
    their first letter. Turns go by number, null first, those of one number in a fixed order of their own.
    Rows without a conversation id are left out; other columns are not read.

    Texts stay where they are: only digests are shuffled, in groups of some thousand turn
    numbers. What meets in one row is one letter per turn, as in ``audit`` itself.
    """
    plain = plain_turns(turns, conversation_column, turn_column, role_column, text_column)
    visible = F.rtrim("text", F.lit(SPACE))
    state = F.when(visible == "", 1).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    # Copies of a turn become one row with their number, so none is shuffled a million times.
    different = (
        plain.select("conv_id", "turn", "role", "said", number.alias("number"), state.alias("state"))
        .groupBy("conv_id", "turn", "role", "said", "number", "state")
        .agg(F.count("*").cast("int").alias("copies"))
    )
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn").alias("place")
    first = different.groupBy("conv_id", "said").agg(F.min(order).alias("first"))
    letter = lambda fault: F.substring(F.lit(CODES), F.col("number") + fault + 1, F.lit(1))
    again = F.when(F.col("state") == 1, letter(F.lit(1))).otherwise(letter(F.lit(2)))
    once = F.when(F.col("first.turn").eqNullSafe(F.col("turn")), letter(F.col("state"))).otherwise(again)
    marked = different.join(first, ["conv_id", "said"]).select(
        "conv_id", "turn", "role", "said", F.concat(once, F.repeat(again, F.col("copies") - 1)).alias("codes")
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "said", "codes")))
    groups = marked.groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_GROUP).alias("part")).agg(
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.count_distinct("turn").alias("numbers"),
        F.array_join(F.transform(in_order, lambda t: t["codes"]), "").alias("codes"),
    )
    whole = groups.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "codes"))), lambda p: p["codes"]), "").alias("codes"),
    )
    diagnosis = F.pandas_udf(diagnose, DIAGNOSIS)
    return whole.select("conv_id", "gaps", diagnosis("codes").alias("found")).select("conv_id", "gaps", "found.*")


def repaired_turns(
    turns: DataFrame,
    repairs: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The mended conversations turn by turn: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    ``repairs`` comes from ``repair_conversations`` over the same ``turns``. A conversation's
    turns lie in one partition, in their order, and pass through one at a time, so no
    conversation has to fit in memory.
    """
    plain = plain_turns(turns, conversation_column, turn_column, role_column, text_column)
    nothing = F.lit(None)
    rows = repairs.select(
        "conv_id", "audit", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
        nothing.cast("binary").alias("said"), nothing.cast("string").alias("text"),
    ).unionByName(plain.withColumn("audit", nothing.cast("string")))
    # The edits have no role, so they come before the first turn.
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("role").isNotNull(), "turn", "role", "said")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        apply_edits, f"conv_id {kind}, position long, role string, text string"
    )


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, audit, at, position, last = None, "", 0, 0, ""
    for batch in batches:
        out: list[tuple] = []

        def say(role: str, text: str) -> None:
            nonlocal position, last
            out.append((conversation, position, role, text))
            position, last = position + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                at += 1
                say("assistant" if last == "u" else "user", "")

        for conv_id, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if role is None:
                conversation, audit, at, position, last = conv_id, edits, 0, 0, ""
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    say(role, text)
                elif edit == "R":
                    say("assistant" if last == "u" else "user", text)
            insert()
        columns = list(zip(*out)) or [()] * 4
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "position", "role", "text"]
        )


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines: ``conv_id``, ``digest``.

    Takes the result of ``repaired_turns`` as it is, for it reads turns in the order they lie.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, kind = None, None, None
        for batch in batches:
            done = []
            kind = batch.schema.field("conv_id").type
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield rows(done, kind)
        if digest:
            yield rows([(conversation, digest.hexdigest())], kind)

    def rows(done: list, kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = list(zip(*done)) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "digest"])

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, digest string")
