"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from marquee.llm.components import smallest_linked_id
from marquee.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", fold)
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    low = {doc: doc for doc in sets}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {(doc, len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def made_up_documents(seed=5):
    """Invented texts: originals, copies with a few changed words, chains of edits, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    rows, doc = [], 0
    for _ in range(40):
        words = [word() for _ in range(rng.choice([1, 3, 4, 5, 30, 200, 700]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            rows.append((doc, " ".join(words).title() if rng.random() < 0.2 else "\t".join(words)))
            doc += 1
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = word()
    odd = [None, "", " \n\t ", "one", "One", "two words", "x" * 50000, "same " * 5000, "same " * 4000, "   "]
    return rows + [(doc + n, text) for n, text in enumerate(odd)]


def test_matches_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, component_id string")
    for size in (4, 5):
        got = near_duplicate_groups(docs, shingle_words=size).collect()
        assert len(got) == len(rows)
        assert {tuple(r) for r in got} == brute_force(rows, size, 80)


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_chain_of_links_is_one_group(spark):
    links = spark.range(1, 400).selectExpr("id as a", "id - 1 as b").unionByName(spark.sql("select 900L a, 901L b"))
    got = {r.id: r.component_id for r in smallest_linked_id(links).collect()}
    assert got == {**{i: 0 for i in range(400)}, 900: 900, 901: 900}
