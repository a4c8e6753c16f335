"""The search index compared with Python's own Unicode rules."""

from __future__ import annotations

import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from marquee.plans.search import find_pages, run_search_index, search_index


def plain_words(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn")
    folded = unicodedata.normalize("NFC", bare).lower()
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in folded)
    return set(re.split(" +", kept)) - {""}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_index_matches_plain_python(spark, data_root, where):
    folder = f"{data_root}/{where}"
    want = set()
    for row in pq.read_table(f"{folder}/title_basics.parquet").to_pylist():
        want |= {(w, "title", row["tconst"]) for w in plain_words(row["primaryTitle"]) | plain_words(row["originalTitle"])}
    for row in pq.read_table(f"{folder}/name_basics.parquet").to_pylist():
        want |= {(w, "person", row["nconst"]) for w in plain_words(row["primaryName"])}
    got = [tuple(r) for r in run_search_index(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_accents_marks_and_texts_without_spaces(spark):
    names = ["Déjà-Vu #2", "Déjà déjà", "Ørsted's ΣΟΦΟΣ", "七人の侍", "ガンダム", "…!", None, "İstanbul ②3", "हिन्दी"]
    titles = spark.createDataFrame(
        [(f"tt{i}", name, None) for i, name in enumerate(names)], "tconst string, primaryTitle string, originalTitle string"
    )
    people = spark.createDataFrame([("nm1", "Zoë Vu")], "nconst string, primaryName string")
    index = search_index(titles, people).cache()
    got = {tuple(r) for r in index.collect()}
    want = {(w, "title", f"tt{i}") for i, name in enumerate(names) for w in plain_words(name)}
    assert got == want | {("zoe", "person", "nm1"), ("vu", "person", "nm1")}
    find = lambda text: sorted(tuple(r) for r in find_pages(index, text).collect())
    assert find("DEJA vú") == [("title", "tt0")]
    assert find("vu") == [("person", "nm1"), ("title", "tt0")]
    assert find("deja zoe") == find(" - ") == []
