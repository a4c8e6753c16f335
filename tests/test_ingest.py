"""Ingest of delivered lines, checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans.ingest import in_one_table, ingest, ingest_all, read_typed
from marquee.sources.delivered import (
    DATASET_FIELDS,
    file_audit,
    lines_from_text_folder,
    parse_dataset,
    quarantine_lines,
)
from marquee.tables import TYPED_SCHEMAS
from tests.conftest import normalize, rows_of_spark

RANGES = {"smallint": (-32768, 32767), "int": (-(2**31), 2**31 - 1)}


def py_field(parts, i):
    v = parts[i] if i < len(parts) else None
    return None if v in ("", "\\N") else v


def py_int(s, t):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    lo, hi = RANGES[t]
    return v if lo <= v <= hi else None


def py_dec(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    v = Decimal(s).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1000000000") else None


def py_flag(s):
    if s is None:
        return None
    return {"1": True, "true": True, "0": False, "false": False}.get(s.lower())


def py_row(dataset, line):
    parts = line.split("\t")
    fields = DATASET_FIELDS[dataset]
    out = []
    for f in TYPED_SCHEMAS[dataset].fields:
        raw = py_field(parts, fields.index(f.name))
        t = f.dataType.simpleString()
        if t in ("smallint", "int"):
            out.append(py_int(raw, t))
        elif t.startswith("decimal"):
            out.append(py_dec(raw))
        elif t == "boolean":
            out.append(py_flag(raw))
        elif t.startswith("array"):
            out.append(None if raw is None else raw.split(","))
        else:
            out.append(raw)
    return tuple(normalize(v) for v in out)


def load_lines(folder):
    return pq.read_table(f"{folder}/tsv_lines.parquet").to_pylist()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", list(DATASET_FIELDS))
def test_parse_matches_plain_python(spark, data_root, where, dataset):
    folder = f"{data_root}/{where}"
    lines = spark.read.parquet(f"{folder}/tsv_lines.parquet")
    got = Counter(tuple(normalize(v) for v in r) for r in parse_dataset(lines, dataset).collect())
    want = Counter(
        py_row(dataset, r["line"]) for r in load_lines(folder) if r["dataset"] == dataset and r["line_no"] != 1
    )
    assert got == want


def test_odd_values(spark):
    # Made-up delivered lines covering the edge cases of the text format.
    rows = [
        (1, "title.basics", "f1", 1, "\t".join(DATASET_FIELDS["title.basics"])),
        (2, "title.basics", "f1", 2, 'tt1\tmovie\t"Open quote\tOrig\t1\t1999\t\\N\t51420\tDrama,Comedy'),
        (3, "title.basics", "f1", 3, "tt2\tshort\tT\t\tTRUE\tabc\t2000\t1999.5\t"),
        (4, "title.basics", "f1", 4, "tt3\tshort"),
        (5, "title.basics", "f1", 5, "tt4\t\\N\tT\tO\tyes\t１９９９\t+12\t-5\tA\textra\tmore"),
        (6, "title.ratings", "f2", 2, "tt1\t6.05\t12"),
        (7, "title.ratings", "f2", 3, "tt2\t999999999.96\t99999999999"),
        (8, "title.principals", "f3", 2, 'tt1\t1\tnm1\tactor\t\\N\t["a, b"]'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, dataset string, file_path string, line_no int, line string")
    tb = {r.tconst: r for r in parse_dataset(lines, "title.basics").collect()}
    assert tb["tt1"].primaryTitle == '"Open quote' and tb["tt1"].genres == ["Drama", "Comedy"]
    assert tb["tt1"].isAdult is True and tb["tt1"].startYear == 1999 and tb["tt1"].runtimeMinutes is None
    assert tb["tt2"].originalTitle is None and tb["tt2"].isAdult is True and tb["tt2"].startYear is None
    assert tb["tt2"].runtimeMinutes is None and tb["tt2"].genres is None
    assert tb["tt3"].titleType == "short" and tb["tt3"].primaryTitle is None
    assert tb["tt4"].titleType is None and tb["tt4"].isAdult is None and tb["tt4"].startYear is None
    assert tb["tt4"].endYear == 12 and tb["tt4"].runtimeMinutes == -5 and tb["tt4"].genres == ["A"]
    tr = {r.tconst: r for r in parse_dataset(lines, "title.ratings").collect()}
    assert tr["tt1"].averageRating == Decimal("6.1") and tr["tt1"].numVotes == 12
    assert tr["tt2"].averageRating is None and tr["tt2"].numVotes is None
    tp = parse_dataset(lines, "title.principals").collect()
    assert tp[0].characters == ['["a', ' b"]']
    reasons = {r.line_id: r.reason for r in quarantine_lines(lines).collect()}
    assert reasons == {2: "bad_number", 3: "bad_number", 4: "field_count", 5: "field_count", 7: "bad_number"}


def py_problem(dataset, line):
    parts = line.split("\t")
    fields = DATASET_FIELDS[dataset]
    if len(parts) != len(fields):
        return "field_count"
    numeric = {
        "title.basics": {"startYear": "smallint", "endYear": "smallint", "runtimeMinutes": "smallint"},
        "title.ratings": {"averageRating": "dec", "numVotes": "int"},
        "title.principals": {"ordering": "smallint"},
        "name.basics": {"birthYear": "smallint", "deathYear": "smallint"},
    }[dataset]
    for name, t in numeric.items():
        raw = py_field(parts, fields.index(name))
        parsed = py_dec(raw) if t == "dec" else py_int(raw, t)
        if raw is not None and parsed is None:
            return "bad_number"
    if dataset == "title.basics":
        raw = py_field(parts, fields.index("isAdult"))
        if raw is not None and py_flag(raw) is None:
            return "bad_flag"
    return None


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_quarantine_matches_plain_python(spark, data_root, where):
    folder = f"{data_root}/{where}"
    lines = spark.read.parquet(f"{folder}/tsv_lines.parquet")
    got = {(r.line_id, r.reason) for r in quarantine_lines(lines).collect()}
    want = set()
    for r in load_lines(folder):
        if r["line_no"] == 1:
            continue
        p = py_problem(r["dataset"], r["line"])
        if p:
            want.add((r["line_id"], p))
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_file_audit_matches_plain_python(spark, data_root, where):
    folder = f"{data_root}/{where}"
    rows = load_lines(folder)
    by_file = defaultdict(list)
    meta = {}
    for r in rows:
        meta[r["file_path"]] = (r["dataset"], r["loaded_at"])
        if r["line_no"] != 1:
            by_file[r["file_path"]].append((r["line_no"], r["line"]))
    bad = Counter(
        r["file_path"] for r in rows if r["line_no"] != 1 and py_problem(r["dataset"], r["line"]) is not None
    )
    want = {}
    for path, (ds, at) in meta.items():
        mine = sorted(by_file[path])
        earlier = [
            (meta[o][1], o)
            for o in meta
            if o != path and meta[o][0] == ds and (meta[o][1], o) < (at, path) and sorted(by_file[o]) == mine
        ]
        want[path] = (ds, len(mine), bad[path], min(earlier)[1] if earlier else None)
    got = {
        r.file_path: (r.dataset, r.data_lines, r.bad_lines, r.copy_of)
        for r in file_audit(spark.read.parquet(f"{folder}/tsv_lines.parquet")).collect()
    }
    assert got == want


def test_ingest_is_repeatable_and_keeps_other_types(spark, scratch, sf0001):
    lines = spark.read.parquet(f"{sf0001}/tsv_lines.parquet")
    path = f"{scratch}/ingest-titles"
    first = sorted(map(tuple, ingest(lines, "title.basics", path).collect()), key=repr)
    again = sorted(map(tuple, ingest(lines, "title.basics", path).collect()), key=repr)
    assert first == again
    assert read_typed(spark, "title.basics", path).columns[-1] == "titleType"
    # A delivery holding only movies replaces the movie partition and keeps the rest.
    movies = lines.where((F.col("line_no") == 1) | F.col("line").contains("\tmovie\t"))
    before = Counter(r.titleType for r in read_typed(spark, "title.basics", path).collect())
    ingest(movies, "title.basics", path)
    after = Counter(r.titleType for r in read_typed(spark, "title.basics", path).collect())
    assert {k: v for k, v in after.items() if k != "movie"} == {k: v for k, v in before.items() if k != "movie"}
    # The others' files are not copied either.
    assert [name for name in os.listdir(sorted(glob.glob(f"{path}/version=*"))[-1]) if "=" in name] == ["titleType=movie"]


def test_all_datasets_or_one_of_a_text_folder(spark, scratch, sf0001):
    # The tables' own lines as plain and compressed files.
    lines = spark.read.parquet(f"{sf0001}/tsv_lines.parquet")
    folder = f"{scratch}/all-datasets"
    for kind, chosen in (("gzip", F.col("file_path").endswith(".gz")), ("none", ~F.col("file_path").endswith(".gz"))):
        files = lines.where(chosen).select("line", F.translate("file_path", "/", "-").alias("file"))
        files.write.partitionBy("file").option("compression", kind).text(f"{folder}/{kind}")
    tables = ingest_all(spark, folder, f"{scratch}/all-tables")
    for dataset in DATASET_FIELDS:
        columns = tables[dataset].columns
        assert rows_of_spark(tables[dataset]) == rows_of_spark(parse_dataset(lines, dataset).select(columns))
    assert in_one_table(tables).count() == lines.where("line_no != 1").count()
    assert list(ingest_all(spark, folder, f"{scratch}/one-table", ["name.basics"])) == ["name.basics"]
    assert os.listdir(f"{scratch}/one-table") == ["name_basics"]


def test_text_folder_source(spark, scratch, sf0001):
    import gzip
    import os

    rows = [r for r in load_lines(sf0001) if r["dataset"] == "title.ratings"]
    root = f"{scratch}/delivery/landing/title.ratings"
    os.makedirs(root, exist_ok=True)
    header = "\t".join(DATASET_FIELDS["title.ratings"])
    data = [r["line"] for r in rows if r["line_no"] != 1]
    half = len(data) // 2
    with open(f"{root}/part-0.tsv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([header] + data[:half]) + "\n")
    with gzip.open(f"{root}/part-1.tsv.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join([header] + data[half:]) + "\n")
    lines = lines_from_text_folder(spark, f"{scratch}/delivery")
    got = Counter(tuple(normalize(v) for v in r) for r in parse_dataset(lines, "title.ratings").collect())
    want = Counter(py_row("title.ratings", line) for line in data)
    assert got == want


def test_text_files_with_odd_line_ends_headers_and_folders(spark, scratch):
    import os

    from marquee.plans.ingest import ingest_text_folder

    folder = f"{scratch}/title.basics-archive/in"
    os.makedirs(folder)
    with open(f"{folder}/title.ratings.tsv", "w", newline="") as file:
        # Made-up lines: an extra column in the header, and carriage returns, which are text.
        file.write("tconst\taverageRating\tnumVotes\textra\r\ntt0000001\t5.5\t10\r\ntt0000002\t6.0\t7\t\r\n\n")
    with open(f"{folder}/name.basics.tsv", "w", newline="") as file:
        file.write("nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles\n")
        file.write("nm0000001\tAnn\rLee\t1950\t\\N\tactor\ttt0000001\r\n")
    rated = ingest_text_folder(spark, f"{scratch}/title.basics-archive", "title.ratings", f"{scratch}/odd-ratings").collect()
    rated = {(r.tconst, str(r.averageRating), r.numVotes) for r in rated}
    assert rated == {("tt0000001", "5.5", None), ("tt0000002", "6.0", 7), (None, "None", None)}
    people = ingest_text_folder(spark, f"{scratch}/title.basics-archive", "name.basics", f"{scratch}/odd-people").collect()
    assert [(r.nconst, r.primaryName, r.knownForTitles) for r in people] == [("nm0000001", "Ann\rLee", ["tt0000001\r"])]
