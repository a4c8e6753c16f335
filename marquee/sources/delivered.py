r"""Delivered tab-separated lines: parse them into the four typed tables.

A delivery is a set of text files, one dataset per file, each starting with a
header line that names the columns. Fields are separated by tabs, ``\N`` or an
empty field is null, list items are separated by commas, and nothing is quoted:
a field that starts with ``"`` is kept literally and never swallows the rest of
the line. Splitting happens with built-in expressions (``split`` with no limit,
``get`` for a missing trailing field), so parsing stays in generated JVM code.

Numbers are accepted only in plain ASCII form: an optional sign and digits (and
for ratings an optional point and digits). Anything else, or a value outside the
column's range, becomes null and the row is kept. The quarantine report names
such lines with the first problem found.

Lines come either from a table of delivered lines (dataset, file_path, line_no,
line) or straight from a folder of plain or gzip text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.tables import TYPED_SCHEMAS

# Column names of each dataset, in file order (also the header line's content).
DATASET_FIELDS = {
    "title.basics": [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ],
    "title.ratings": ["tconst", "averageRating", "numVotes"],
    "title.principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "name.basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
}

HEADERS = {ds: "\t".join(cols) for ds, cols in DATASET_FIELDS.items()}

# Numeric fields per dataset and the type each must fit.
NUMERIC_FIELDS = {
    "title.basics": {"startYear": "smallint", "endYear": "smallint", "runtimeMinutes": "smallint"},
    "title.ratings": {"averageRating": "decimal(10,1)", "numVotes": "int"},
    "title.principals": {"ordering": "smallint"},
    "name.basics": {"birthYear": "smallint", "deathYear": "smallint"},
}

FLAG_FIELDS = {"title.basics": ["isAdult"]}

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def raw_field(line: Column, i: int) -> Column:
    """Field ``i`` of a tab-separated line as text; null if missing, empty or ``\\N``."""
    v = F.get(F.split(line, "\t", -1), i)
    return F.when((v == "") | (v == "\\N"), F.lit(None).cast("string")).otherwise(v)


def parse_integer(text: Column, type_name: str) -> Column:
    """Optional sign and ASCII digits that fit ``type_name``; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(text: Column, type_name: str = "decimal(10,1)") -> Column:
    """A plain decimal number rounded half up to the type's scale; else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(type_name))


def parse_flag(text: Column) -> Column:
    """'1' or 'true' -> true, '0' or 'false' -> false, ignoring case; else null."""
    low = F.lower(text)
    return F.when(low.isin("1", "true"), F.lit(True)).when(low.isin("0", "false"), F.lit(False))


def parse_list(text: Column) -> Column:
    """Items split at every comma, kept as written."""
    return F.split(text, ",", -1)


def typed_columns(dataset: str, line: Column) -> list[Column]:
    """Typed column expressions of one dataset, in table schema order."""
    fields = DATASET_FIELDS[dataset]
    schema = TYPED_SCHEMAS[dataset]
    out = []
    for f in schema.fields:
        raw = raw_field(line, fields.index(f.name))
        t = f.dataType.simpleString()
        if t in ("smallint", "int"):
            v = parse_integer(raw, t)
        elif t.startswith("decimal"):
            v = parse_decimal(raw, t)
        elif t == "boolean":
            v = parse_flag(raw)
        elif t.startswith("array"):
            v = parse_list(raw)
        else:
            v = raw
        out.append(v.cast(f.dataType).alias(f.name))
    return out


def data_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Data lines of one dataset: every line but line 1 of each file."""
    return lines.where((F.col("dataset") == dataset) & (F.col("line_no") != 1))


def parse_dataset(lines: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of one dataset, one per data line (repeated lines give repeated rows)."""
    return data_lines(lines, dataset).select(*typed_columns(dataset, F.col("line")))


def lines_from_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines read straight from text files (plain or ``.gz``) under ``folder``.

    Each file's dataset is the last dataset name in its path, so a folder's name does
    not override the file's own. Only a newline ends a line; a carriage return belongs to
    its field. A text file may be split over several tasks, so line numbers are not known; line_no is 1 for a
    line whose first field is its dataset's first column name and 2 for every other
    line, which is all the parser needs.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(F.input_file_name().alias("file_path"), F.col("value").alias("line"))
    )
    dataset = F.regexp_extract("file_path", r"^.*(title\.basics|title\.ratings|title\.principals|name\.basics)", 1)
    header = F.coalesce(*[F.when(dataset == ds, F.lit(h.split("\t")[0])) for ds, h in HEADERS.items()])
    return raw.select(
        dataset.alias("dataset"),
        "file_path",
        F.when(F.substring_index("line", "\t", 1) == header, 1).otherwise(2).alias("line_no"),
        "line",
    ).where(F.col("dataset") != "")


def read_tsv(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Typed rows of one dataset read from the delivered text files under ``folder``."""
    return parse_dataset(lines_from_text_folder(spark, folder), dataset)


def line_problem(dataset: str, line: Column) -> Column:
    """The first format problem of a data line of ``dataset``, or null.

    'field_count' if the number of tab-separated fields is wrong; 'bad_number' if
    a numeric field is neither null nor a number the ingest accepts; 'bad_flag' if
    isAdult is neither null nor one of 0, 1, true, false (any case).
    """
    fields = DATASET_FIELDS[dataset]
    count_ok = F.size(F.split(line, "\t", -1)) == len(fields)
    number_bad = F.lit(False)
    for name, t in NUMERIC_FIELDS[dataset].items():
        raw = raw_field(line, fields.index(name))
        parsed = parse_decimal(raw, t) if t.startswith("decimal") else parse_integer(raw, t)
        number_bad = number_bad | (raw.isNotNull() & parsed.isNull())
    flag_bad = F.lit(False)
    for name in FLAG_FIELDS.get(dataset, []):
        raw = raw_field(line, fields.index(name))
        flag_bad = flag_bad | (raw.isNotNull() & parse_flag(raw).isNull())
    return (
        F.when(~count_ok, F.lit("field_count"))
        .when(number_bad, F.lit("bad_number"))
        .when(flag_bad, F.lit("bad_flag"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines that break the text format, with the first reason found.

    Columns: line_id, dataset, file_path, line_no, reason. Header lines are never
    reported; lines of an unknown dataset are not checked.
    """
    reason = F.lit(None).cast("string")
    for ds in DATASET_FIELDS:
        reason = F.when(F.col("dataset") == ds, line_problem(ds, F.col("line"))).otherwise(reason)
    checked = lines.where(F.col("line_no") != 1).select("line_id", "dataset", "file_path", "line_no", reason.alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: dataset, loaded_at, data and bad line counts, and copy_of.

    copy_of is the earliest earlier file (by loaded_at, then path) of the same
    dataset whose data lines are identical in content, order and number. Files are
    compared by an order-sensitive fingerprint summed over their lines (two 64-bit
    hashes of line number and text, plus the line count), so no file is ever
    gathered into one task. Each file is then checked line by line against only
    the earliest file of its fingerprint group, so a group of many copies costs
    one comparison per copy, never one per pair.
    """
    data = lines.where(F.col("line_no") != 1)
    bad = quarantine_lines(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("bad_lines"))
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.lit("salt"), "line", "line_no")
    prints = data.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    files = lines.groupBy("file_path").agg(F.first("dataset").alias("dataset"), F.min("loaded_at").alias("loaded_at"))
    files = files.join(prints, "file_path", "left").join(bad, "file_path", "left")
    files = files.select(
        "file_path",
        "dataset",
        "loaded_at",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.coalesce("_h1", F.lit(0)).alias("_h1"),
        F.coalesce("_h2", F.lit(0)).alias("_h2"),
    )
    group_keys = ["dataset", "data_lines", "_h1", "_h2"]
    first = files.groupBy(*group_keys).agg(F.min(F.struct("loaded_at", "file_path")).alias("_first"))
    cand = files.join(first, group_keys).select(
        "file_path", F.col("_first.file_path").alias("_canon")
    ).where(F.col("file_path") != F.col("_canon"))
    # Line-by-line check of each candidate against its group's earliest file.
    mine = data.select("file_path", "line_no", "line").join(cand, "file_path")
    theirs = data.select(F.col("file_path").alias("_canon"), "line_no", F.col("line").alias("_their"))
    # Only files that others may copy are worth moving line by line.
    theirs = theirs.join(cand.select("_canon").distinct(), "_canon", "left_semi")
    mismatched = (
        mine.join(theirs, ["_canon", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("_their")))
        .select("file_path")
        .distinct()
    )
    confirmed = cand.join(mismatched, "file_path", "left_anti")
    return files.join(confirmed, "file_path", "left").select(
        "file_path", "dataset", "loaded_at", "data_lines", "bad_lines", F.col("_canon").alias("copy_of")
    )
