r"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Trusted patterns find most of it. A number next to other numbers escapes them, though:
``+1 (200) 555-0100 4111...`` reads as one phone number that is too long, and is dropped.
So looser patterns propose further spans, overlapping ones included, and gradient-boosted
trees judge each by its format and its neighbours. They learn from what the trusted patterns accept or drop in the same
texts; a span is taken from the score on that keeps 99 % of such judgements right.

A span's features have few values, so training and scoring work on the table of their different
combinations, never on texts. All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut

KINDS = ["email", "ip", "card", "phone"]

# A text without any of these has no span of the kind, and is not searched for it.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9](?:[ -]?[0-9]){12}",
    "phone": r"\+[0-9]",
}

# Matches start where a run of their characters does, or where the last match ended. That changes
# no match but keeps the search linear on endless runs, as do the possessive quantifiers.
TRUSTED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_RANGE = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# What may be hidden in a match that took in its neighbours. It may be valid all the same, by chance.
HIDDEN = {
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "phone": r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\)[ .-]?[0-9]{2,4}(?:[.-][0-9]{2,4}){0,3}|(?:([ .-])[0-9]{2,4})(?:\1[0-9]{2,4}){1,3})(?![0-9])",
}
# Addresses with letters of any alphabet, which the trusted pattern does not know.
ANY_LETTERS = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"

FEATURES = ["kind", "digits", "valid", "separators", "before", "after"]
RIGHT_SHARE = 0.99
TOGETHER = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running_total(numbers: Column) -> Column:
    """Sum of each number of a non-empty array and all before it, added up in groups to stay fast."""
    add = lambda total, x: total + x
    zero = F.lit(0)

    def within(group: Column) -> Column:
        return F.transform(group, lambda _, i: F.aggregate(F.slice(group, 1, i + 1), zero, add))

    def across(groups: Column) -> Column:
        before = lambda n: F.aggregate(F.slice(groups, 1, n), zero, lambda total, g: total + F.element_at(g, -1))
        return F.flatten(F.transform(groups, lambda g, n: let(before(n), lambda b: F.transform(g, lambda x: x + b))))

    def grouped(all_numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_numbers), F.lit(TOGETHER))
        return F.transform(firsts, lambda first: let(F.slice(all_numbers, first, TOGETHER), within))

    return let(numbers, lambda n: let(grouped(n), across))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: ``start``, ``end``, ``value``, and the characters beside them."""

    def place(p: Column) -> Column:
        lengths = F.transform(p["found"], lambda m, i: F.length(F.get(p["gaps"], i)) + F.length(m))
        return F.zip_with(
            F.transform(p["found"], lambda m, i: F.struct(
                m.alias("value"),
                F.right(F.get(p["gaps"], i), F.lit(1)).alias("before"),
                F.left(F.get(p["gaps"], i + 1), F.lit(1)).alias("after"),
            )),
            F.when(F.size(p["found"]) > 0, running_total(lengths)),
            lambda m, end: F.struct(
                (end - F.length(m["value"])).alias("start"), end.alias("end"),
                m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after"),
            ),
        )

    parts = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    return F.coalesce(let(parts, place), F.array())


def only_digits(value: Column) -> Column:
    return F.translate(value, " ().-+", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number of up to 19 digits is right."""
    padded = F.lpad(digits, 19, "0")
    total = F.lit(0)
    for i in range(1, 20):
        digit = F.substring(padded, i, 1)
        # Every second digit from the right counts twice, less nine if that has two digits.
        total = total + (digit if i % 2 else F.translate(digit, "0123456789", "0246813579")).cast("int")
    return total % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The rule that a match of the trusted pattern must keep."""
    digits = only_digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_RANGE),
        "card": F.length(digits).between(13, 19) & F.when(F.length(digits) <= 19, luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def character_class(c: Column) -> Column:
    return F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike("[0-9]"), 2).when(c.rlike(r"\p{L}"), 3).otherwise(4)


def span(kind: str, m: Column, offset: Column, trusted: Column) -> Column:
    """A proposed span with its features as one text; ``trusted`` is null where the patterns give no verdict."""
    digits = F.length(only_digits(m["value"])) if kind != "email" else F.lit(0)
    separators = F.length(m["value"]) - digits if kind != "email" else F.lit(0)
    features = [
        F.lit(KINDS.index(kind)), F.least(digits, F.lit(20)), valid(kind, m["value"]).cast("int"),
        F.least(separators, F.lit(8)), character_class(m["before"]), character_class(m["after"]),
    ]
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"),
        (m["start"] + offset).cast("long").alias("start"),
        (m["end"] + offset).cast("long").alias("end"),
        trusted.cast("boolean").alias("trusted"),
        F.concat_ws(" ", *features).alias("features"),
    )


def proposals(text: Column) -> Column:
    """Every proposed span of a text: trusted matches, dropped ones, and what both may hide."""
    nothing, unknown = F.lit(0), F.lit(None)

    def look_again(kind: str, found: Column) -> Column:
        inner = lambda outer: F.transform(
            # The whole match is no news.
            F.filter(matches(outer["value"], HIDDEN[kind]), lambda m: m["value"] != outer["value"]),
            lambda m: span(kind, m, outer["start"], unknown),
        )
        return F.flatten(F.transform(found, inner))

    def of_kind(kind: str) -> Column:
        both = lambda found: F.concat(
            F.transform(found, lambda m: span(kind, m, nothing, valid(kind, m["value"]))),
            *([look_again(kind, found)] if kind in HIDDEN else []),
        )
        return F.when(text.rlike(HINTS[kind]), let(matches(text, TRUSTED[kind]), both))

    found = [of_kind(kind) for kind in KINDS]
    foreign = F.filter(matches(text, ANY_LETTERS), lambda m: ~m["value"].rlike(TRUSTED["email"]))
    found.append(F.when(text.rlike("@") & text.rlike(r"[^\x00-\x7F]"), F.transform(foreign, lambda m: span("email", m, nothing, unknown))))
    return F.concat(*[F.coalesce(f, F.array()) for f in found])


def convincing(seen: DataFrame) -> list[str]:
    """Feature combinations whose spans are taken though no trusted pattern vouches for them.

    ``seen`` has ``features``, ``trusted`` and the number ``n`` of spans. It has a row per
    combination, a few thousand at most whatever the corpus, and so has what is returned.
    """
    parts = F.split("features", " ")
    table = cut(seen.select("*", *[parts[i].cast("double").alias(name) for i, name in enumerate(FEATURES)]).coalesce(1))
    known = table.where("trusted is not null").withColumn("label", F.col("trusted").cast("double"))
    if known.isEmpty() or table.where("trusted is null").isEmpty():
        return []
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxDepth=4, maxIter=10, seed=1)
    judged = trees.fit(assemble.transform(known)).transform(assemble.transform(table))
    rows = judged.select("features", "kind", "trusted", "n", vector_to_array("probability")[1].alias("score")).collect()
    taken = []
    for kind in range(len(KINDS)):
        of_kind = sorted((row for row in rows if row.kind == kind), key=lambda row: -row.score)
        right = total = 0
        least = 2.0
        for row in of_kind:
            if row.trusted is not None:
                right, total = right + row.n * row.trusted, total + row.n
                if right >= RIGHT_SHARE * total:
                    least = row.score
        taken += [row.features for row in of_kind if row.trusted is None and row.score >= least]
    return taken


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``doc_id`` and ``spans``.

    ``spans`` is sorted and holds ``kind`` (a position in ``KINDS``), ``start``, ``end``
    (characters, the end exclusive) and ``trusted``, false for spans that the trees have
    added. Added spans may lie within trusted ones, and a card number within what reads
    as a phone number. All trusted matches are kept.

    Every row is searched by itself, so repeated rows and ids stay as they are; a null or
    empty text has no spans. If the corpus has no trusted match to learn from, none are added.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Spans are few and small beside the texts, which are searched once.
    found = cut(documents.select(F.col(id_column).alias("doc_id"), proposals(text).alias("proposed")))
    seen = found.select(F.explode("proposed").alias("s")).groupBy("s.features", "s.trusted").agg(F.count("*").alias("n"))
    taken = convincing(seen)
    chosen = F.filter(
        "proposed", lambda s: F.coalesce(s["trusted"], s["features"].isin(taken) if taken else F.lit(False))
    )
    spans = F.transform(
        chosen,
        lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["trusted"].isNotNull().alias("trusted")
        ),
    )
    return found.select("doc_id", F.sort_array(spans).alias("spans"))
