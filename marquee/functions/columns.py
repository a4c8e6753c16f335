"""Column expressions shared by the catalogue queries.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit categories that count as acting, and the professions that make a person an actor.
ACTING_CATEGORIES = ("actor", "actress")
ACTING_PROFESSIONS = ("actor", "actress")

# Year the catalogue's reports are pinned to when a fixed as-of year is wanted.
REPORT_YEAR = 2021


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_acting_credit(category: str | Column = "category") -> Column:
    """True for a credit of category exactly 'actor' or 'actress'; null stays null."""
    return col_of(category).isin(*ACTING_CATEGORIES)


def has_acting_profession(professions: str | Column = "primaryProfession") -> Column:
    """True when the list holds the exact item 'actor' or 'actress'; false otherwise.

    A null list or a list with only other (or null) items gives false.
    """
    arr = col_of(professions)
    hit = F.array_contains(arr, ACTING_PROFESSIONS[0]) | F.array_contains(arr, ACTING_PROFESSIONS[1])
    return F.coalesce(hit, F.lit(False))


def release_decade(year: str | Column = "startYear") -> Column:
    """Year rounded down to a multiple of ten (1999 -> 1990, -5 -> -10), as smallint."""
    y = col_of(year).cast("int")
    return (y - F.pmod(y, F.lit(10))).cast("smallint")


def birth_decade(year: str | Column = "birthYear") -> Column:
    """Year divided by ten, truncated toward zero, times ten, as smallint."""
    y = col_of(year).cast("int")
    return (y - y % 10).cast("smallint")


def as_of_year_col(as_of_year: int | None) -> Column:
    """The year ages are measured at: a fixed year, or the current year."""
    return F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())


def actor_age(
    birth: str | Column = "birthYear",
    death: str | Column = "deathYear",
    as_of_year: int | None = None,
) -> Column:
    """Death year, or else the as-of year, minus birth year, as smallint."""
    end = F.coalesce(col_of(death).cast("int"), as_of_year_col(as_of_year))
    return (end - col_of(birth).cast("int")).cast("smallint")


def exact_mean_5(value: str | Column) -> Column:
    """Mean of a decimal(10,1) column, exact, rounded half up to 5 places: decimal(14,5)."""
    return F.avg(col_of(value).cast("decimal(10,1)")).cast("decimal(14,5)")


def weighted_mean_5(value: str | Column, weight: str | Column) -> Column:
    """Aggregate: mean of a decimal(10,1) column where each row stands for ``weight`` rows.

    Computed exactly as ``avg`` computes it over the expanded rows (a decimal(20,1)
    sum divided by a decimal(20,0) count, then rounded half up to 5 places), so
    pre-aggregated counts give the same decimal(14,5) result as the raw rows.
    Null values are left out; null if no value remains.
    """
    v = col_of(value).cast("decimal(10,1)")
    w = F.when(v.isNotNull(), col_of(weight))
    total = F.sum(v * w).cast("decimal(20,1)")
    count = F.sum(w)
    return F.when(count > 0, (total / count.cast("decimal(20,0)")).cast("decimal(14,5)"))


def round_mean_2(mean5: str | Column) -> Column:
    """A 5-place mean rounded half up to 2 places (6.00500 -> 6.01)."""
    return col_of(mean5).cast("decimal(10,2)")


def default_active_years(span: str | Column = "active_years") -> Column:
    """An unknown career span shown as 0 on a page."""
    return F.coalesce(col_of(span), F.lit(0).cast("smallint"))


def format_line(template: str, *values: str | Column) -> Column:
    """A labelled text line: ``template`` with ``%s`` slots filled by the values (null as 'null')."""
    return F.format_string(template, *[text_or_null(v) for v in values])


def list_to_slots(arr: str | Column) -> Column:
    """A ranked list as a map from its 0-based position (as text) to the item."""
    a = col_of(arr)
    keys = F.transform(a, lambda _x, i: i.cast("string"))
    return F.map_from_arrays(keys, a)


def join_list(arr: str | Column, sep: str = "\t") -> Column:
    """List items joined with ``sep`` in stored order."""
    return F.array_join(col_of(arr), sep)


def text_or_null(c: str | Column) -> Column:
    """Value as text, with null written as 'null'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))
