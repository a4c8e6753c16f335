"""Generated field values parse exactly as the text-format rules say."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.sources.delivered import parse_decimal, parse_flag, parse_integer

# Made-up field texts: digits (ASCII and full-width), signs, points, spaces and letters.
FIELD = st.one_of(
    st.text(alphabet=list("0123456789+-. \taxeE１２"), max_size=14),
    st.sampled_from(["1", "0", "true", "TRUE", "False", "yes", "", "999999999.95", "32768", "-32768", "+7", "7."]),
)
FIELDS = st.lists(FIELD, min_size=1, max_size=300)


def py_int(s, lo, hi):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def py_dec(s):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    v = Decimal(s).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1000000000") else None


def py_flag(s):
    return {"1": True, "true": True, "0": False, "false": False}.get(s.lower())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=FIELDS)
def test_numbers_and_flags(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        parse_integer(F.col("v"), "smallint").alias("s"),
        parse_integer(F.col("v"), "int").alias("i"),
        parse_decimal(F.col("v")).alias("d"),
        parse_flag(F.col("v")).alias("f"),
    ).collect()
    for r in got:
        assert r.s == py_int(r.v, -32768, 32767)
        assert r.i == py_int(r.v, -(2**31), 2**31 - 1)
        assert r.d == py_dec(r.v)
        assert r.f == py_flag(r.v)
