"""Text primitives against Python's own white-space definition, on
generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from platecheck.functions.parse import lenient_double
from platecheck.functions.text import squish, strip

WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]
# Zero-width space and byte-order mark are not white space and must survive.
ALPHABET = st.sampled_from(WHITESPACE + list("ab9.-+eE Ñß_") + ["\u200b", "\ufeff"])
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=50, max_size=80))
def test_strip_and_squish_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: (r.t, r.q) for r in df.select("i", strip("s").alias("t"), squish("s").alias("q")).collect()}
    for i, t in enumerate(texts):
        collapsed = " ".join(t.split())
        assert got[i] == (t.strip(), collapsed or None), repr(t)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from(list("0123456789.-+eE xN")), max_size=8), min_size=50, max_size=80))
def test_lenient_double_matches_plain_decimal_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.x for r in df.select("i", lenient_double("s").alias("x")).collect()}
    for i, t in enumerate(texts):
        s = t.strip()
        expected = float(s) if DECIMAL.fullmatch(s) else None
        assert got[i] == expected, repr(t)
