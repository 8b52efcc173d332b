"""Column functions against plain-Python versions on generated text."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from statpanel.functions import strip_footnotes, trim_ws, whole_number
from statpanel.functions.text import UNICODE_WHITESPACE

PIECES = st.sampled_from(["", " ", "\t", " ", "　", "\n", "np", "-", "NaN", "12", "12.0", "0.5", "1e2",
                          "+3", "(a)", "(Ab)", "(abcd)", "®", ".", "Total", "x y", "é"])
TEXT = st.lists(PIECES, max_size=6).map("".join)


def py_trim(v):
    return None if v is None else v.strip(UNICODE_WHITESPACE)


def py_whole(v):
    if v is None:
        return None
    t = py_trim(v)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return int(d) if d == d.to_integral_value() and abs(d) < 2 ** 63 else None


def py_footnotes(v):
    v = re.sub(r"[\r\n]", " ", v).replace("®", "")
    v = re.sub(r"\([A-Za-z]{1,3}\)", "", v)
    v = re.sub(f"[{re.escape(UNICODE_WHITESPACE)}]+", " ", v)
    return v.strip(" .")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(trim_ws("v"), whole_number("v"), strip_footnotes("v")).collect()
    for v, (t, n, f) in zip(values, rows):
        assert t == py_trim(v)
        assert n == py_whole(v)
        assert f == (None if v is None else py_footnotes(v))
