"""The annual-salary rules against a plain-Python statement of them, on
random text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from survrate.functions.salary import annualize_salary, quarantine_reason

INT_TEXT = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)")
FLOAT_TEXT = re.compile(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *")
LOW, HIGH = -2**31, 2**31 - 1


def annual(text, period):
    if period in ("Monthly", "Weekly"):
        if text is None or not FLOAT_TEXT.fullmatch(text):
            return None
        v = float(text.strip(" ")) * (12 if period == "Monthly" else 52)
        if math.isnan(v):
            return 0
        return int(max(LOW, min(HIGH, v)))
    if text is None or not INT_TEXT.fullmatch(text):
        return None
    whole = re.sub(r"[.][0-9]*\Z", "", text)
    if whole in ("", "+", "-"):
        return 0
    n = int(whole)
    return n if LOW <= n <= HIGH else None


# Made-up salary texts: digits, signs, dots, commas, exponents, spaces, a line
# break, letters and non-ASCII digits.
pieces = st.sampled_from(["0", "1", "7", "9", "00", "123", "99999999999", ".", ",", "+", "-", "e", "E",
                          " ", "\t", "\n", "a", "NA", "٣", "1e5", "2147483647", "2147483648"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=6).map("".join))
periods = st.sampled_from(["Yearly", "Monthly", "Weekly", "yearly", "Daily", "NA", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(texts, periods), min_size=300, max_size=300))
def test_annualize_matches_statement(spark, rows):
    df = spark.createDataFrame(rows, "t string, p string")
    got = df.select("t", "p", annualize_salary(F.col("t"), F.col("p")).alias("a"),
                    quarantine_reason(F.col("t"), F.col("p")).alias("r")).collect()
    for r in got:
        assert r.a == annual(r.t, r.p), (r.t, r.p, r.a)
        if r.a is None and r.t is not None:
            integer_rule = r.p not in ("Monthly", "Weekly")
            expect = "out_of_range" if integer_rule and INT_TEXT.fullmatch(r.t) else "not_a_number"
            assert r.r == expect, (r.t, r.p, r.r)
