"""The Spark parsers agree with a plain-Python statement of the same rules on generated text."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.cleaning import parse_column

PAD = st.sampled_from(["", " ", "  ", "\t", " \t "])
NUMBERISH = st.text(alphabet="0123456789.-eE,$ NA", min_size=0, max_size=22)
DATEISH = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{d:02d}/{m:02d}/{y:04d}", st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 9)),
    st.sampled_from(["", "NA", "n/a", "unknown"]))


def py_value(s):
    if s is None:
        return None
    t = s.strip(" \t")
    return None if t in ("", "NA") else t


def py_long(t):
    if re.fullmatch(r"-?[0-9]+", t) and -(2 ** 63) <= int(t) < 2 ** 63:
        return int(t)
    return None


def py_money(t):
    if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t) and abs(Decimal(t)) < Decimal(10) ** 16:
        return Decimal(t).quantize(Decimal("0.01"))
    return None


def py_date(t, day_first):
    pattern = r"([0-9]{2})/([0-9]{2})/([0-9]{4})" if day_first else r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    m = re.fullmatch(pattern, t)
    if not m:
        return None
    a, b, c = (int(x) for x in m.groups())
    y, mo, d = (c, b, a) if day_first else (a, b, c)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


PY = {schemas.LONG: py_long, schemas.MONEY: py_money,
      schemas.DATE_ISO: lambda t: py_date(t, False), schemas.DATE_DMY: lambda t: py_date(t, True)}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(PAD, NUMBERISH, PAD, DATEISH, PAD), min_size=50, max_size=150))
def test_parsers_match_python(spark, samples):
    rows = [(f"{a}{n}{b}", f"{b}{d}{c}") for a, n, b, d, c in samples] + [(None, None)]
    df = spark.createDataFrame(rows, "n string, d string")
    exprs = []
    for kind, col in ((schemas.LONG, "n"), (schemas.MONEY, "n"), (schemas.DATE_ISO, "d"), (schemas.DATE_DMY, "d")):
        value, bad = parse_column(F.col(col), kind)
        exprs += [value.alias(f"{kind}_v"), bad.alias(f"{kind}_bad")]
    got = df.select("n", "d", *exprs).collect()
    for r in got:
        for kind, col in ((schemas.LONG, "n"), (schemas.MONEY, "n"), (schemas.DATE_ISO, "d"), (schemas.DATE_DMY, "d")):
            t = py_value(r[col])
            expected = None if t is None else PY[kind](t)
            assert r[f"{kind}_v"] == expected, (kind, r[col])
            assert r[f"{kind}_bad"] == (t is not None and expected is None), (kind, r[col])
