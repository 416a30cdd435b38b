"""Cleaning rules against plain-Python versions of the same rules on random odd texts."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from stockwise.functions import lenient_int, normalize_key, parse_lots_date, parse_sales_date

ALPHABET = list("0123456789+-.,eE /dN") + ["\t", "\xa0", " ", "a", "ç"]


def _texts(n: int, seed: int, alphabet=ALPHABET, max_len: int = 8) -> list:
    rnd = random.Random(seed)
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, max_len))))
    return out


def _py_int(t):
    if t is None:
        return 0
    s = t.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return 0
    v = float(s)
    if math.isinf(v) or abs(v) >= 2**63:
        return 0
    return int(v)


def _py_key(t):
    if t is None:
        return None
    s = t.strip().upper()
    return s or None


def _py_date(t, two_digit: bool):
    if t is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})" if two_digit else r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    d, mo, y = (int(x) for x in m.groups())
    if two_digit:
        y = 1900 + y if y >= 69 else 2000 + y
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _spark(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return {r.i: r.o for r in df.select("i", expr(F.col("v")).alias("o")).collect()}


def test_lenient_int_matches_python(spark):
    values = _texts(400, 1)
    got = _spark(spark, lenient_int, values)
    assert all(got[i] == _py_int(v) for i, v in enumerate(values))


def test_normalize_key_matches_python(spark):
    values = _texts(400, 2)
    got = _spark(spark, normalize_key, values)
    assert all(got[i] == _py_key(v) for i, v in enumerate(values))


def test_dates_match_python(spark):
    rnd = random.Random(3)
    values = [None, ""]
    for _ in range(400):
        d, m = rnd.randint(0, 33), rnd.randint(0, 14)
        y = rnd.choice([rnd.randint(0, 99), rnd.randint(1900, 2100)])
        sep = rnd.choice(["/", "/", "/", "-"])
        values.append(f"{d:0{rnd.randint(1, 2)}d}{sep}{m:0{rnd.randint(1, 2)}d}{sep}{y:02d}")
    sales = _spark(spark, parse_sales_date, values)
    lots = _spark(spark, parse_lots_date, values)
    assert all(sales[i] == _py_date(v, False) for i, v in enumerate(values))
    assert all(lots[i] == _py_date(v, True) for i, v in enumerate(values))
