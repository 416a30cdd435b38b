"""Cleaning and parsing rules on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockwise.functions import (
    abc_class,
    clean_brand,
    clean_text,
    inactive_flag,
    is_open_status,
    lenient_int,
    month_calendar,
    month_label,
    normalize_key,
    parse_lots_date,
    parse_sales_date,
    transit_flag,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_key(spark):
    values = ["a1", " A1 ", "\tA1 ", "007", "", "   ", None, "a 1", "x-9."]
    assert _one(spark, normalize_key, values) == ["A1", "A1", "A1", "007", None, None, None, "A 1", "X-9."]


def test_normalize_key_is_idempotent(spark):
    values = [" ab ", "　c ", "D"]
    once = _one(spark, normalize_key, values)
    assert _one(spark, normalize_key, once) == once


def test_clean_text_and_brand(spark):
    values = [" Trelux ", "trelux", "nan", " NaN ", "", None, "a  b"]
    assert _one(spark, clean_text, values) == ["Trelux", "trelux", "nan", "NaN", None, None, "a  b"]
    assert _one(spark, clean_brand, values) == ["Trelux", "trelux", None, None, None, None, "a  b"]


def test_lenient_int(spark):
    values = ["3.9", "-3.9", "1,5", "1.234", "1d", "NaN", "", None, "-", "2.500", " 7 ", "1e3", "abc", "N/D"]
    assert _one(spark, lenient_int, values) == [3, -3, 0, 1, 0, 0, 0, 0, 0, 2, 7, 1000, 0, 0]


def test_sales_dates(spark):
    values = ["5/3/2024", "05/03/2024", "31/02/2024", "2024-03-05", "05/03/24", None, "", " 05/03/2024", "1/13/2024"]
    expected = [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None, None, None]
    assert _one(spark, parse_sales_date, values) == expected


def test_lots_dates(spark):
    values = ["05/03/70", "05/03/69", "05/03/68", "05/03/2024", "31/02/24", "1/1/00", "2024-07-19", None]
    expected = [
        dt.date(1970, 3, 5), dt.date(1969, 3, 5), dt.date(2068, 3, 5), None, None, dt.date(2000, 1, 1), None, None,
    ]
    assert _one(spark, parse_lots_date, values) == expected


def test_flags(spark):
    assert _one(spark, inactive_flag, [" SIM ", "S", "", None, "1", "Inativo", "Ativo", "0", "Não"]) == [
        True, False, False, False, True, True, False, False, False,
    ]
    assert _one(spark, transit_flag, ["assim", "Não", "Sim - parcial", "SIM", "S", None, ""]) == [
        True, False, True, True, False, False, False,
    ]
    assert _one(spark, is_open_status, ["Pendente", "pendente", "Pendente ", "Parcialm. Atend.", None, "Atendida"]) == [
        True, False, False, True, False, False,
    ]


def test_abc_cuts_are_inclusive(spark):
    shares = [0.2, 0.2000001, 0.75, 0.76, None, 1.3]
    assert _one(spark, lambda c: abc_class(c, "geral"), shares, "double") == ["A", "B", "B", "C", None, "C"]
    assert _one(spark, lambda c: abc_class(c, "unknown"), [0.0, 0.5, 1.0, 1.1], "double") == ["A", "B", "B", "C"]


def test_month_calendar_and_label(spark):
    cal = month_calendar(dt.date(2024, 12, 15), 36)
    assert cal[0] == dt.date(2022, 1, 1) and cal[-1] == dt.date(2024, 12, 1) and len(cal) == 36
    assert month_calendar(dt.date(2024, 2, 29), 3) == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert _one(spark, month_label, [dt.date(2024, 3, 1)], "date") == ["March, 2024"]


@pytest.mark.parametrize("bad", ["2024-13-01", "00/01/2024", "32/12/2023", "15/13/2022"])
def test_impossible_sales_dates(spark, bad):
    assert _one(spark, parse_sales_date, [bad]) == [None]
