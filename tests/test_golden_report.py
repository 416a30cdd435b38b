"""The report on a small hand-derived input: four products over four exports.

Values are made up; the expected rows follow from the report rules by hand.
"""

from __future__ import annotations

import datetime as dt

from stockwise.config import ReportConfig
from stockwise.operators.inventory import Typed
from stockwise.plans.report import ReportParts, product_grain_report, replenishment_report

AS_OF = dt.date(2024, 12, 15)

SALES = [
    ("A1", "Acme", "10", "05/01/2024"),
    ("A1", "Acme", "20", "20/01/2024"),
    ("A1", "Acme", "30.9", "10/06/2024"),
    ("A1", "Acme", "500", "10/06/2023"),
    ("B2", "Bolt", "23", "01/03/2024"),
    ("B2", "Bolt", "1", "20/12/2024"),
    ("C3", "Core", "8", "10/02/2024"),
    ("C3", "Core", "7", "10/03/2024"),
    ("C3", "Core", "-3", "10/04/2024"),
    ("C3", "Core", "1,5", "10/05/2024"),
    ("C3", "Core", "9", "31/02/2024"),
]
STOCK = [
    ("A1", "Alpha", "AcmeStock", "28", "Não"),
    ("B2", "Beta", "Bolt", "5", "Não"),
    ("C3", "Gamma", "Core", "0", "Não"),
    ("D4", "Delta", "Dyna", "9", "Sim"),
]
ORDERS = [
    ("B2", "100", "Pendente", "Não"),
    ("B2", "101", "Parcialm. Atend.", "Sim"),
    ("B2", "102", "Atendida", "Sim"),
    ("E5", "103", "Pendente", "Sim"),
]
LOTS = [
    ("A1", "Alpha lot", "LotCo", None, "10", "05/03/24"),
    ("A1", "Alpha lot", "LotCo", "01/01/2026", "10", "10/04/24"),
    ("A1", "Alpha lot", "LotCo", "01/06/2025", "8", "10/05/2024"),
    ("B2", "Beta lot", "LotCo", "01/09/2025", "5", "01/02/24"),
]

D = dt.date
# product_code, product_name, brand, inactive, po_number, in_transit, on_hand, incoming, balance, total_qty,
# active_month_avg, cover_months, buy, reorder_qty, lot_count, expiry, last_purchase_date, abc classes
EXPECTED = [
    ("A1", "Alpha lot", "Acme", False, None, False, 28, 0, 28, 60, 30, 6, False, 32, 3, "01/01/2026", D(2024, 4, 10), "BBC"),
    ("B2", "Beta lot", "Bolt", False, "100", False, 5, 0, 5, 24, 12, 2, True, 19, 1, "01/09/2025", D(2024, 2, 1), "BBC"),
    ("B2", "Beta lot", "Bolt", False, "101", True, 5, 1, 6, 24, 12, 3, True, 18, 1, "01/09/2025", D(2024, 2, 1), "CCC"),
    ("C3", "Gamma", "Core", False, None, False, 0, 0, 0, 12, 7, None, False, 12, None, None, None, "CCC"),
    ("D4", "Delta", "Dyna", True, None, False, 9, 0, 9, 0, None, None, False, 0, None, None, None, "CCC"),
    ("E5", None, None, False, "103", True, 0, 1, 1, 0, None, None, False, 0, None, None, None, "CCC"),
]


def golden_raw(spark):
    sales = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(SALES)], "src_order long, product_code string, brand string, qty string, invoice_date string"
    )
    stock = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(STOCK)],
        "src_order long, product_code string, product_name string, brand string, on_hand string, inactive string",
    )
    orders = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(ORDERS)],
        "src_order long, product_code string, po_number string, status string, in_transit string",
    )
    lots = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(LOTS)],
        "src_order long, product_code string, product_name string, brand string, expiry string, lot_qty string, "
        "last_purchase_date string",
    )
    return sales, stock, orders, lots


def golden_typed(spark) -> Typed:
    return Typed.from_raw(*golden_raw(spark))


def _rows(df):
    out = []
    for r in df.collect():
        out.append(
            (
                r.product_code, r.product_name, r.brand, r.inactive, r.po_number, r.in_transit, r.on_hand, r.incoming,
                r.balance, r.total_qty, r.active_month_avg, r.cover_months, r.buy, r.reorder_qty, r.lot_count,
                r.expiry, r.last_purchase_date, r.abc_qty + r.abc_value + r.abc_brand,
            )
        )
    return sorted(out, key=lambda x: (x[0], x[4] or ""))


def test_golden_report(spark):
    parts = ReportParts(golden_typed(spark), ReportConfig(as_of=AS_OF))
    report = replenishment_report(parts)
    assert _rows(report) == sorted(EXPECTED, key=lambda x: (x[0], x[4] or ""))


def test_golden_report_months(spark):
    parts = ReportParts(golden_typed(spark), ReportConfig(as_of=AS_OF))
    r = {(x.product_code, x.po_number): x for x in replenishment_report(parts).collect()}
    a1 = r[("A1", None)]
    assert (a1.m_2024_01, a1.m_2024_06, a1.m_2024_02) == (30, 30, 0)
    c3 = r[("C3", None)]
    assert (c3.m_2024_02, c3.m_2024_03, c3.m_2024_04, c3.m_2024_05) == (8, 7, -3, 0)
    assert r[("B2", "100")].m_2024_12 == 1
    for x in r.values():
        assert sum(x[f"m_2024_{m:02d}"] for m in range(1, 13)) == x.total_qty
        assert x.balance == x.on_hand + x.incoming


def test_golden_product_grain(spark):
    parts = ReportParts(golden_typed(spark), ReportConfig(as_of=AS_OF))
    g = {x.product_code: x for x in product_grain_report(parts).collect()}
    assert sorted(g) == ["A1", "B2", "C3", "D4", "E5"]
    b2 = g["B2"]
    assert (b2.incoming, b2.in_transit, b2.po_number, b2.balance, b2.cover_months) == (1, True, "100", 6, 3)
    # Grand total at product grain is 96, so A1 (60) holds a share of 0.625.
    assert (g["A1"].abc_qty, g["B2"].abc_qty, g["C3"].abc_qty) == ("B", "C", "C")


def test_zero_total_gives_null_classes(spark):
    t = golden_typed(spark)
    empty = t.sales.limit(0)
    parts = ReportParts(Typed(empty, t.stock, t.orders, t.lots), ReportConfig(as_of=AS_OF))
    rows = replenishment_report(parts).collect()
    assert rows and all(r.abc_qty is None and r.abc_value is None and r.abc_brand is None for r in rows)
    assert len(rows[0]) == 32


def test_case_and_padding_of_codes_do_not_matter(spark):
    from pyspark.sql import functions as F

    sales, stock, orders, lots = golden_raw(spark)
    messy = sales.withColumn("product_code", F.concat(F.lit(" "), F.lower("product_code"), F.lit("\t")))
    cfg = ReportConfig(as_of=AS_OF)
    a = replenishment_report(ReportParts(Typed.from_raw(sales, stock, orders, lots), cfg)).collect()
    b = replenishment_report(ReportParts(Typed.from_raw(messy, stock, orders, lots), cfg)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_report_does_not_depend_on_partitioning(spark, data_root):
    import os

    from stockwise.sources.tables import Sources

    s = Sources.load(spark, os.path.join(data_root, "sf0.001"))
    cfg = ReportConfig(as_of=AS_OF)
    a = replenishment_report(ReportParts(Typed.from_raw(s.sales, s.stock, s.orders, s.lots), cfg), rows_per_bucket=50)
    shuffled = [df.repartition(7) for df in (s.sales, s.stock, s.orders, s.lots)]
    b = replenishment_report(ReportParts(Typed.from_raw(*shuffled), cfg), rows_per_bucket=10**9)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
