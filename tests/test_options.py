"""Report options, each in both positions, on the hand-made golden input."""

from __future__ import annotations

from test_golden_report import AS_OF, golden_raw

from stockwise.config import ReportConfig
from stockwise.operators.inventory import Typed
from stockwise.plans.report import ReportParts, build_report


def _report(spark, **opts):
    sales, stock, orders, lots = golden_raw(spark)
    orders = orders.withColumn("ordered_qty", orders.po_number.substr(3, 1))
    parts = ReportParts(Typed.from_raw(sales, stock, orders, lots), ReportConfig(as_of=AS_OF, **opts))
    return build_report(parts).collect()


def test_buy_on_stockout(spark):
    off = {(r.product_code, r.po_number): r.buy for r in _report(spark)}
    on = {(r.product_code, r.po_number): r.buy for r in _report(spark, buy_on_stockout=True)}
    assert off[("C3", None)] is False and on[("C3", None)] is True
    assert off[("D4", None)] is False and on[("D4", None)] is False


def test_grain(spark):
    line = _report(spark)
    product = _report(spark, grain="product")
    assert len(line) == 6 and len(product) == 5
    assert len({r.product_code for r in product}) == len(product)


def test_incoming_from_ordered_quantity(spark):
    flag = {(r.product_code, r.po_number): r.incoming for r in _report(spark)}
    qty = {(r.product_code, r.po_number): r.incoming for r in _report(spark, incoming="ordered_qty")}
    assert flag[("B2", "100")] == 0 and qty[("B2", "100")] == 0
    assert flag[("B2", "101")] == 1 and qty[("B2", "101")] == 1
    assert flag[("E5", "103")] == 1 and qty[("E5", "103")] == 3
    grain = {r.product_code: r.incoming for r in _report(spark, grain="product", incoming="ordered_qty")}
    assert grain["B2"] == 1 and grain["E5"] == 3
