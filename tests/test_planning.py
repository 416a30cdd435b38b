"""Purchase planning on small inputs derived by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stockwise import jobs

SALES = "src_order long, product_code string, brand string, qty string, invoice_date string"
STOCK = "src_order long, product_code string, product_name string, brand string, on_hand string, inactive string"
ORDERS = "src_order long, po_number string, product_code string, status string, in_transit string, ordered_qty string, issued_date string"
DELIVERIES = (
    "src_order long, po_number string, product_code string, supplier_code string, expected_date string, "
    "received_date string, delivery_qty string"
)
LOTS = (
    "src_order long, product_code string, product_name string, brand string, lot_code string, expiry string, lot_qty string, "
    "warehouse string, last_purchase_date string"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """STEADY sells 10 a month over three years, BURST 60 every sixth month, IDLE nothing."""
    months = [(y, m) for y in (2022, 2023, 2024) for m in range(1, 13)]
    sales = [("steady ", "10", f"05/{m:02d}/{y}") for y, m in months]
    sales += [("BURST", "60", f"05/{m:02d}/{y}") for y, m in months if m in (6, 12)]
    rows = {
        "invoice_lines": (SALES, [(i, k, "Acme", q, d) for i, (k, q, d) in enumerate(sales)]),
        "stock_levels": (STOCK, [(1, "STEADY", "s", "Acme", "15", "Não"), (2, "IDLE", "i", "Acme", "7", "Não")]),
        "po_lines": (ORDERS, [
            (1, "1", "STEADY", "Atendida", "Não", "5", "01/01/2024"), (2, "1", "OTHER", "Atendida", "Não", "5", "11/01/2024"),
            (3, "2", "STEADY", "Pendente", "Sim", "20", "01/12/2024"),
        ]),
        "po_deliveries": (DELIVERIES, [
            (1, "1", "STEADY", "S2", None, "14/03/2024", "5"), (2, "1", "steady", "S1", None, "26/05/2024", "5"),
            (3, "1", "STEADY", "S0", None, "31/12/2023", "5"), (4, "2", "STEADY", "S3", "01/11/2024", " ", "12"),
            (5, "2", "STEADY", "S3", "10/03/2025", None, "8"), (6, "2", "STEADY", "S3", "10/03/2026", None, "99"),
            (7, "2", "STEADY", "S3", None, None, "99"), (8, "9", "STEADY", "S3", "10/03/2025", None, "99"),
        ]),
        "stock_lots": (LOTS, [
            (1, "STEADY", "s", None, "L1", "20/01/2025", "5", "W", None), (2, "STEADY", "s", None, "L2", "14/02/2025", "5", "W", None),
            (3, "STEADY", "s", None, "L3", "01/12/2024", "5", "W", None), (4, "IDLE", "i", None, "L4", "01/01/2030", "7", "W", None),
            (5, "IDLE", "i", None, "L5", "01/01/2030", "0", "W", None), (6, "BURST", "b", None, "L6", "01/01/2025", "5", "W", None),
        ]),
    }
    folder = str(tmp_path_factory.mktemp("planning"))
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_lead_times_are_exact_medians(spark, tables):
    # 73 and 146 days after the order; the receipt before the order does not count.
    got = jobs.supplier_lead_time(spark, tables).collect()
    assert [tuple(r) for r in got] == [("STEADY", 2, pytest.approx(3.6), 4)]


def test_steady_demand_needs_no_safety_stock(spark, tables):
    got = {r.product_code: r for r in jobs.reorder_point(spark, tables).collect()}
    assert (got["STEADY"].safety_stock, got["STEADY"].reorder_point) == (0, pytest.approx(36))
    burst = got["BURST"]
    assert (burst.mean_demand, burst.lead_months) == (10, 6) and burst.demand_sd == pytest.approx(500**0.5)
    assert burst.reorder_point == pytest.approx(60 + 1.65 * 500**0.5 * 6**0.5)


def test_draft_orders_count_open_orders_as_stock(spark, tables):
    got = {r.product_code: tuple(r)[1:] for r in jobs.draft_orders(spark, tables).collect()}
    # STEADY has 15 in stock and 20 on order, one less than its reorder point.
    assert got == {"STEADY": ("S1", 35, 85), "BURST": (None, 0, 120)}


def test_projection_places_deliveries_in_time(spark, tables):
    got = {(r.product_code, r.month.month): (r.incoming, r.closing) for r in jobs.stock_projection(spark, tables).collect()}
    assert len(got) == 3 * 12
    assert [got["STEADY", m] for m in (1, 2, 3, 12)] == [(12, 17), (0, 7), (8, 5), (0, -85)]
    assert got["IDLE", 12] == (0, 7)


def test_lots_expire_before_they_are_sold(spark, tables):
    # 15 units at 120 a year last 45 days after 15 December.
    got = {r.lot_code: (r.days_left, r.cover_days) for r in jobs.expiry_risk(spark, tables).collect()}
    assert got == {"L1": (36, 45), "L3": (-14, 45), "L4": (1843, None)}


def test_backtest_carries_stock_and_orders(spark, tables):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.policy_backtest(spark, tables).collect()}
    # From 120 units, seven months of sales leave 50: 70 are ordered and arrive a month later, three times in all.
    assert got["STEADY", "buy"] == got["STEADY", "stockout"] == (3, 210, 0, 0, 90)
    # Stock lasts six months after the first burst and is gone after the second: only buying on stockout avoids losses.
    assert got["BURST", "buy"] == (0, 0, 120, 2, 0) and got["BURST", "stockout"] == (2, 240, 0, 0, 0)


def test_run_compared_with_itself_has_no_changes(spark, tables):
    assert jobs.report_changes(spark, tables, dt.date(2024, 12, 15), dt.date(2024, 12, 15)).count() == 0


@pytest.mark.parametrize("job", ["monthly_demand", "replenishment_report", "stock_snapshot", "reorder_point", "policy_backtest"])
def test_mistyped_folder_is_an_error(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="invoice_lines is missing|stock_levels is missing"):
        getattr(jobs, job)(spark, str(tmp_path))
