"""Job entry points: each takes a Spark session and the folder holding the export tables.

Every job reads the four export tables (or the raw export line table) from
``tables_dir`` and returns a DataFrame; jobs that store results write them
under the shared store folder (see ``stockwise.session.store_root``). The
report date defaults to ``REPORT_DATE``; pass ``as_of`` for another month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import PREVIOUS_REPORT_DATE, REPORT_DATE, ReportConfig
from stockwise.functions import month_calendar
from stockwise.operators import demand as dm
from stockwise.operators import quality as qa
from stockwise.operators.forecast import demand_forecast as forecast_demand
from stockwise.operators.inventory import (
    Typed,
    TypedSources,
    brand_pairs as brand_pairs_op,
    filter_open_orders as filter_open_orders_op,
    keyed,
    lot_summary as lot_summary_op,
    open_order_lines as open_order_lines_op,
    product_catalog as product_catalog_op,
    stock_snapshot as stock_snapshot_op,
    union_sources as union_sources_op,
)
from stockwise.operators.joins import (
    coalesce_conflicts as coalesce_op,
    fan_out,
    join_stock_sales as join_stock_sales_op,
    key_universe,
    left_join,
    resolve_brand as resolve_brand_op,
)
from stockwise.operators.measures import add_measures
from stockwise.operators.ranking import add_abc_classes
from stockwise.plans import analyses as an
from stockwise.plans import purchasing as pu
from stockwise.plans.backtest import policy_backtest as replay_policies
from stockwise.plans.layout import report_layout as sheet_layout
from stockwise.plans.report import (
    ReportParts,
    line_positions,
    product_grain_positions,
    product_grain_report as grain_report_op,
    product_position as product_position_op,
    replenishment_report as report_op,
)
from stockwise.session import materialize, new_table_path, store_root
from stockwise.sources import exports as ex
from stockwise.sources import store
from stockwise.sources.tables import Sources, read_table

REQUIRED_COLUMNS = {
    "invoice_lines": ("product_code", "brand", "qty", "invoice_date"),
    "stock_levels": ("product_code", "brand", "on_hand", "inactive"),
}


def _cfg(as_of: dt.date) -> ReportConfig:
    return ReportConfig(as_of=as_of)


def _parts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> ReportParts:
    cfg = _cfg(as_of)
    return ReportParts(TypedSources(Sources.load(spark, tables_dir), cfg.open_statuses), cfg)


def _raw(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources.load(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


# --- scalar functions, as value profiles over the raw tables -------------------------------


def normalize_key(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return qa.key_values([s.sales, s.stock, s.orders, s.lots])


def clean_text(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return qa.brand_text_values([s.sales, s.stock])


def lenient_int(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return qa.number_values([s.sales.select("qty"), s.stock.select("on_hand"), s.lots.select("lot_qty")])


def parse_date(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return qa.date_values(s.sales, s.lots)


def month_label(spark, tables_dir):
    return dm.month_labels(_parts(spark, tables_dir).t.sales)


def inactive_flag(spark, tables_dir):
    return qa.inactive_values(_raw(spark, tables_dir).stock)


def transit_flag(spark, tables_dir):
    return qa.transit_values(_raw(spark, tables_dir).orders)


# --- projections and filters -------------------------------------------------------------


def filter_open_orders(spark, tables_dir):
    return filter_open_orders_op(_raw(spark, tables_dir).orders)


def stock_snapshot(spark, tables_dir):
    return stock_snapshot_op(_parts(spark, tables_dir).t.stock)


def open_order_lines(spark, tables_dir):
    return open_order_lines_op(_parts(spark, tables_dir).t.orders).drop("ordered_qty")


def preview_rows(spark, tables_dir):
    return qa.preview_rows(_raw(spark, tables_dir).orders)


def value_profile(spark, tables_dir):
    return qa.value_profile(_raw(spark, tables_dir).orders)


# --- demand ------------------------------------------------------------------------------


def monthly_demand(spark, tables_dir):
    return dm.monthly_demand(_parts(spark, tables_dir).t.sales)


def demand_pivot(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return dm.demand_pivot(p.t.sales, p.cfg.window)


def window_total(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return p.demand.select("product_code", "total_qty")


def mean_demand(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return dm.mean_demand(p.t.sales, p.cfg.window)


def active_month_avg(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return p.demand.select("product_code", "active_month_avg")


def demand_history_36(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return dm.demand_history(p.t.sales, p.cfg.history)


def smoothed_demand(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return dm.smoothed_demand(p.t.sales, p.cfg.history, alpha=0.3)


def brand_monthly_demand(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return dm.brand_monthly_demand(p.t.sales, p.cfg.window)


def demand_forecast(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    """Forecast the report month and the next from closed months only (up to the month before as_of)."""
    p = _parts(spark, tables_dir, as_of)
    train_until = month_calendar(as_of, 2)[0]
    keys = p.demand.select("product_code")
    f = forecast_demand(p.t.sales, as_of, train_until, keys=keys)
    return f.select("product_code", "month", "forecast")


def approx_distinct_products(spark, tables_dir):
    lines = dm.counted_lines(_parts(spark, tables_dir).t.sales)
    return lines.groupBy("month").agg(
        F.approx_count_distinct("product_code", rsd=0.005).cast("double").alias("distinct_products")
    )


def approx_top_products(spark, tables_dir, n: int = 20):
    """The top ``n`` products by window total, in one pass of partial sums and a top-n merge."""
    p = _parts(spark, tables_dir)
    totals = p.demand.select("product_code", F.col("total_qty").alias("est_qty"))
    return totals.orderBy(F.desc("est_qty"), "product_code").limit(n)


# --- per-product summaries ---------------------------------------------------------------


def lot_summary(spark, tables_dir):
    return lot_summary_op(_parts(spark, tables_dir).t.lots)


def brand_pairs(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return brand_pairs_op(p.t.sales, p.t.stock)


def product_catalog(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return product_catalog_op(p.t.lots, p.t.stock)


def union_sources(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return union_sources_op(p.t.lots, p.t.stock)


def multi_brand_products(spark, tables_dir):
    p = _parts(spark, tables_dir)
    b = p.sales_brands.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("brands"), F.array_sort(F.collect_list("brand")).alias("brand_list")
    )
    return b.filter(F.col("brands") >= 2)


# --- joins -------------------------------------------------------------------------------


def join_stock_sales(spark, tables_dir):
    p = _parts(spark, tables_dir)
    totals = p.demand.select("product_code", "total_qty")
    return join_stock_sales_op(p.stock_rows, totals).select(
        "product_code", "stock_src_order", "on_hand", "inactive", "total_qty"
    )


def _order_universe(p: ReportParts) -> DataFrame:
    """Keys of stock rows, the demand pivot and open lines (lots do not add rows here)."""
    return key_universe([p.stock_rows, p.sales_summary.filter("_counted"), p.lines])


def join_open_orders(spark, tables_dir):
    p = _parts(spark, tables_dir)
    j = fan_out(_order_universe(p), p.stock_rows.select("product_code", "stock_src_order"), p.lines)
    return j.select(
        "product_code", "stock_src_order", "po_src_order", "po_number",
        F.coalesce("in_transit", F.lit(False)).alias("in_transit"),
    )


def fill_measures(spark, tables_dir):
    p = _parts(spark, tables_dir)
    universe = _order_universe(p)
    totals = left_join(universe, p.demand.select("product_code", "total_qty"))
    j = fan_out(universe, p.stock_rows, p.lines, totals)
    return j.select(
        "product_code",
        "stock_src_order",
        "po_src_order",
        F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"),
        F.coalesce("in_transit", F.lit(False)).cast("bigint").alias("incoming"),
        F.coalesce("total_qty", F.lit(0)).cast("bigint").alias("total_qty"),
    )


def _measured(spark, tables_dir):
    return add_measures(fill_measures(spark, tables_dir), _cfg(REPORT_DATE))


def stock_balance(spark, tables_dir):
    return _measured(spark, tables_dir).select(
        "product_code", "stock_src_order", "po_src_order", "on_hand", "incoming", "balance"
    )


def stock_cover(spark, tables_dir):
    return _measured(spark, tables_dir).select(
        "product_code", "stock_src_order", "po_src_order", "total_qty", "balance", "cover_months"
    )


def buy_signal(spark, tables_dir):
    return _measured(spark, tables_dir).select(
        "product_code", "stock_src_order", "po_src_order", "cover_months", "buy"
    )


def reorder_quantity(spark, tables_dir):
    return _measured(spark, tables_dir).select(
        "product_code", "stock_src_order", "po_src_order", "total_qty", "balance", "reorder_qty"
    )


def join_names(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return left_join(p.universe, p.catalog)


def join_lots(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return left_join(p.universe, p.lots).select("product_code", "lot_count", "expiry", "last_purchase_date")


def backfill_last_purchase(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return left_join(p.universe, p.lots).select("product_code", "last_purchase_date")


def resolve_brand(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return resolve_brand_op(p.universe, p.sales_brands, p.stock_brands)


def coalesce_conflicts(spark, tables_dir):
    """Per report key, the stock catalog's brand and name, filled from the lot summary where missing."""
    p = _parts(spark, tables_dir)
    stock_first = keyed(p.t.stock).groupBy("product_code").agg(
        F.min_by(F.struct("product_name", "brand"), "src_order").alias("_s")
    ).select("product_code", "_s.product_name", "_s.brand")
    lots = lot_summary_op(p.t.lots).select("product_code", "brand")
    left = left_join(p.universe, stock_first)
    return coalesce_op(left, lots, ["product_code"], "left")


def attach_purchase_dates(spark, tables_dir):
    return an.attach_purchase_dates(_parts(spark, tables_dir))


# --- report ------------------------------------------------------------------------------


def product_position(spark, tables_dir):
    return product_position_op(_parts(spark, tables_dir))


def _validate_tables(s: Sources) -> None:
    for name, df in (("invoice_lines", s.sales), ("stock_levels", s.stock)):
        missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks required columns {missing}")
        if df.isEmpty():
            raise ValueError(f"{name} is empty: the report needs sales and stock")


def _audit(spark, s: Sources, run_id: str) -> None:
    tables = {"invoice_lines": s.sales, "stock_levels": s.stock, "po_lines": s.orders, "stock_lots": s.lots}
    store.write_run(qa.source_audit(tables), f"{store_root(spark)}/source_audit", run_id)


def stored_report(spark, tables_dir, as_of: dt.date = REPORT_DATE, run_id: str | None = None) -> DataFrame:
    """Validate inputs, audit them, build the report and store it under ``run_id`` (default: as_of)."""
    run_id = run_id or as_of.isoformat()
    s = _raw(spark, tables_dir)
    _validate_tables(s)
    _audit(spark, s, run_id)
    cfg = _cfg(as_of)
    parts = ReportParts(TypedSources(s, cfg.open_statuses), cfg)
    return store.write_run(report_op(parts), f"{store_root(spark)}/replenishment_report", run_id)


def replenishment_report(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    return stored_report(spark, tables_dir, as_of).drop(store.RUN_COLUMN)


def write_report(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    return stored_report(spark, tables_dir, as_of)


def report_layout(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    """The stored report with sheet headers and labelled flags."""
    return sheet_layout(replenishment_report(spark, tables_dir, as_of), _cfg(as_of))


def _report_rows(spark, tables_dir) -> DataFrame:
    return report_op(_parts(spark, tables_dir), keep_share=True)


def cumulative_share(spark, tables_dir):
    r = _report_rows(spark, tables_dir)
    return r.select("product_code", "po_number", "in_transit", "brand", "on_hand", "inactive", "total_qty", "share")


def abc_curve(spark, tables_dir):
    r = _report_rows(spark, tables_dir)
    return r.select(
        "product_code", "po_number", "in_transit", "brand", "on_hand", "inactive", "total_qty",
        "abc_qty", "abc_value", "abc_brand",
    )


def abc_class(spark, tables_dir):
    shares = _report_rows(spark, tables_dir).select("share").filter(F.col("share").isNotNull()).distinct()
    presets = (("geral", "geral"), ("marca_valor", "marca_valor"), ("marca", "marca"), ("other", "other"))
    return add_abc_classes(shares, presets)


def grand_total(spark, tables_dir):
    return an.grand_total(_parts(spark, tables_dir))


def sort_by_demand(spark, tables_dir):
    return an.sort_by_demand(line_positions(_parts(spark, tables_dir)))


def product_grain_report(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    return grain_report_op(_parts(spark, tables_dir, as_of))


def upsert_product_position(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    """Merge the product-grain report into a new standing table twice; the rerun changes nothing."""
    rows = grain_report_op(_parts(spark, tables_dir, as_of))
    path = new_table_path(spark, "product_position")
    store.merge_into(spark, path, rows, ["product_code"])
    return store.merge_into(spark, path, rows, ["product_code"])


def buy_list(spark, tables_dir):
    return an.buy_list(_parts(spark, tables_dir))


def stockout_buy_list(spark, tables_dir):
    return an.stockout_buy_list(product_grain_positions(_parts(spark, tables_dir)))


def dead_stock(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return an.dead_stock(p, product_grain_positions(p))


def inactive_with_demand(spark, tables_dir):
    return an.inactive_with_demand(product_grain_positions(_parts(spark, tables_dir)))


def incoming_by_order_qty(spark, tables_dir):
    return an.incoming_by_order_qty(_parts(spark, tables_dir))


def abc_by_brand(spark, tables_dir):
    return an.abc_by_brand(product_grain_positions(_parts(spark, tables_dir)))


def abc_by_revenue(spark, tables_dir):
    return an.abc_by_revenue(_parts(spark, tables_dir))


def abc_36_months(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return an.abc_36_months(p, p.universe)


def approx_abc_curve(spark, tables_dir):
    g = grain_report_op(_parts(spark, tables_dir), extra=("share",))
    return g.select("product_code", "share", "abc_qty")


def report_changes(spark, tables_dir, before: dt.date = PREVIOUS_REPORT_DATE, after: dt.date = REPORT_DATE):
    """Store the product-grain reports of two dates and compare what is stored."""
    path, runs = f"{store_root(spark)}/product_grain_report", []
    for as_of in (before, after):
        report = grain_report_op(_parts(spark, tables_dir, as_of))
        store.write_run(report, path, as_of.isoformat())
        runs.append(store.read_run(spark, path, as_of.isoformat(), report.schema))
    return an.run_changes(*runs)


# --- purchase planning -------------------------------------------------------------------


def supplier_lead_time(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return pu.supplier_lead_time(s.orders, s.deliveries)


def reorder_point(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    return pu.reorder_point(_parts(spark, tables_dir, as_of), supplier_lead_time(spark, tables_dir))


def draft_orders(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    """Store one draft order per supplier under the report date and read them back."""
    parts, deliveries = _parts(spark, tables_dir, as_of), _raw(spark, tables_dir).deliveries
    drafts = pu.draft_orders(parts, reorder_point(spark, tables_dir, as_of), deliveries)
    by_supplier = drafts.hint("rebalance", "supplier_code")
    path, run = f"{store_root(spark)}/draft_orders", as_of.isoformat()
    return store.write_run(by_supplier, path, run, partition_by=("supplier_code",)).drop(store.RUN_COLUMN)


def stock_projection(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    return pu.stock_projection(_parts(spark, tables_dir, as_of), _raw(spark, tables_dir).deliveries)


def expiry_risk(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    return pu.expiry_risk(_parts(spark, tables_dir, as_of), _raw(spark, tables_dir).lots)


def policy_backtest(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    p = _parts(spark, tables_dir, as_of)
    return replay_policies(p.t.sales, p.cfg)


# --- data quality ------------------------------------------------------------------------


def source_audit(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return qa.source_audit(
        {"invoice_lines": s.sales, "stock_levels": s.stock, "po_lines": s.orders, "stock_lots": s.lots}
    )


def duplicate_lines(spark, tables_dir):
    return qa.duplicate_lines(_raw(spark, tables_dir).sales)


def key_collisions(spark, tables_dir):
    s = _raw(spark, tables_dir)
    return qa.key_collisions([s.sales, s.stock, s.orders, s.lots])


def late_invoice_lines(spark, tables_dir, late_days: int = 30):
    return qa.late_invoice_lines(_raw(spark, tables_dir).sales, late_days)


def source_coverage(spark, tables_dir):
    p = _parts(spark, tables_dir)
    return qa.source_coverage(p.t.sales, p.t.stock, p.t.orders, p.t.lots)


# --- raw export files --------------------------------------------------------------------


def read_export(spark, tables_dir):
    return ex.read_export(_lines(spark, tables_dir))


def map_headers(spark, tables_dir):
    return ex.map_headers(_lines(spark, tables_dir))


def positional_column(spark, tables_dir):
    return ex.positional_column(_lines(spark, tables_dir))


def default_columns(spark, tables_dir):
    return ex.default_columns(_lines(spark, tables_dir))


def validate_inputs(spark, tables_dir):
    return ex.validate_inputs(_lines(spark, tables_dir))


def _ingest(spark, tables_dir, name: str, fn) -> DataFrame:
    """Parse one source from the raw lines, store typed rows and quarantine counts, read rows back."""
    rows, quarantine = fn(_lines(spark, tables_dir))
    root = store_root(spark)
    run = REPORT_DATE.isoformat()
    store.write_run(quarantine, f"{root}/quarantine_{name}", run)
    return store.write_run(rows, f"{root}/typed_{name}", run).drop(store.RUN_COLUMN)


def ingest_sales_export(spark, tables_dir):
    return _ingest(spark, tables_dir, "sales", ex.ingest_sales)


def ingest_stock_export(spark, tables_dir):
    return _ingest(spark, tables_dir, "stock", ex.ingest_stock)


def ingest_po_export(spark, tables_dir):
    return _ingest(spark, tables_dir, "orders", ex.ingest_orders).drop("ordered_qty")


def ingest_lot_export(spark, tables_dir):
    return _ingest(spark, tables_dir, "lots", ex.ingest_lots).drop("purchase_text")


def folder_reports(lines: DataFrame, cfg: ReportConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reports of every folder that passes validation, from raw export lines.

    Returns (report rows with folder, validation table, quarantine counts).
    """
    validation = ex.validate_inputs(lines)
    ok = materialize(ex.passing_folders(validation))
    sales, stock, orders, lots, quarantine = ex.typed_from_exports(lines, cfg.open_statuses)

    def keep(df: DataFrame) -> DataFrame:
        return df.join(ok, ["folder"], "left_semi")

    # Stock, order and lot rows feed several branches of the report; parse each file once.
    # Sales reach the report only through its (product, brand) summary, which is staged itself.
    typed = Typed(
        keep(sales), materialize(keep(stock)), materialize(keep(orders)), materialize(keep(lots)), by=("folder",)
    )
    return report_op(ReportParts(typed, cfg)), validation, quarantine


def report_from_directory(spark, directory: str, as_of: dt.date = REPORT_DATE, run_id: str | None = None):
    """The report from a directory of raw export files, stored under ``run_id`` (default: as_of).

    Fails if the sales or stock file is absent, has no data lines or lacks a required
    column; absent order and lot files count as empty. Malformed lines are left out, and
    their number is stored per file.
    """
    cfg, run, root = _cfg(as_of), run_id or as_of.isoformat(), store_root(spark)
    lines = ex.read_directory(spark, directory)
    validation = store.write_run(ex.validate_inputs(lines), f"{root}/directory_validation", run)
    ex.require_passing(validation, directory)
    *tables, quarantine = ex.typed_from_exports(lines, cfg.open_statuses)
    store.write_run(quarantine, f"{root}/directory_quarantine", run)
    report = report_op(ReportParts(Typed(*(t.drop("folder") for t in tables)), cfg))
    return store.write_run(report, f"{root}/directory_reports", run).drop(store.RUN_COLUMN)


def replenishment_report_by_folder(spark, tables_dir, as_of: dt.date = REPORT_DATE):
    """One report per export folder straight from the raw files; failed folders are recorded."""
    cfg = _cfg(as_of)
    run = as_of.isoformat()
    report, validation, quarantine = folder_reports(_lines(spark, tables_dir), cfg)
    root = store_root(spark)
    store.write_run(validation, f"{root}/folder_validation", run)
    store.write_run(quarantine, f"{root}/folder_quarantine", run)
    return store.write_run(report, f"{root}/folder_reports", run, partition_by=("folder",)).drop(store.RUN_COLUMN)

