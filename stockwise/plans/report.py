"""The replenishment report.

For each product the report answers: what sold in each report month, how many
months the stock will last, whether to buy, how much, and which ABC class the
product is in.

``ReportParts`` derives the per-source tables once (stock rows, open lines,
demand, lot summary, names, brands) from typed inputs; the position and report
functions join them on the product key. Demand is aggregated per product
before any join, so the fan-out of stock rows x order lines never multiplies
invoice lines. The pre-ABC table is materialised once, because the ABC curve
reads it three times (count, bound sample, final plan).

The scope ``by`` (for example ``('folder',)``) keeps independent report inputs
apart: it joins every key, groups every aggregate and partitions the ABC curve.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import ReportConfig
from stockwise.functions import month_column, month_start
from stockwise.operators.demand import add_window_measures, month_sum_sql
from stockwise.operators.inventory import (
    Typed,
    keyed,
    lot_summary,
    open_order_lines,
    product_catalog,
    stock_brands,
    stock_snapshot,
)
from stockwise.operators.joins import fan_out, key_universe, left_join
from stockwise.operators.measures import add_measures
from stockwise.operators.ranking import add_abc_classes, cumulative_share
from stockwise.session import materialize

POSITION_COLUMNS = (
    "product_code", "product_name", "brand", "inactive", "in_transit", "lot_count", "expiry",
    "po_number", "incoming", "balance", "cover_months", "buy", "reorder_qty", "last_purchase_date",
    "total_qty", "on_hand",
)
ABC_COLUMNS = ("abc_qty", "abc_value", "abc_brand")
# Order of the line-grain report rows on the ABC curve; ties fall back to row identity.
LINE_ORDER = ("product_code", "po_number", "in_transit", "brand", "on_hand", "inactive")
LINE_IDENTITY = ("stock_src_order", "po_src_order", "sales_brand", "stock_brand")


def report_columns(cfg: ReportConfig) -> list[str]:
    head = [c for c in POSITION_COLUMNS if c not in ("total_qty", "on_hand")]
    months = [month_column(m) for m in cfg.window]
    return [*head, *ABC_COLUMNS, *months, "active_month_avg", "total_qty", "on_hand"]


class ReportParts:
    """Per-source tables of one report, each keyed by scope and product."""

    def __init__(self, typed: Typed, cfg: ReportConfig):
        self.t = typed
        self.cfg = cfg
        self.by = typed.by

    @cached_property
    def stock_rows(self) -> DataFrame:
        return stock_snapshot(self.t.stock, self.by).withColumnRenamed("src_order", "stock_src_order")

    @cached_property
    def lines(self) -> DataFrame:
        return (
            open_order_lines(self.t.orders, self.by)
            .withColumnRenamed("src_order", "po_src_order")
            .drop("status")
        )

    @cached_property
    def sales_summary(self) -> DataFrame:
        """Invoice lines reduced once to (product, brand): window month sums and a counted flag.

        Demand and the sales brands both derive from this table, so the invoice
        lines (by far the largest input) are scanned and shuffled once per
        report, as map-side partial sums. It is materialised because the
        report reads it through several branches.
        """
        lines = keyed(self.t.sales).withColumn("_month", month_start("invoice_date"))
        sums = [F.expr(e) for e in month_sum_sql(self.cfg.window, month="_month", cond="invoice_date IS NOT NULL")]
        agg = lines.groupBy(*self.by, "product_code", "brand").agg(
            F.bool_or(F.col("invoice_date").isNotNull()).alias("_counted"), *sums
        )
        return materialize(agg)

    @cached_property
    def demand(self) -> DataFrame:
        """Demand pivot keys (a counted line in any month): month columns, total_qty, active_month_avg."""
        names = [month_column(m) for m in self.cfg.window]
        d = (
            self.sales_summary.groupBy(*self.by, "product_code")
            .agg(
                F.bool_or("_counted").alias("_counted"),
                *[F.expr(f"CAST(coalesce(sum({n}), 0) AS BIGINT) AS {n}") for n in names],
            )
            .filter("_counted")
            .drop("_counted")
        )
        return add_window_measures(d, self.cfg.window)

    @cached_property
    def lots(self) -> DataFrame:
        return lot_summary(self.t.lots, self.by).drop("brand", "lot_qty")

    @cached_property
    def catalog(self) -> DataFrame:
        return product_catalog(self.t.lots, self.t.stock, self.by)

    @cached_property
    def sales_brands(self) -> DataFrame:
        """Distinct non-missing brands each product was sold under, dated or not."""
        s = self.sales_summary.filter(F.col("brand").isNotNull())
        return s.select(*self.by, "product_code", "brand")

    @cached_property
    def stock_brands(self) -> DataFrame:
        return stock_brands(self.t.stock, self.by)

    @cached_property
    def universe(self) -> DataFrame:
        """Keys of stock rows, demand pivot, open lines and lot summary.

        Taken from the rows under those tables (a counted sales line, a keyed lot)
        rather than from the aggregates, so one distinct aggregation makes it.
        """
        demand_keys = self.sales_summary.filter("_counted")
        return key_universe([self.stock_rows, demand_keys, self.lines, keyed(self.t.lots)], self.by)


def _fill_position(df: DataFrame, cfg: ReportConfig) -> DataFrame:
    months = {month_column(m): F.expr(f"CAST(coalesce({month_column(m)}, 0) AS BIGINT)") for m in cfg.window}
    filled = df.withColumns(
        {
            "on_hand": F.coalesce("on_hand", F.lit(0)).cast("bigint"),
            "inactive": F.coalesce("inactive", F.lit(False)),
            "in_transit": F.coalesce("in_transit", F.lit(False)),
            "total_qty": F.coalesce("total_qty", F.lit(0)).cast("bigint"),
            **months,
        }
    )
    if "incoming" not in df.columns:
        if cfg.incoming == "ordered_qty":
            filled = filled.withColumn("incoming", F.coalesce("ordered_qty", F.lit(0)).cast("bigint"))
        else:
            filled = filled.withColumn("incoming", F.col("in_transit").cast("bigint"))
    return filled


def line_positions(parts: ReportParts) -> DataFrame:
    """Line grain: per key, stock rows x open lines x sales brands x stock brands.

    Carries the row identity columns (stock_src_order, po_src_order, sales_brand,
    stock_brand) besides the report columns.
    """
    by = parts.by
    # Sales brands x stock brands, each empty side one null: the brand combinations of resolve_brand.
    facts = left_join(parts.universe, parts.sales_brands.withColumnRenamed("brand", "sales_brand"), by)
    facts = left_join(facts, parts.stock_brands.withColumnRenamed("brand", "stock_brand"), by)
    facts = facts.withColumn("brand", F.coalesce("sales_brand", "stock_brand"))
    for side in (parts.catalog, parts.lots, parts.demand):
        facts = left_join(facts, side, by)
    p = fan_out(parts.universe, parts.stock_rows, parts.lines, facts, by)
    p = _fill_position(p, parts.cfg)
    return add_measures(p, parts.cfg)


def product_position(parts: ReportParts) -> DataFrame:
    return line_positions(parts).select(*parts.by, *POSITION_COLUMNS)


def _line_order(cfg: ReportConfig):
    return [-F.col("total_qty"), *[F.col(c) for c in LINE_ORDER], *[F.col(c) for c in LINE_IDENTITY]]


def with_abc(
    df: DataFrame, order, cfg: ReportConfig, by: tuple[str, ...], rows_per_bucket: int | None = None
) -> DataFrame:
    shared = cumulative_share(df, order, "total_qty", by, rows_per_bucket=rows_per_bucket, measure_leads=True)
    return add_abc_classes(shared, cfg.abc_presets)


def replenishment_report(
    parts: ReportParts, rows_per_bucket: int | None = None, keep_share: bool = False
) -> DataFrame:
    """The line-grain report: position, month columns, means and ABC classes."""
    cfg, by = parts.cfg, parts.by
    pre = materialize(line_positions(parts))
    ranked = with_abc(pre, _line_order(cfg), cfg, by, rows_per_bucket)
    extra = ["share"] if keep_share else []
    return ranked.select(*by, *report_columns(cfg), *extra)


def product_grain_positions(parts: ReportParts) -> DataFrame:
    """One row per key: stock summed, orders counted, smallest brand of sales, else of stock."""
    cfg, by = parts.cfg, parts.by
    stock = parts.stock_rows.groupBy(*by, "product_code").agg(
        F.sum("on_hand").alias("on_hand"), F.bool_or("inactive").alias("inactive")
    )
    if cfg.incoming == "ordered_qty":
        incoming = F.sum("ordered_qty")
    else:
        incoming = F.count_if(F.col("in_transit"))
    lines = parts.lines.groupBy(*by, "product_code").agg(
        incoming.cast("bigint").alias("incoming"),
        F.bool_or("in_transit").alias("in_transit"),
        F.min("po_number").alias("po_number"),
        F.count(F.lit(1)).alias("open_lines"),
    )
    sb = parts.sales_brands.groupBy(*by, "product_code").agg(F.min("brand").alias("sales_brand"))
    kb = parts.stock_brands.groupBy(*by, "product_code").agg(F.min("brand").alias("stock_brand"))
    p = parts.universe
    for side in (stock, lines, sb, kb, parts.catalog, parts.lots, parts.demand):
        p = left_join(p, side, by)
    p = p.withColumn("brand", F.coalesce("sales_brand", "stock_brand"))
    p = _fill_position(p, cfg).withColumns(
        {
            "incoming": F.coalesce("incoming", F.lit(0)).cast("bigint"),
            "open_lines": F.coalesce("open_lines", F.lit(0)).cast("bigint"),
        }
    )
    return add_measures(p, cfg)


def product_grain_report(
    parts: ReportParts, rows_per_bucket: int | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The report with exactly one row per product; ABC ties broken by product_code."""
    cfg, by = parts.cfg, parts.by
    pre = materialize(product_grain_positions(parts))
    ranked = with_abc(pre, [-F.col("total_qty"), F.col("product_code")], cfg, by, rows_per_bucket)
    return ranked.select(*by, *report_columns(cfg), *extra)


def build_report(parts: ReportParts, rows_per_bucket: int | None = None) -> DataFrame:
    """The report at the grain the config names: 'line' (default) or 'product'."""
    if parts.cfg.grain == "product":
        return product_grain_report(parts, rows_per_bucket)
    return replenishment_report(parts, rows_per_bucket)
