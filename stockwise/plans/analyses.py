"""Analyses on top of the report: buy lists, ABC variants and exception lists.

Each works at product grain or on the per-source tables of ``ReportParts``
and adds at most one further aggregation or join on the product key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import abc_class, parse_sales_date
from stockwise.operators.demand import add_window_measures, counted_lines, last_sale_month, product_demand
from stockwise.operators.inventory import keyed
from stockwise.operators.joins import join_stock_sales, left_join
from stockwise.operators.measures import buy_signal, cover_months, reorder_quantity
from stockwise.operators.ranking import cumulative_share, running_totals
from stockwise.plans.report import ReportParts, product_grain_positions
from stockwise.session import materialize


def buy_list(parts: ReportParts) -> DataFrame:
    """Products to buy and how many units, from sales and stock alone (incoming is 0)."""
    cfg = parts.cfg
    totals = parts.demand.select(*parts.by, "product_code", "total_qty")
    j = join_stock_sales(parts.stock_rows, totals, parts.by)
    on_hand = F.coalesce("on_hand", F.lit(0)).cast("bigint")
    total = F.coalesce("total_qty", F.lit(0)).cast("bigint")
    j = j.select(*parts.by, "product_code", "stock_src_order", on_hand.alias("on_hand"), total.alias("total_qty"))
    cover = cover_months(F.col("on_hand"), F.col("total_qty"), cfg.months)
    j = j.withColumn("cover_months", cover).withColumn(
        "reorder_qty", reorder_quantity(F.col("total_qty"), F.col("on_hand"), cfg)
    )
    return j.filter(buy_signal(F.col("cover_months"), cfg)).select(
        *parts.by, "product_code", "stock_src_order", "on_hand", "total_qty", "cover_months", "reorder_qty"
    )


def stockout_buy_list(grain: DataFrame) -> DataFrame:
    """Product-grain buys plus products with demand whose balance gives no cover (stock-outs)."""
    stockout = (F.col("total_qty") > 0) & F.col("cover_months").isNull()
    flagged = grain.filter(F.col("buy") | stockout)
    return flagged.select(
        "product_code", "balance", "total_qty", "cover_months", "reorder_qty",
        (~F.col("buy") & stockout).alias("stockout"),
    )


def dead_stock(parts: ReportParts, grain: DataFrame) -> DataFrame:
    """Products holding stock without positive net sales in the report months."""
    last = last_sale_month(parts.t.sales, parts.cfg.window[-1], parts.by)
    d = grain.filter((F.col("on_hand") > 0) & (F.col("total_qty") <= 0))
    d = left_join(d, last, parts.by)
    return d.select(*parts.by, "product_code", "product_name", "on_hand", "total_qty", "last_sale_month")


def inactive_with_demand(positions: DataFrame) -> DataFrame:
    """Inactive products that still sell or still have open purchase orders."""
    p = positions.filter(F.col("inactive") & ((F.col("total_qty") > 0) | (F.col("open_lines") > 0)))
    return p.select("product_code", "total_qty", "open_lines", "on_hand")


def incoming_by_order_qty(parts: ReportParts) -> DataFrame:
    """Product position counting ordered quantities of open lines as incoming."""
    p = product_grain_positions(ReportParts(parts.t, parts.cfg.replace(incoming="ordered_qty")))
    return p.select(*parts.by, "product_code", "incoming", "balance", "cover_months", "buy", "reorder_qty")


def abc_by_brand(grain: DataFrame, preset: str = "marca", rows_per_bucket: int | None = None) -> DataFrame:
    """ABC classes of products within each brand; the null brand is one partition."""
    g = materialize(grain.select("product_code", "brand", "total_qty"))
    s = cumulative_share(
        g, [-F.col("total_qty"), F.col("product_code")], "total_qty", ("brand",), rows_per_bucket, measure_leads=True
    )
    return s.select("product_code", "brand", "total_qty", "share", abc_class("share", preset).alias("abc_brand"))


def abc_by_revenue(parts: ReportParts, preset: str = "marca_valor", rows_per_bucket: int | None = None) -> DataFrame:
    """ABC classes by sales value over the report months; repeated lines count every time."""
    months = parts.cfg.window
    lines = counted_lines(parts.t.sales)
    rev = lines.groupBy(*parts.by, "product_code").agg(
        F.coalesce(
            F.sum(F.when(F.col("month").isin(*[F.lit(m) for m in months]), F.col("amount"))),
            F.lit(0).cast("decimal(18,2)"),
        ).alias("revenue")
    )
    rev = materialize(rev.withColumn("revenue", F.col("revenue").cast("decimal(18,2)")))
    s = cumulative_share(
        rev, [-F.col("revenue"), F.col("product_code")], "revenue", parts.by, rows_per_bucket, measure_leads=True
    )
    return s.select(*parts.by, "product_code", "revenue", "share", abc_class("share", preset).alias("abc_value"))


def abc_36_months(parts: ReportParts, grain_keys: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """ABC quantity classes ranked on the long history instead of the report months."""
    hist = parts.cfg.history
    d = add_window_measures(product_demand(parts.t.sales, hist, parts.by), hist).select(
        *parts.by, "product_code", F.col("total_qty").alias("total_36")
    )
    k = left_join(grain_keys.select(*parts.by, "product_code"), d, parts.by)
    k = materialize(k.withColumn("total_36", F.coalesce("total_36", F.lit(0)).cast("bigint")))
    s = cumulative_share(
        k, [-F.col("total_36"), F.col("product_code")], "total_36", parts.by, rows_per_bucket, measure_leads=True
    )
    return s.select(*parts.by, "product_code", "total_36", "share", abc_class("share", "geral").alias("abc_qty"))


def sort_by_demand(report: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Number the line-grain report rows by descending total, with the fixed tie order."""
    cols = ["product_code", "po_number", "in_transit", "brand", "on_hand", "inactive"]
    r = materialize(report.select(*cols, "total_qty"))
    order = [-F.col("total_qty"), *[F.col(c) for c in cols]]
    out = running_totals(r, order, None, (), rows_per_bucket)
    return out.select(F.col("_position").alias("position"), *cols, "total_qty")


def attach_purchase_dates(parts: ReportParts) -> DataFrame:
    """Per report key, each distinct lot purchase date read with a four-digit year (null counts)."""
    lots = keyed(parts.t.lots).select(
        *parts.by, "product_code", parse_sales_date("purchase_text").alias("purchase_date")
    ).distinct()
    return left_join(parts.universe, lots, parts.by)


def grand_total(parts: ReportParts) -> DataFrame:
    """The total quantity over all report rows, from row counts per key.

    A key has one report row per combination of stock row, open line, sales brand
    and stock brand, an empty side counting once; no combination is made here.
    """
    key = [*parts.by, "product_code"]
    sides = (parts.stock_rows, parts.lines, parts.sales_brands, parts.stock_brands)
    p, copies = parts.demand.select(*key, "total_qty"), F.lit(1)
    for i, side in enumerate(sides):
        p = left_join(p, side.groupBy(*key).agg(F.count(F.lit(1)).alias(f"_n{i}")), parts.by)
        copies = copies * F.coalesce(f"_n{i}", F.lit(1))
    return p.agg(F.coalesce(F.sum(F.col("total_qty") * copies), F.lit(0)).cast("bigint").alias("grand_total"))


def run_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose ABC class or buy flag differs between two stored product-grain reports.

    Nulls equal each other. A product that only one run has differs wherever the other has a value.
    """
    shown = {"abc_qty": "abc", "buy": "buy", "reorder_qty": "reorder"}
    sides = [
        run.select("product_code", *[F.col(c).alias(f"{name}_{when}") for c, name in shown.items()])
        for run, when in ((before, "before"), (after, "after"))
    ]
    both = sides[0].join(sides[1], "product_code", "full")
    same = F.col("abc_before").eqNullSafe(F.col("abc_after")) & F.col("buy_before").eqNullSafe(F.col("buy_after"))
    return both.where(~same).select("product_code", *[f"{name}_{when}" for name in shown.values() for when in ("before", "after")])
