"""Typed views of the four exports and the per-product summaries built on them.

The ``typed_*`` functions turn raw text tables into typed rows with the
normalised product key. They are narrow projections (no shuffle) and accept an
optional ``by`` scope, a tuple of columns such as ``('folder',)`` that keeps
independent report inputs apart in every later grouping and join.

Typed rows keep rows whose key is null; the operators that group or join on the
key drop them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import (
    OPEN_STATUSES,
    clean_brand,
    comma_amount,
    inactive_flag,
    is_blank,
    is_open_status,
    lenient_int,
    normalize_key,
    parse_lots_date,
    parse_sales_date,
    transit_flag,
)

Scope = tuple[str, ...]


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def _opt(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name) if _has(df, name) else F.lit(None).cast(dtype)


def typed_sales(raw: DataFrame, by: Scope = ()) -> DataFrame:
    """Invoice lines: key, cleaned brand, integer quantity, parsed date and amount."""
    return raw.select(
        *by,
        F.col("src_order"),
        normalize_key("product_code").alias("product_code"),
        clean_brand("brand").alias("brand"),
        lenient_int("qty").alias("qty"),
        parse_sales_date("invoice_date").alias("invoice_date"),
        comma_amount(_opt(raw, "amount")).alias("amount"),
    )


def typed_stock(raw: DataFrame, by: Scope = ()) -> DataFrame:
    """Stock rows: key, stored name, cleaned brand, integer on-hand and inactive flag."""
    return raw.select(
        *by,
        F.col("src_order"),
        normalize_key("product_code").alias("product_code"),
        F.col("product_name"),
        clean_brand("brand").alias("brand"),
        lenient_int("on_hand").alias("on_hand"),
        inactive_flag("inactive").alias("inactive"),
    )


def typed_orders(raw: DataFrame, by: Scope = (), statuses: tuple[str, ...] = OPEN_STATUSES) -> DataFrame:
    """Purchase-order lines: key, number, status, open flag, transit flag and ordered quantity."""
    return raw.select(
        *by,
        F.col("src_order"),
        normalize_key("product_code").alias("product_code"),
        F.col("po_number"),
        F.col("status"),
        is_open_status("status", statuses).alias("open"),
        transit_flag("in_transit").alias("in_transit"),
        lenient_int(_opt(raw, "ordered_qty")).alias("ordered_qty"),
    )


def typed_lots(raw: DataFrame, by: Scope = ()) -> DataFrame:
    """Stock lots: key, stored name, cleaned brand, expiry text, integer quantity, purchase date."""
    return raw.select(
        *by,
        F.col("src_order"),
        normalize_key("product_code").alias("product_code"),
        F.col("product_name"),
        clean_brand("brand").alias("brand"),
        F.col("expiry"),
        lenient_int("lot_qty").alias("lot_qty"),
        parse_lots_date("last_purchase_date").alias("last_purchase_date"),
        F.col("last_purchase_date").alias("purchase_text"),
    )


def keyed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("product_code").isNotNull())


def filter_open_orders(raw_orders: DataFrame, statuses: tuple[str, ...] = OPEN_STATUSES) -> DataFrame:
    """Raw purchase-order rows whose status is exactly open, all columns unchanged."""
    return raw_orders.filter(is_open_status("status", statuses))


def stock_snapshot(stock_t: DataFrame, by: Scope = ()) -> DataFrame:
    """One typed row per keyed stock row, no aggregation."""
    return keyed(stock_t).select(*by, "src_order", "product_code", "on_hand", "inactive")


def open_order_lines(orders_t: DataFrame, by: Scope = ()) -> DataFrame:
    """One typed row per open, keyed purchase-order line, no aggregation."""
    t = keyed(orders_t).filter("open")
    return t.select(*by, "src_order", "product_code", "po_number", "status", "in_transit", "ordered_qty")


def lot_summary(lots_t: DataFrame, by: Scope = ()) -> DataFrame:
    """Per product over its lots: first brand, first expiry text, count, quantity, latest date.

    "First" follows ``src_order``. ``min_by`` with a null ordering value for rows
    that do not qualify skips them, so it is the first qualifying row. All five
    aggregates combine map-side, so a product holding most lots does not pile
    its rows into one task.
    """
    t = keyed(lots_t)
    return t.groupBy(*by, "product_code").agg(
        F.min_by("brand", F.when(F.col("brand").isNotNull(), F.col("src_order"))).alias("brand"),
        F.min_by("expiry", F.when(~is_blank("expiry"), F.col("src_order"))).alias("expiry"),
        F.count(F.lit(1)).alias("lot_count"),
        F.sum("lot_qty").alias("lot_qty"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


def brand_pairs(sales_t: DataFrame, stock_t: DataFrame, by: Scope = ()) -> DataFrame:
    """Distinct (source, product, brand) seen in sales and stock; missing brands skipped."""
    s = keyed(sales_t).select(*by, F.lit("sales").alias("source"), "product_code", "brand")
    k = keyed(stock_t).select(*by, F.lit("stock").alias("source"), "product_code", "brand")
    return s.unionByName(k).filter(F.col("brand").isNotNull()).distinct()


def sales_brands(sales_t: DataFrame, by: Scope = ()) -> DataFrame:
    return keyed(sales_t).filter(F.col("brand").isNotNull()).select(*by, "product_code", "brand").distinct()


def stock_brands(stock_t: DataFrame, by: Scope = ()) -> DataFrame:
    return keyed(stock_t).filter(F.col("brand").isNotNull()).select(*by, "product_code", "brand").distinct()


def union_sources(lots_t: DataFrame, stock_t: DataFrame, by: Scope = ()) -> DataFrame:
    """Product-name rows of lots (priority 1) and stock (priority 2), every keyed row kept."""
    lo = keyed(lots_t).select(
        *by, F.lit("lots").alias("source"), F.lit(1).cast("bigint").alias("priority"),
        "src_order", "product_code", "product_name",
    )
    st = keyed(stock_t).select(
        *by, F.lit("stock").alias("source"), F.lit(2).cast("bigint").alias("priority"),
        "src_order", "product_code", "product_name",
    )
    return lo.unionByName(st)


def product_catalog(lots_t: DataFrame, stock_t: DataFrame, by: Scope = ()) -> DataFrame:
    """One display name per product: the first row by (source priority, src_order), even if null."""
    u = union_sources(lots_t, stock_t, by)
    return u.groupBy(*by, "product_code").agg(
        F.min_by("product_name", F.struct("priority", "src_order")).alias("product_name")
    )


@dataclass(frozen=True)
class Typed:
    """The four report inputs as typed rows, all sharing one scope."""

    sales: DataFrame
    stock: DataFrame
    orders: DataFrame
    lots: DataFrame
    by: Scope = ()

    @classmethod
    def from_raw(cls, sales, stock, orders, lots, by: Scope = (), statuses: tuple[str, ...] = OPEN_STATUSES):
        return cls(
            sales=typed_sales(sales, by),
            stock=typed_stock(stock, by),
            orders=typed_orders(orders, by, statuses),
            lots=typed_lots(lots, by),
            by=by,
        )


class TypedSources:
    """``Typed`` over the exports of a folder, each typed when first used, so a job only needs the ones it reads."""

    by: Scope = ()

    def __init__(self, sources, statuses: tuple[str, ...] = OPEN_STATUSES):
        self.sources, self.statuses = sources, statuses

    @cached_property
    def sales(self) -> DataFrame:
        return typed_sales(self.sources.sales)

    @cached_property
    def stock(self) -> DataFrame:
        return typed_stock(self.sources.stock)

    @cached_property
    def orders(self) -> DataFrame:
        return typed_orders(self.sources.orders, statuses=self.statuses)

    @cached_property
    def lots(self) -> DataFrame:
        return typed_lots(self.sources.lots)
