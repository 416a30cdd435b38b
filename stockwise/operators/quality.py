"""Data-quality views of the raw exports.

Counts are aggregates that combine map-side; distinct-value profiles are
``distinct`` aggregations, so a value held by most rows stays one partial row
per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import (
    OPEN_STATUSES,
    clean_text,
    inactive_flag,
    is_number,
    is_open_status,
    lenient_int,
    normalize_key,
    parse_lots_date,
    parse_sales_date,
    transit_flag,
    utc_date,
)

# Per source: the numeric field, the date field with its parse rule, and columns
# left out when looking for repeated rows.
AUDIT_RULES = {
    "invoice_lines": ("qty", ("invoice_date", "sales"), ("src_order", "loaded_at")),
    "stock_levels": ("on_hand", None, ("src_order",)),
    "po_lines": (None, None, ("src_order",)),
    "stock_lots": ("lot_qty", ("last_purchase_date", "lots"), ("src_order",)),
}
# Bits that mark the hashes of repeated rows: 16 MB, however large the table is.
MARKS = 1 << 27


def _marked(bits: Column, position: Column) -> Column:
    """Whether a bitmap of ``bitmap_construct_agg`` has the bit at ``position``."""
    byte = F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1


def repeated_rows(df: DataFrame, ignore: tuple[str, ...]) -> DataFrame:
    """Groups of at least two rows that are equal on all columns but ``ignore`` (nulls equal).

    Returns the compared columns, first_src_order and copies. Rows are counted by a hash,
    so one number per row is shuffled instead of the whole row. Hashes that repeat are
    marked in a bitmap of bounded size, which is sent to the rows; only rows with a marked
    hash are then shuffled and compared in full.
    """
    cols = [c for c in df.columns if c not in ignore]
    # Hashes skip nulls, so the places of the nulls are hashed too.
    hashed = df.withColumn("_hash", F.xxhash64(*cols, *(F.col(c).isNull() for c in cols)))
    mark = F.pmod("_hash", F.lit(MARKS))
    bucket, position = F.bitmap_bucket_number(mark).alias("_bucket"), F.bitmap_bit_position(mark).alias("_position")
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(bucket, position)
    # Dealt out by bucket first, as partial bitmaps would be larger than the marks in them.
    marks = again.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_position").alias("_bits"))
    placed = hashed.select(*cols, "src_order", bucket, position).join(F.broadcast(marks), "_bucket")
    groups = placed.where(_marked(F.col("_bits"), F.col("_position"))).groupBy(*cols)
    return groups.agg(F.min("src_order").alias("first_src_order"), F.count(F.lit(1)).alias("copies")).where("copies > 1")


def audit_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, null keys, coerced numbers, unparseable dates and repeated rows of one source."""
    num, date, ignore = AUDIT_RULES[name]
    bad_date = F.lit(False)
    if date:
        bad_date = (parse_sales_date if date[1] == "sales" else parse_lots_date)(date[0]).isNull()
    counts = df.agg(
        F.lit(name).alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(normalize_key("product_code").isNull()).alias("null_keys"),
        F.count_if(~is_number(num) if num else F.lit(False)).alias("bad_numbers"),
        F.count_if(bad_date).alias("bad_dates"),
    )
    repeated = repeated_rows(df, ignore).agg(
        F.lit(name).alias("source"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated")
    )
    return counts.join(repeated, "source")


def source_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One audit row per source table."""
    rows = [audit_table(name, df) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), rows)


def duplicate_lines(sales: DataFrame) -> DataFrame:
    """Groups of invoice lines equal on every column except src_order and loaded_at, at least two rows."""
    g = repeated_rows(sales, ("src_order", "loaded_at"))
    return g.select("first_src_order", "copies", "invoice_no", "product_code")


def key_collisions(tables: list[DataFrame]) -> DataFrame:
    """Keys written in more than one raw spelling, with the rows holding any of them.

    Rows are counted per raw spelling first (map-side), then per key.
    """
    raw = reduce(lambda a, b: a.unionByName(b), [t.select("product_code") for t in tables])
    per_raw = raw.filter(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_key = per_raw.select(normalize_key("product_code").alias("key"), "rows").filter(F.col("key").isNotNull())
    out = per_key.groupBy("key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows")
    )
    return out.filter(F.col("spellings") >= 2).select(F.col("key").alias("product_code"), "spellings", "rows")


def late_invoice_lines(sales: DataFrame, late_days: int = 30) -> DataFrame:
    """Lines loaded more than ``late_days`` calendar days (UTC) after their invoice date."""
    d = parse_sales_date("invoice_date")
    lag = F.datediff(utc_date("loaded_at"), d).cast("bigint")
    out = sales.select(
        "src_order", normalize_key("product_code").alias("product_code"), d.alias("invoice_date"), "loaded_at",
        lag.alias("lag_days"),
    )
    return out.filter(F.col("invoice_date").isNotNull() & (F.col("lag_days") > late_days))


def source_coverage(sales_t: DataFrame, stock_t: DataFrame, orders_t: DataFrame, lots_t: DataFrame) -> DataFrame:
    """Which exports mention each key: order-only, lot-only and unstocked products stand out."""
    flags = ["in_sales", "in_stock", "in_orders", "in_lots"]
    frames = []
    for i, t in enumerate((sales_t, stock_t, orders_t, lots_t)):
        frames.append(
            t.filter(F.col("product_code").isNotNull()).select(
                "product_code", *[F.lit(i == j).alias(f) for j, f in enumerate(flags)]
            )
        )
    u = reduce(lambda a, b: a.unionByName(b), frames)
    g = u.groupBy("product_code").agg(*[F.bool_or(f).alias(f) for f in flags])
    n = sum((F.col(f).cast("bigint") for f in flags[1:]), F.col(flags[0]).cast("bigint"))
    return g.withColumn("sources", n)


def open_keyed_orders(orders: DataFrame, statuses: tuple[str, ...] = OPEN_STATUSES) -> DataFrame:
    return orders.filter(is_open_status("status", statuses) & normalize_key("product_code").isNotNull())


def value_profile(orders: DataFrame) -> DataFrame:
    """Raw in-transit texts on open keyed lines, their line counts and converted flag."""
    g = open_keyed_orders(orders).groupBy("in_transit").agg(F.count(F.lit(1)).alias("lines"))
    return g.withColumn("flag", transit_flag("in_transit"))


def preview_rows(orders: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` open keyed lines in file order with their transit flag (a top-n, not a scan cap)."""
    o = open_keyed_orders(orders).select(
        "src_order", normalize_key("product_code").alias("product_code"), transit_flag("in_transit").alias("in_transit")
    )
    return o.orderBy("src_order").limit(n)


def _distinct(df: DataFrame, col: str, keep_null: bool) -> DataFrame:
    d = df.select(F.col(col).alias("raw")).distinct()
    return d if keep_null else d.filter(F.col("raw").isNotNull())


def key_values(tables: list[DataFrame]) -> DataFrame:
    """Distinct non-null raw product codes and their normalised key."""
    raw = reduce(lambda a, b: a.unionByName(b), [t.select("product_code") for t in tables])
    d = _distinct(raw, "product_code", False)
    return d.select(F.col("raw").alias("raw_code"), normalize_key("raw").alias("product_code"))


def brand_text_values(tables: list[DataFrame]) -> DataFrame:
    raw = reduce(lambda a, b: a.unionByName(b), [t.select("brand") for t in tables])
    d = _distinct(raw, "brand", False)
    return d.select(F.col("raw").alias("raw_brand"), clean_text("raw").alias("brand"))


def number_values(columns: list[DataFrame]) -> DataFrame:
    """Distinct raw quantity texts (null included) and their lenient integer."""
    raw = reduce(lambda a, b: a.unionByName(b), [c.toDF("t") for c in columns])
    d = _distinct(raw, "t", True)
    return d.select(F.col("raw").alias("raw_text"), lenient_int("raw").alias("value"))


def date_values(sales: DataFrame, lots: DataFrame) -> DataFrame:
    s = _distinct(sales, "invoice_date", True).select(
        F.lit("sales").alias("source"), F.col("raw").alias("raw_text"), parse_sales_date("raw").alias("parsed")
    )
    lo = _distinct(lots, "last_purchase_date", True).select(
        F.lit("lots").alias("source"), F.col("raw").alias("raw_text"), parse_lots_date("raw").alias("parsed")
    )
    return s.unionByName(lo)


def inactive_values(stock: DataFrame) -> DataFrame:
    d = _distinct(stock, "inactive", True)
    return d.select(F.col("raw").alias("raw_text"), inactive_flag("raw").alias("inactive"))


def transit_values(orders: DataFrame) -> DataFrame:
    d = _distinct(orders, "in_transit", True)
    return d.select(F.col("raw").alias("raw_text"), transit_flag("raw").alias("in_transit"))
