"""Product-key joins of the report.

Every join is an equi-join on the scope columns plus ``product_code``. Outer
joins are rewritten as a key universe (the distinct keys of all sources)
followed by left joins: a left join keeps the left side's hash partitioning,
so the growing table is shuffled once and every source is shuffled once,
instead of re-shuffling after each full outer join.

Stock rows and open order lines multiply per product, and one product can hold
much of both. ``fan_out`` therefore joins them on key *and slice*: the rows of a
product with many stock rows or order lines are dealt over a grid of slices, so
that its pairs are made by many tasks. Slice counts follow from the row counts
of each key; every other product has a single slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Scope = tuple[str, ...]

# Rows of one key on one side of a fan-out that stay together in a task; a session can change it.
ROWS_PER_SLICE = 10_000
ROWS_PER_SLICE_CONF = "stockwise.rowsPerSlice"
# The slice of a pair's left row and that of its right row.
CELL = ("_left_slice", "_right_slice")


def key_universe(frames: list[DataFrame], by: Scope = ()) -> DataFrame:
    """Distinct non-null keys over ``frames``."""
    keys = [f.select(*by, "product_code") for f in frames]
    u = reduce(lambda a, b: a.unionByName(b), keys)
    return u.filter(F.col("product_code").isNotNull()).distinct()


def left_join(left: DataFrame, right: DataFrame, by: Scope = ()) -> DataFrame:
    return left.join(right, [*by, "product_code"], "left")


def coalesce_conflicts(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join on ``on``; a column present on both sides becomes ``coalesce(left, right)``."""
    shared = [c for c in left.columns if c in right.columns and c not in on]
    lhs = left.select(*on, *[F.col(c).alias(c) for c in left.columns if c not in on])
    rhs = right.select(*on, *[F.col(c).alias(f"_r_{c}" if c in shared else c) for c in right.columns if c not in on])
    joined = lhs.join(rhs, on, how)
    merged = {c: F.coalesce(F.col(c), F.col(f"_r_{c}")) for c in shared}
    return joined.withColumns(merged).drop(*[f"_r_{c}" for c in shared])


def slice_counts(left: DataFrame, right: DataFrame | None, key: list[str]) -> DataFrame:
    """Slices of the left and right rows of each key; keys that need no second slice are left out.

    At most one row per ``ROWS_PER_SLICE`` input rows, so the table stays small beside its inputs.
    """
    size = int(left.sparkSession.conf.get(ROWS_PER_SLICE_CONF, str(ROWS_PER_SLICE)))

    def many(df: DataFrame, name: str) -> DataFrame:
        slices = F.ceil(F.count(F.lit(1)) / size).cast("int")
        return df.groupBy(*key).agg(slices.alias(name)).where(F.col(name) > 1)

    found = many(left, "_left_slices")
    if right is None:
        return found.withColumn("_right_slices", F.lit(1))
    return found.join(many(right, "_right_slices"), key, "full")


def to_cells(df: DataFrame, counts: DataFrame, key: list[str], side: str | None = None) -> DataFrame:
    """``df`` dealt over the cells of each key: every pair of a left and a right row meets in exactly one.

    A row has one slice on its own ``side`` (by a hash of the row) and a copy in each slice of the other.
    Rows of neither side, the facts about a key, get a copy in every cell.
    """
    out = df.withColumn("_row", F.xxhash64(*df.columns)).join(counts, key, "left")
    for name, of in zip(CELL, ("left", "right")):
        n = F.coalesce(f"_{of}_slices", F.lit(1))
        places = F.array(F.pmod("_row", n).cast("int")) if side == of else F.sequence(F.lit(0), n - 1)
        out = out.withColumn(name, F.explode(places))
    return out.drop("_left_slices", "_right_slices", "_row")


def with_missing_keys(rows: DataFrame, universe: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` plus one row of nulls for each key of ``universe`` that has none."""
    missing = universe.select(*key).join(rows.select(*key).distinct(), key, "left_anti")
    return rows.unionByName(missing, allowMissingColumns=True)


def fan_out(
    universe: DataFrame, stock_rows: DataFrame, lines: DataFrame, facts: DataFrame | None = None, by: Scope = ()
) -> DataFrame:
    """Each key's stock rows times its open lines, an empty side counting as one null row.

    ``facts`` (few rows per key, at least one for every key of ``universe``) are joined to every pair.
    """
    key = [*by, "product_code"]
    counts = slice_counts(stock_rows, lines, key)
    left = to_cells(with_missing_keys(stock_rows, universe, key), counts, key, "left")
    right = to_cells(with_missing_keys(lines, universe, key), counts, key, "right")
    out = left.join(right, [*key, *CELL])
    if facts is not None:
        out = out.join(to_cells(facts, counts, key), [*key, *CELL])
    return out.drop(*CELL)


def join_stock_sales(stock_rows: DataFrame, totals: DataFrame, by: Scope = ()) -> DataFrame:
    """Every stock row, plus one row per product with sales but no stock row."""
    key = [*by, "product_code"]
    counts = slice_counts(stock_rows, None, key)
    rows = to_cells(with_missing_keys(stock_rows, totals, key), counts, key, "left")
    return rows.join(to_cells(totals, counts, key), [*key, *CELL], "left").drop(*CELL)


def resolve_brand(universe: DataFrame, sales_brands: DataFrame, stock_brands: DataFrame, by: Scope = ()) -> DataFrame:
    """Sales brands times stock brands per product; ``brand`` is the sales brand, else the stock brand."""
    s = sales_brands.withColumnRenamed("brand", "sales_brand")
    k = stock_brands.withColumnRenamed("brand", "stock_brand")
    r = left_join(left_join(universe, s, by), k, by)
    return r.withColumn("brand", F.coalesce("sales_brand", "stock_brand"))


def attach_purchase_dates(universe: DataFrame, lot_dates: DataFrame, by: Scope = ()) -> DataFrame:
    """One row per product and distinct purchase date of its lots; products without lots get null."""
    return left_join(universe, lot_dates.select(*by, "product_code", "purchase_date").distinct(), by)
