"""A product holding a third of the rows of every table, with bucketing forced on.

The hot product, its extra stock rows, order lines and lots are made up for the
test by copying rows of the smallest tables under one key written three ways.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_spark, rows_of_sql
from stockwise import jobs, reference_sql
from stockwise.operators.joins import CELL, ROWS_PER_SLICE_CONF, fan_out, slice_counts, to_cells
from stockwise.operators.ranking import ROWS_PER_BUCKET_CONF

QUERIES = [
    "monthly_demand", "demand_pivot", "lot_summary", "product_catalog", "source_audit", "key_collisions",
    "product_position", "replenishment_report", "cumulative_share", "abc_curve", "sort_by_demand",
    "product_grain_report", "abc_by_brand", "abc_36_months", "abc_by_revenue", "grand_total",
    "join_stock_sales", "join_open_orders", "fill_measures",
]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    spellings = F.element_at(F.array(F.lit(" hot1 "), F.lit("HOT1"), F.lit("Hot1\t")), (F.col("src_order") % 3 + 1).cast("int"))
    for name, copies in (("invoice_lines", 1), ("stock_levels", 2), ("po_lines", 2), ("stock_lots", 2)):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        parts = [df]
        for c in range(copies):
            hot = df.withColumn("product_code", spellings).withColumn(
                "src_order", F.col("src_order") + F.lit((c + 1) * 10_000_000)
            )
            if name == "stock_levels":
                hot = hot.limit(12)
            if name == "po_lines":
                hot = hot.withColumn("status", F.lit("Pendente")).limit(5)
            if name == "stock_lots":
                hot = hot.limit(20)
            parts.append(hot)
        full = parts[0]
        for p in parts[1:]:
            full = full.unionByName(p)
        full.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_skewed_matches_reference_sql(spark, skewed, name):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "37")
    spark.conf.set(ROWS_PER_SLICE_CONF, "3")
    try:
        df = getattr(jobs, name)(spark, skewed)
        a = rows_of_spark(df, 6)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
        spark.conf.unset(ROWS_PER_SLICE_CONF)
    b = rows_of_sql(duck(skewed), getattr(reference_sql, name.upper() + "_SQL"), df.columns, 6)
    assert a == b, diff(a, b)


def test_hot_product_is_spread_over_slices(spark):
    spark.conf.set(ROWS_PER_SLICE_CONF, "100")
    try:
        hot = F.when(F.col("id") < 1000, "HOT").otherwise(F.concat(F.lit("P"), "id"))
        stock = spark.range(1100).select(hot.alias("product_code"), F.col("id").alias("stock_src_order"))
        lines = spark.range(900, 1500).select(hot.alias("product_code"), F.col("id").alias("po_src_order"))
        counts = slice_counts(stock, lines, ["product_code"]).collect()
        assert [tuple(r) for r in counts] == [("HOT", 10, None)]
        cells = to_cells(stock, slice_counts(stock, lines, ["product_code"]), ["product_code"], "left")
        sizes = [r["count"] for r in cells.where("product_code = 'HOT'").groupBy(*CELL).count().collect()]
        assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 200
        universe = stock.select("product_code").union(lines.select("product_code")).distinct()
        pairs = fan_out(universe, stock, lines)
        assert pairs.where("product_code = 'HOT'").count() == 1000 * 100
        assert pairs.where("product_code <> 'HOT'").count() == 500 and pairs.distinct().count() == pairs.count()
    finally:
        spark.conf.unset(ROWS_PER_SLICE_CONF)
