"""Laws that tie queries together, checked on the sf0.01 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stockwise import jobs


def _sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_smoothed_demand_recurrence(spark, data_root):
    rows = jobs.smoothed_demand(spark, _sf(data_root)).collect()
    series = {}
    for r in rows:
        series.setdefault(r.product_code, []).append((r.month, r.qty, r.level))
    for pts in series.values():
        pts.sort()
        assert len(pts) == 36
        level = None
        for _, q, got in pts:
            level = float(q) if level is None else 0.3 * q + 0.7 * level
            assert abs(got - level) < 1e-9
        lo, hi = min(p[1] for p in pts), max(p[1] for p in pts)
        assert all(lo - 1e-9 <= p[2] <= hi + 1e-9 for p in pts)


def test_history_tail_equals_pivot(spark, data_root):
    sf = _sf(data_root)
    hist = jobs.demand_history_36(spark, sf).filter(F.col("month") >= "2024-01-01")
    pivot = {r.product_code: r for r in jobs.demand_pivot(spark, sf).collect()}
    for r in hist.collect():
        assert pivot[r.product_code][f"m_2024_{r.month.month:02d}"] == r.qty


def test_duplicate_groups_match_audit(spark, data_root):
    sf = _sf(data_root)
    dup = jobs.duplicate_lines(spark, sf).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    audit = {r.source: r for r in jobs.source_audit(spark, sf).collect()}
    assert dup == audit["invoice_lines"].repeated


def test_monthly_demand_sums_counted_lines(spark, data_root):
    sf = _sf(data_root)
    total = jobs.monthly_demand(spark, sf).agg(F.sum("qty")).first()[0]
    from stockwise.operators.demand import counted_lines

    lines = counted_lines(jobs._parts(spark, sf).t.sales).agg(F.sum("qty")).first()[0]
    assert total == lines


def test_product_grain_has_one_row_per_key_and_sums_stock(spark, data_root):
    sf = _sf(data_root)
    g = jobs.product_grain_report(spark, sf)
    assert g.count() == g.select("product_code").distinct().count()
    stock = jobs.stock_snapshot(spark, sf).agg(F.sum("on_hand")).first()[0]
    assert g.agg(F.sum("on_hand")).first()[0] == stock


def test_position_row_count_is_product_of_sides(spark, data_root):
    sf = _sf(data_root)
    pos = jobs.product_position(spark, sf).groupBy("product_code").count()
    p = jobs._parts(spark, sf)
    sides = p.universe
    for name, df in (("s", p.stock_rows), ("o", p.lines), ("b1", p.sales_brands), ("b2", p.stock_brands)):
        n = df.groupBy("product_code").agg(F.count(F.lit(1)).alias(name))
        sides = sides.join(n, "product_code", "left")
    expected = sides.select(
        "product_code",
        (F.coalesce("s", F.lit(1)) * F.coalesce("o", F.lit(1)) * F.coalesce("b1", F.lit(1)) * F.coalesce("b2", F.lit(1))).alias("n"),
    )
    bad = pos.join(expected, "product_code", "full").filter(~(F.col("count") == F.col("n")) | F.col("count").isNull())
    assert bad.count() == 0


def test_read_export_round_trip(spark, data_root):
    sf = _sf(data_root)
    lines = spark.read.parquet(os.path.join(sf, "export_lines.parquet"))
    r = jobs.read_export(spark, sf)
    rebuilt = r.select(
        "folder", "file_name", "line_no",
        F.encode(F.array_join(F.transform("fields", lambda x: F.coalesce(x, F.lit(""))), "|"), "ISO-8859-1").alias("b"),
    )
    orig = lines.filter("line_no > 1").select(
        "folder", "file_name", "line_no",
        F.when(F.expr("right(decode(payload, 'ISO-8859-1'), 1) = '\\r'"), F.expr("substring(payload, 1, length(payload) - 1)"))
        .otherwise(F.col("payload")).alias("b"),
    )
    assert rebuilt.exceptAll(orig).count() == 0 and orig.exceptAll(rebuilt).count() == 0
