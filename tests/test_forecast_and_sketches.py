"""Forecast quality on held-out December, and the error bounds of the approximate queries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from stockwise import jobs
from stockwise.operators.demand import counted_lines


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_twelve_month_mean_on_december(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    f = jobs.demand_forecast(spark, sf)
    assert f.filter(F.col("forecast") < 0).count() == 0
    parts = jobs._parts(spark, sf)
    d = parts.demand
    base_cols = ["m_2024_%02d" % m for m in range(1, 12)]
    hist = jobs.demand_history_36(spark, sf)
    dec23 = hist.filter(F.col("month") == dt.date(2023, 12, 1)).select("product_code", F.col("qty").alias("d23"))
    truth = d.select("product_code", F.col("m_2024_12").alias("actual"), *base_cols).join(dec23, "product_code")
    baseline = (sum(F.col(c) for c in base_cols) + F.col("d23")) / 12.0
    dec = f.filter(F.col("month") == dt.date(2024, 12, 1)).join(truth, "product_code")
    errs = dec.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.sum(F.abs(baseline - F.col("actual"))).alias("base"),
    ).first()
    assert errs.model <= errs.base


def test_forecast_ignores_december_sales(spark, data_root):
    from stockwise.operators.forecast import demand_forecast
    from stockwise.operators.inventory import keyed

    sf = os.path.join(data_root, "sf0.001")
    p = jobs._parts(spark, sf)
    keys = p.demand.select("product_code")
    a = demand_forecast(p.t.sales, dt.date(2024, 12, 15), dt.date(2024, 11, 1), keys=keys)
    changed = p.t.sales.withColumn(
        "qty", F.when(F.col("invoice_date") >= dt.date(2024, 12, 1), F.col("qty") * 7 + 3).otherwise(F.col("qty"))
    )
    b = demand_forecast(changed, dt.date(2024, 12, 15), dt.date(2024, 11, 1), keys=keyed(keys))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_approx_distinct_within_two_percent(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    est = {r.month: r.distinct_products for r in jobs.approx_distinct_products(spark, sf).collect()}
    lines = counted_lines(jobs._parts(spark, sf).t.sales)
    exact = {r.month: r.n for r in lines.groupBy("month").agg(F.countDistinct("product_code").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_approx_top_products_matches_exact_top(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    top = jobs.approx_top_products(spark, sf).collect()
    totals = {r.product_code: r.total_qty for r in jobs.window_total(spark, sf).collect()}
    assert len(top) == min(20, len(totals))
    best = sorted(totals.values(), reverse=True)[: len(top)]
    assert sorted((r.est_qty for r in top), reverse=True) == best
    assert all(totals[r.product_code] == r.est_qty for r in top)
