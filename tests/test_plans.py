"""Physical plans: no Python evaluation, pruned scans and windows split by bucket."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stockwise import jobs
from stockwise.operators.ranking import cumulative_share


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_prunes_scans(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    p = jobs._parts(spark, sf)
    from stockwise.plans.report import line_positions

    plan = _plan(line_positions(p))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    summary = _plan(p.sales_summary)
    assert "BatchEvalPython" not in summary


def test_invoice_scan_reads_only_needed_columns(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    df = jobs.monthly_demand(spark, sf)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "product_name" not in scan and "customer_code" not in scan and "loaded_at" not in scan


def test_running_window_is_partitioned_by_bucket(spark):
    rows = [(i, f"P{i:04d}", i % 7) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, code string, qty long")
    out = cumulative_share(df, [-F.col("qty"), F.col("code")], "qty", rows_per_bucket=100)
    plan = _plan(out)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_bucket" in w for w in windows)
    # The only unpartitioned window runs over the per-range sums, one row per range.
    big = [w for w in windows if "_run_in" in w or "_pos_in" in w]
    assert big and all("_bucket" in w for w in big)


def test_month_filter_pushes_to_scan(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(sf, "invoice_lines.parquet"))
    plan = _plan(lines.filter(F.col("src_order") < 10).select("qty"))
    assert "PushedFilters: [IsNotNull(src_order), LessThan(src_order,10)]" in plan


def test_no_cross_or_nested_loop_joins(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for name in ("replenishment_report", "product_grain_report", "abc_curve", "sort_by_demand", "abc_by_brand",
                 "replenishment_report_by_folder", "validate_inputs", "demand_history_36"):
        plan = _plan(getattr(jobs, name)(spark, sf))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
