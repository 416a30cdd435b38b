"""Purchase planning: lead times, reorder points, draft orders, stock projection and expiry risk.

All of these work on per-product tables, so each adds a few joins on the product key to
what the report already derives. Deliveries are reduced per product before they meet
anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import is_blank, lenient_int, month_column, month_start, normalize_key, parse_sales_date
from stockwise.operators.inventory import keyed
from stockwise.operators.joins import left_join
from stockwise.operators.measures import mean_demand
from stockwise.plans.analyses import incoming_by_order_qty
from stockwise.plans.report import ReportParts, product_grain_positions

# Standard deviations of demand held as safety stock: demand stays within it in some 95 % of cases.
SERVICE_FACTOR = 1.65
# Differences of a balance and a reorder point up to this are rounding, not a shortage.
TOLERANCE = 1e-6


def _keyed_deliveries(deliveries: DataFrame) -> DataFrame:
    return keyed(deliveries.withColumn("product_code", normalize_key("product_code")))


def supplier_lead_time(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per product, its received deliveries and the median months from order to receipt.

    ``buy_below``, these months rounded up, is the product's own cover threshold: order when
    the stock lasts for fewer months. An order is issued on the earliest date any of its
    lines carries; deliveries without a receipt or order date, or received before the order,
    do not count. Exact medians stay small, because they keep one count per distinct number of days.
    """
    issued = orders.groupBy("po_number").agg(F.min(parse_sales_date("issued_date")).alias("issued"))
    received = _keyed_deliveries(deliveries).select("po_number", "product_code", parse_sales_date("received_date").alias("received"))
    counted = received.join(issued, "po_number").where("received >= issued")
    days = F.median(F.datediff("received", "issued"))
    times = counted.groupBy("product_code").agg(F.count(F.lit(1)).alias("deliveries"), (days * 12 / 365).alias("lead_months"))
    return times.withColumn("buy_below", F.ceil("lead_months").cast("bigint"))


def reorder_point(parts: ReportParts, lead_times: DataFrame) -> DataFrame:
    """Per product sold, the stock at which to reorder: demand until delivery plus safety stock.

    Safety stock covers the spread of monthly demand over the delivery time, so steady demand
    needs none. A product without lead time takes the report's fixed cover threshold.
    """
    cfg = parts.cfg
    mean = mean_demand(F.col("total_qty"), cfg.months)
    squares = sum((F.pow(F.col(month_column(m)) - F.col("mean_demand"), 2) for m in cfg.window), F.lit(0.0))
    demand = parts.demand.withColumn("mean_demand", mean).withColumn("demand_sd", F.sqrt(squares / cfg.months))
    demand = left_join(demand, lead_times.select("product_code", "lead_months"))
    lead = F.coalesce("lead_months", F.lit(float(cfg.buy_below)))
    safety = F.when(F.col("mean_demand") > 0, SERVICE_FACTOR * F.col("demand_sd") * F.sqrt(lead)).otherwise(0.0)
    point = F.when(F.col("mean_demand") > 0, F.col("mean_demand") * lead + safety).otherwise(0.0)
    return demand.select(
        "product_code", "mean_demand", "demand_sd", lead.alias("lead_months"), safety.alias("safety_stock"),
        point.alias("reorder_point"),
    )


def last_suppliers(deliveries: DataFrame) -> DataFrame:
    """Each product's supplier with the latest receipt; of several that day, the smallest code."""
    rows = _keyed_deliveries(deliveries).withColumn("received", parse_sales_date("received_date"))
    rows = rows.where(F.col("received").isNotNull() & ~is_blank("supplier_code"))
    latest = F.min(F.struct(-F.unix_date("received"), "supplier_code"))
    return rows.groupBy("product_code").agg(latest["supplier_code"].alias("supplier_code"))


def draft_orders(parts: ReportParts, points: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Products below their reorder point, with the units to order and the supplier to order from.

    Open orders count as stock. A product never received has no supplier (null).
    """
    needs = incoming_by_order_qty(parts).where("reorder_qty > 0").join(points.select("product_code", "reorder_point"), "product_code")
    due = needs.where(F.col("reorder_point") - F.col("balance") > TOLERANCE)
    return left_join(due, last_suppliers(deliveries)).select(
        "product_code", "supplier_code", "balance", F.col("reorder_qty").alias("order_qty")
    )


def _months_after(cfg, months: int) -> list[dt.date]:
    last = cfg.window[-1]
    return [dt.date(last.year + (last.month + i) // 12, (last.month + i) % 12 + 1, 1) for i in range(months)]


def expected_deliveries(parts: ReportParts, deliveries: DataFrame, months: list[dt.date]) -> DataFrame:
    """Units still to arrive per product, one array element per month of ``months``.

    A delivery is outstanding while it has no receipt and its order has an open line for the
    product. Overdue ones are expected in the first month; those without a date, or expected
    after the last month, are left out.
    """
    open_lines = parts.lines.select("po_number", "product_code").distinct()
    due = _keyed_deliveries(deliveries).where(is_blank("received_date")).join(open_lines, ["po_number", "product_code"], "left_semi")
    month = F.greatest(month_start(parse_sales_date("expected_date")), F.lit(months[0]))
    # greatest() skips nulls, so dates that do not parse are taken out here.
    due = due.where(parse_sales_date("expected_date").isNotNull()).select(
        "product_code", month.alias("month"), lenient_int("delivery_qty").alias("qty")
    )
    sums = [F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("qty"))), F.lit(0)).cast("bigint") for m in months]
    return due.groupBy("product_code").agg(F.array(*sums).alias("incoming"))


def stock_projection(parts: ReportParts, deliveries: DataFrame, months: int = 12) -> DataFrame:
    """Each product's stock at the end of the coming ``months``: stock plus deliveries minus mean demand.

    Demand up to a month is rounded up as a whole. A negative balance is a shortage and carries on.
    """
    cfg, ahead = parts.cfg, _months_after(parts.cfg, months)
    stock = product_grain_positions(parts).select("product_code", "on_hand", "total_qty")
    stock = left_join(stock, expected_deliveries(parts, deliveries, ahead))
    arriving = F.coalesce("incoming", F.array_repeat(F.lit(0).cast("bigint"), months))
    rows = stock.select("product_code", "on_hand", "total_qty", arriving.alias("all"), F.posexplode(arriving).alias("i", "incoming"))
    arrived = F.aggregate(F.slice("all", 1, F.col("i") + 1), F.lit(0).cast("bigint"), lambda a, b: a + b)
    sold = F.expr(f"(greatest(total_qty, 0) * (i + 1) + {cfg.months - 1}) div {cfg.months}")
    return rows.select(
        "product_code",
        F.add_months(F.lit(ahead[0]), F.col("i")).alias("month"),
        "incoming",
        (F.col("on_hand") + arrived - sold).alias("closing"),
    )


def days_until(date: Column, as_of: dt.date) -> Column:
    return F.datediff(date, F.lit(as_of)).cast("bigint")


def expiry_risk(parts: ReportParts, raw_lots: DataFrame) -> DataFrame:
    """Lots in stock that expire before mean demand has used up their product's stock.

    ``cover_days`` is null for a product that does not sell: its stock never runs out, so all
    its dated lots are at risk. Expired lots have negative ``days_left``.
    """
    on_hand = parts.stock_rows.groupBy("product_code").agg(F.sum("on_hand").alias("on_hand")).where("on_hand > 0")
    cover = left_join(on_hand, parts.demand.select("product_code", "total_qty")).select(
        "product_code", F.expr("CASE WHEN total_qty > 0 THEN on_hand * 365 div total_qty END").alias("cover_days")
    )
    lots = keyed(raw_lots.withColumn("product_code", normalize_key("product_code"))).select(
        "src_order", "product_code", "lot_code", "warehouse", parse_sales_date("expiry").alias("expiry"),
        lenient_int("lot_qty").alias("lot_qty"),
    )
    dated = lots.where("lot_qty > 0 AND expiry IS NOT NULL").withColumn("days_left", days_until(F.col("expiry"), parts.cfg.as_of))
    risky = dated.join(cover, "product_code").where("cover_days IS NULL OR days_left < cover_days")
    return risky.select("src_order", "product_code", "lot_code", "warehouse", "expiry", "lot_qty", "days_left", "cover_days")
