"""Replay of past demand under the report's buying rule.

Each product's months are folded in order inside one row: the fold carries the stock and the
order under way from month to month, so no join or window over months is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.config import ReportConfig
from stockwise.functions import month_column
from stockwise.operators.demand import product_demand
from stockwise.operators.measures import buy_signal, cover_months, reorder_quantity

# Policy -> whether products with demand but no usable cover are bought too.
POLICIES = {"buy": False, "stockout": True}


def _month(state: Column, i: Column, cfg: ReportConfig, policy: Column) -> Column:
    """The state after month ``i`` of ``history``: last month's order arrives, demand is met, an order is placed."""
    qty = F.get("history", i)
    demand, stock = F.greatest(qty, F.lit(0)), state["stock"] + state["due"]
    sold = F.least(stock, demand)
    closing = stock - sold
    year = state["year"] + qty - F.get("history", i - cfg.months)
    cover = cover_months(closing, year, cfg.months)
    rules = (F.when(policy == name, buy_signal(cover, cfg.replace(buy_on_stockout=on), year)) for name, on in POLICIES.items())
    ordered = F.when(F.coalesce(*rules), reorder_quantity(year, closing, cfg)).otherwise(0).cast("bigint")
    new = {
        "stock": closing,
        "due": ordered,
        "year": year,
        "orders": state["orders"] + (ordered > 0).cast("bigint"),
        "ordered": state["ordered"] + ordered,
        "lost": state["lost"] + demand - sold,
        "short_months": state["short_months"] + (demand > sold).cast("bigint"),
    }
    return F.struct(*(value.alias(name) for name, value in new.items()))


def policy_backtest(sales_t: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per product and policy: orders placed, units ordered and lost, months short of stock, and closing stock.

    The first ``cfg.months`` of the history give the opening stock, the rest is replayed. Stock
    never goes below zero: demand that it cannot meet is lost. An order placed in the last
    month has not arrived at the end.
    """
    months = [F.col(month_column(m)) for m in cfg.history]
    products = product_demand(sales_t, cfg.history).select("product_code", F.array(*months).alias("history"))
    rows = products.withColumn("policy", F.explode(F.array(*map(F.lit, POLICIES))))
    zero = F.lit(0).cast("bigint")
    opening = F.aggregate(F.slice("history", 1, cfg.months), zero, lambda a, b: a + b)
    start = F.struct(
        F.greatest(opening, zero).alias("stock"), zero.alias("due"), opening.alias("year"),
        *(zero.alias(name) for name in ("orders", "ordered", "lost", "short_months")),
    )
    replayed = F.sequence(F.lit(cfg.months), F.lit(cfg.history_months - 1))
    end = F.aggregate(replayed, start, lambda state, i: _month(state, i, cfg, F.col("policy")))
    done = rows.select("product_code", "policy", end.alias("end")).select("product_code", "policy", "end.*")
    return done.select("product_code", "policy", "orders", "ordered", "lost", "short_months", F.col("stock").alias("closing"))
