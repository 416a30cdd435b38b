"""Demand history: monthly net sales per product.

Demand stays long (product, month, qty) until presentation. Wide month columns
are built with conditional sums in one aggregation on the product key, so a
product's demand costs one shuffle of map-side partial sums, whatever the
number of lines or how skewed the products are.

A line counts when its key is not null and its invoice date parses; returns
(negative quantities) net off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import month_column, month_label, month_start

Scope = tuple[str, ...]


def counted_lines(sales_t: DataFrame) -> DataFrame:
    """Invoice lines that count towards demand, with their month."""
    return sales_t.filter(F.col("product_code").isNotNull() & F.col("invoice_date").isNotNull()).withColumn(
        "month", month_start("invoice_date")
    )


def monthly_demand(sales_t: DataFrame, by: Scope = ()) -> DataFrame:
    """Net quantity per product and calendar month over all history."""
    return (
        counted_lines(sales_t)
        .groupBy(*by, "product_code", "month")
        .agg(F.sum("qty").alias("qty"))
    )


def month_sum_sql(months: list[dt.date], qty: str = "qty", month: str = "month", cond: str = "true") -> list[str]:
    """SQL for one zero-filled conditional sum per month, named after the month.

    Written as SQL text so a wide month list costs one expression parse each,
    not a chain of Column calls.
    """
    return [
        f"CAST(coalesce(sum(CASE WHEN {cond} AND {month} = DATE'{m.isoformat()}' THEN {qty} END), 0) AS BIGINT) "
        f"AS {month_column(m)}"
        for m in months
    ]


def product_demand(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    """One row per product with any counted line, in any month; one zero-filled column per month.

    Lines outside ``months`` still make the product appear, with zeros.
    """
    lines = counted_lines(sales_t)
    return lines.groupBy(*by, "product_code").agg(*[F.expr(e) for e in month_sum_sql(months)])


def add_window_measures(demand: DataFrame, months: list[dt.date]) -> DataFrame:
    """Add ``total_qty`` (sum of the month columns) and ``active_month_avg``.

    ``active_month_avg`` is the mean over months with net quantity above zero,
    truncated toward zero, and null when no month is positive.
    """
    names = [month_column(m) for m in months]
    total = " + ".join(names)
    pos_sum = " + ".join(f"greatest({n}, 0)" for n in names)
    pos_cnt = " + ".join(f"CASE WHEN {n} > 0 THEN 1 ELSE 0 END" for n in names)
    avg = f"CASE WHEN ({pos_cnt}) > 0 THEN CAST(({pos_sum}) / ({pos_cnt}) AS BIGINT) END"
    return demand.select("*", F.expr(f"CAST({total} AS BIGINT)").alias("total_qty"), F.expr(avg).alias("active_month_avg"))


def demand_pivot(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    return product_demand(sales_t, months, by)


def window_total(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    d = add_window_measures(product_demand(sales_t, months, by), months)
    return d.select(*by, "product_code", "total_qty")


def mean_demand(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    """Window total over the number of months, zero months included, as a double."""
    d = window_total(sales_t, months, by)
    return d.select(*by, "product_code", (F.col("total_qty") / F.lit(float(len(months)))).alias("mean_demand"))


def active_month_avg(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    d = add_window_measures(product_demand(sales_t, months, by), months)
    return d.select(*by, "product_code", "active_month_avg")


def demand_history(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    """Long, zero-filled history: one row per product and month of ``months``.

    The wide aggregate is turned long with ``posexplode``, a per-row generator,
    so no product x calendar join is needed.
    """
    wide = product_demand(sales_t, months, by)
    arr = F.array(*[F.col(month_column(m)) for m in months])
    first = months[0]
    return wide.select(*by, "product_code", F.posexplode(arr).alias("pos", "qty")).select(
        *by,
        "product_code",
        F.add_months(F.lit(first), F.col("pos")).alias("month"),
        F.col("qty").cast("bigint").alias("qty"),
    )


def smoothed_demand(sales_t: DataFrame, months: list[dt.date], alpha: float = 0.3, by: Scope = ()) -> DataFrame:
    """Exponentially smoothed level per product and month.

    The level equals qty in the first month, then ``alpha * qty + (1 - alpha) * previous``.
    The recurrence runs per product over its month array with the ``aggregate``
    higher-order function, in the JVM.
    """
    wide = product_demand(sales_t, months, by)
    arr = F.array(*[F.col(month_column(m)).cast("double") for m in months])
    a = F.lit(alpha)
    levels = F.aggregate(
        arr,
        F.array().cast("array<double>"),
        lambda acc, q: F.concat(
            acc,
            F.array(F.when(F.size(acc) == 0, q).otherwise(a * q + (F.lit(1.0) - a) * F.element_at(acc, -1))),
        ),
    )
    first = months[0]
    z = wide.select(*by, "product_code", F.arrays_zip(arr.alias("qty"), levels.alias("level")).alias("z"))
    return z.select(*by, "product_code", F.posexplode("z").alias("pos", "v")).select(
        *by,
        "product_code",
        F.add_months(F.lit(first), F.col("pos")).alias("month"),
        F.col("v.qty").cast("bigint").alias("qty"),
        F.col("v.level").alias("level"),
    )


def brand_monthly_demand(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    """Net quantity per invoice brand (missing brands form one null group) and report month."""
    lines = counted_lines(sales_t).filter(F.col("month").isin(*[F.lit(m) for m in months]))
    return lines.groupBy(*by, "brand", "month").agg(F.sum("qty").alias("qty"))


def month_labels(sales_t: DataFrame) -> DataFrame:
    """Calendar months holding a dated invoice line, with the sheet's label."""
    months = sales_t.filter(F.col("invoice_date").isNotNull()).select(month_start("invoice_date").alias("month"))
    return months.distinct().select("month", month_label("month").alias("label"))


def last_sale_month(sales_t: DataFrame, until: dt.date, by: Scope = ()) -> DataFrame:
    """Latest month up to ``until`` in which each product has a counted line."""
    return (
        counted_lines(sales_t)
        .filter(F.col("month") <= F.lit(until))
        .groupBy(*by, "product_code")
        .agg(F.max("month").alias("last_sale_month"))
    )
