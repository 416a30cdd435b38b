"""Replenishment measures: balance, months of cover, buy signal and reorder quantity.

All are column expressions over one position row, so they fuse into the
projection that follows the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.config import ReportConfig


def balance(on_hand: Column, incoming: Column) -> Column:
    return (on_hand + incoming).cast("bigint")


def mean_demand(total_qty: Column, months: int) -> Column:
    return total_qty.cast("double") / F.lit(float(months))


def cover_months(balance_c: Column, total_qty: Column, months: int) -> Column:
    """Whole months of cover at the mean monthly demand, rounded half to even.

    Null when the mean is not positive or the rounded cover is not positive.
    """
    mean = mean_demand(total_qty, months)
    c = F.bround(balance_c.cast("double") / mean, 0)
    return F.when(mean > 0, F.when(c > 0, c.cast("bigint")))


def buy_signal(cover: Column, cfg: ReportConfig, total_qty: Column | None = None) -> Column:
    """Buy when the cover is known and below ``buy_below`` months.

    With ``buy_on_stockout`` a product with demand and no usable cover is a buy too.
    """
    buy = F.coalesce(cover < cfg.buy_below, F.lit(False))
    if cfg.buy_on_stockout and total_qty is not None:
        buy = buy | ((total_qty > 0) & cover.isNull())
    return buy


def reorder_quantity(total_qty: Column, balance_c: Column, cfg: ReportConfig) -> Column:
    """Units to reach ``target_months`` of mean demand, never negative; ignores buy and inactive flags."""
    if cfg.target_months == cfg.months:
        need = total_qty
    else:
        need = F.ceil(total_qty.cast("double") * cfg.target_months / cfg.months)
    return F.greatest(need - balance_c, F.lit(0)).cast("bigint")


def add_measures(df: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Add balance, cover_months, buy and reorder_qty from on_hand, incoming and total_qty."""
    out = df.withColumn("balance", balance(F.col("on_hand"), F.col("incoming")))
    out = out.withColumn("cover_months", cover_months(F.col("balance"), F.col("total_qty"), cfg.months))
    return out.withColumns(
        {
            "buy": buy_signal(F.col("cover_months"), cfg, F.col("total_qty")),
            "reorder_qty": reorder_quantity(F.col("total_qty"), F.col("balance"), cfg),
        }
    )
