"""Per-product monthly demand forecast, learned by backtesting.

Each product's monthly history (up to the last closed month) becomes one array
column. A small family of forecasters is written as array expressions: means
and medians over recent windows, the same month a year earlier, a seasonal
blend and exponential smoothing. Every forecaster is scored on the last
``backtest`` closed months, each predicted only from the months before it.
The twelve-month mean is the default; a forecaster whose per-(product, month)
error gain over it is significant (paired t statistic at least ``MIN_T``) may
replace it, and the one with the least total absolute error among those wins.
Only a few sums per forecaster reach the Spark driver; all per-product work is in
the JVM over the product-keyed aggregate.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import month_calendar
from stockwise.functions.dates import month_column
from stockwise.operators.demand import product_demand
from stockwise.session import materialize

Scope = tuple[str, ...]


def _mean_last(past: Column, k: int) -> Column:
    s = F.slice(past, -k, k)
    return F.aggregate(s, F.lit(0.0), lambda a, x: a + x) / F.lit(float(k))


def _median_last(past: Column, k: int) -> Column:
    s = F.array_sort(F.slice(past, -k, k))
    if k % 2:
        return F.element_at(s, k // 2 + 1)
    return (F.element_at(s, k // 2) + F.element_at(s, k // 2 + 1)) / 2.0


def _season(past: Column, horizon: int) -> Column:
    """The value 12 months before the target month, ``horizon`` months ahead of the history."""
    return F.element_at(past, -(12 - horizon + 1))


def _seasonal_mean(past: Column, n: int, horizon: int) -> Column:
    """Mean of the target's calendar month over the ``n`` years in the history."""
    vals = [F.element_at(past, -(12 * y - horizon + 1)) for y in range(1, n + 1)]
    return sum(vals[1:], vals[0]) / float(n)


def _ewma(past: Column, alpha: float) -> Column:
    init = F.element_at(past, 1)
    return F.aggregate(F.slice(past, F.lit(2), F.size(past)), init, lambda lv, x: F.lit(alpha) * x + F.lit(1 - alpha) * lv)


def forecasters(past: Column, n_past: int, horizon: int) -> dict[str, Column]:
    """Forecast of month ``horizon`` (1 = the month after the history) per method."""
    out = {
        "mean_12": _mean_last(past, 12),
        "mean_6": _mean_last(past, 6),
        "mean_3": _mean_last(past, 3),
        "median_12": _median_last(past, 12),
        "median_6": _median_last(past, 6),
        "ewma_20": _ewma(past, 0.2),
        "ewma_40": _ewma(past, 0.4),
    }
    if n_past >= 12 - horizon + 1:
        out["season_1y"] = _season(past, horizon)
        out["blend_mean_season"] = 0.5 * _mean_last(past, 12) + 0.5 * _season(past, horizon)
    if n_past >= 24 - horizon + 1:
        out["season_mean_2y"] = _seasonal_mean(past, 2, horizon)
        out["blend_median_season2"] = 0.5 * _median_last(past, 12) + 0.5 * _seasonal_mean(past, 2, horizon)
    return {k: F.greatest(v.cast("double"), F.lit(0.0)) for k, v in out.items()}


def history_array(sales_t: DataFrame, months: list[dt.date], by: Scope = ()) -> DataFrame:
    wide = product_demand(sales_t, months, by)
    arr = F.array(*[F.col(month_column(m)).cast("double") for m in months])
    return wide.select(*by, "product_code", arr.alias("h"))


BASELINE = "mean_12"
# A forecaster replaces the baseline only when its paired backtest gain has a t statistic of at
# least this: a one-sided 1% test with a Bonferroni factor for about ten candidates.
MIN_T = 3.1


def backtest_scores(hist: DataFrame, n_months: int, backtest: int) -> dict[str, tuple[float, float]]:
    """Per forecaster: total absolute error over the last ``backtest`` months of the history,
    and the t statistic of its per-(product, month) error gain over the baseline.

    Only a handful of sums per forecaster reach the Spark driver.
    """
    names = None
    gains = {}
    errs = {}
    for t in range(n_months - backtest, n_months):
        past = F.slice("h", 1, t)
        actual = F.element_at("h", t + 1)
        fs = forecasters(past, t, 1)
        names = names or sorted(fs)
        base = F.abs(fs[BASELINE] - actual)
        for name in names:
            e = F.abs(fs[name] - actual)
            errs.setdefault(name, []).append(e)
            gains.setdefault(name, []).append(base - e)
    cols = []
    for name in names:
        cols.append(sum(errs[name][1:], errs[name][0]).alias(f"e_{name}"))
        cols.append(sum(gains[name][1:], gains[name][0]).alias(f"g_{name}"))
        cols.append(sum((g * g for g in gains[name][1:]), gains[name][0] * gains[name][0]).alias(f"q_{name}"))
    per_product = hist.select(*cols)
    row = per_product.agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in per_product.columns]
    ).first()
    pairs = float(row["n"] or 0) * backtest
    out = {}
    for name in names:
        total = float(row[f"e_{name}"] or 0.0)
        g, q = float(row[f"g_{name}"] or 0.0), float(row[f"q_{name}"] or 0.0)
        if pairs > 1:
            mean = g / pairs
            var = max(q / pairs - mean * mean, 0.0) * pairs / (pairs - 1)
            t_stat = mean / math.sqrt(var / pairs) if var > 0 else (math.inf if mean > 0 else 0.0)
        else:
            t_stat = 0.0
        out[name] = (total, t_stat)
    return out


def choose_forecaster(scores: dict[str, tuple[float, float]]) -> str:
    """The lowest-error forecaster among those that beat the baseline significantly, else the baseline."""
    better = [n for n, (_, t) in scores.items() if n == BASELINE or t >= MIN_T]
    return min(better, key=lambda n: (scores[n][0], n))


def demand_forecast(
    sales_t: DataFrame,
    as_of: dt.date,
    train_until: dt.date,
    history_months: int = 35,
    horizons: int = 2,
    backtest: int = 9,
    by: Scope = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Forecast for the ``horizons`` months after ``train_until`` for every product of ``keys``.

    Only months up to ``train_until`` are read, so later sales cannot move any
    forecast. Returns product_code, month, forecast and the chosen method.
    """
    months = month_calendar(train_until, history_months)
    hist = materialize(history_array(sales_t.filter(F.col("invoice_date") <= F.lit(last_day(train_until))), months, by))
    # Scored before products without history join, so that products first sold later change nothing.
    best = choose_forecaster(backtest_scores(hist, history_months, backtest))
    if keys is not None:
        hist = keys.select(*by, "product_code").join(hist, [*by, "product_code"], "left").withColumn(
            "h", F.coalesce("h", F.array_repeat(F.lit(0.0), history_months))
        )
    rows = []
    for h in range(1, horizons + 1):
        target = month_calendar(_add_months(train_until, h), 1)[0]
        f = forecasters(F.col("h"), history_months, h)[best]
        rows.append(F.struct(F.lit(target).alias("month"), f.alias("forecast")))
    out = hist.select(*by, "product_code", F.explode(F.array(*rows)).alias("r"))
    return out.select(*by, "product_code", "r.month", "r.forecast", F.lit(best).alias("method"))


def _add_months(d: dt.date, n: int) -> dt.date:
    total = d.year * 12 + d.month - 1 + n
    return dt.date(total // 12, total % 12 + 1, 1)


def last_day(month: dt.date) -> dt.date:
    return _add_months(month, 1) - dt.timedelta(days=1)
