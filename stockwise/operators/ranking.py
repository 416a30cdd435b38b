"""Global running sums and row positions without a single-partition window.

A plain ``Window.orderBy(...)`` over all rows plans as one partition: every row
goes to one task. ``running_totals`` instead sums over written ranges:

1. the rows are range-partitioned on the whole sort key and written once, each
   with the number of its range, so every later read sees the same ranges;
2. per-range sums and counts form a table with one row per range; a prefix over
   it gives each range's offset;
3. a window partitioned by range adds the running sum inside the range.

The number of ranges follows from the number of rows and has no upper limit. The
sort key includes tie-break columns, so a heavy group of equal measures (for
example the many products that never sell) is spread over several ranges instead
of landing in one task. With ``partition_by`` the key starts with the partition
columns, so a very large partition also spans ranges and offsets restart per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import abc_class
from stockwise.session import materialize

BUCKET = "_bucket"
# Rows per range; a session can change it with the setting below.
ROWS_PER_BUCKET = 1_000_000
ROWS_PER_BUCKET_CONF = "stockwise.rowsPerBucket"


def in_ranges(
    df: DataFrame,
    order: list[Column],
    partition_by: tuple[str, ...] = (),
    rows_per_bucket: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """``df``, written in ranges of some ``rows_per_bucket`` rows of the sort key, with the range in ``_bucket``.

    ``rows`` is the number of rows, counted here if it is not given.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(ROWS_PER_BUCKET)))
    ranges = max(1, -(-(df.count() if rows is None else rows) // rows_per_bucket))
    ranged = df.repartitionByRange(ranges, *[F.col(p) for p in partition_by], *order)
    return materialize(ranged.withColumn(BUCKET, F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    order: list[Column],
    measure: str | None,
    partition_by: tuple[str, ...] = (),
    rows_per_bucket: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``_running`` (running sum of ``measure`` in ``order``, current row included),
    ``_total`` (the sum over the partition) and ``_position`` (1-based row number).

    ``order`` lists ascending sort expressions with nulls first; negate a column
    for descending order. It should make the order total (end with unique
    columns) for deterministic results. With ``measure=None`` only
    ``_position`` is meaningful and ``_running``/``_total`` count rows. ``df`` is
    read more than once, so callers should pass a written or cheap frame.
    """
    m = F.col(measure) if measure else F.lit(1).cast("bigint")
    ranged = in_ranges(df, order, partition_by, rows_per_bucket, rows)
    parts = [F.col(p) for p in partition_by]
    sums = ranged.groupBy(*partition_by, BUCKET).agg(F.sum(m).alias("_bsum"), F.count(F.lit(1)).alias("_bcount"))
    before = Window.partitionBy(*parts).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # Partition values may be null (a null brand is one partition), so they join null-safely.
    offsets = sums.select(
        *[F.col(p).alias(f"_o_{p}") for p in partition_by],
        F.col(BUCKET).alias("_o_bucket"),
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off_sum"),
        F.coalesce(F.sum("_bcount").over(before), F.lit(0)).alias("_off_count"),
        F.sum("_bsum").over(Window.partitionBy(*parts)).alias("_total"),
    )
    inside = Window.partitionBy(*parts, F.col(BUCKET)).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_run_in", F.sum(m).over(inside)).withColumn("_pos_in", F.row_number().over(inside))
    cond = [ranked[BUCKET] == offsets["_o_bucket"]]
    cond += [ranked[p].eqNullSafe(offsets[f"_o_{p}"]) for p in partition_by]
    return ranked.join(offsets, cond, "left").select(
        *df.columns,
        (F.col("_off_sum") + F.col("_run_in")).alias("_running"),
        F.col("_total"),
        (F.col("_off_count") + F.col("_pos_in")).cast("bigint").alias("_position"),
    )


def cumulative_share(
    df: DataFrame,
    order: list[Column],
    measure: str,
    partition_by: tuple[str, ...] = (),
    rows_per_bucket: int | None = None,
    measure_leads: bool = False,
) -> DataFrame:
    """Add ``share``: running ``measure`` over the partition total, null when the total is 0.

    With ``measure_leads`` (the order starts with the measure, descending) rows
    whose measure is 0 skip the ordered windows: they all follow the positive
    rows and precede the negative ones, so each one's running sum is the sum of
    the positive measures of its partition. Products that never sell can be
    most of a catalog, and none of them is sorted.
    """
    if not measure_leads:
        r = running_totals(df, order, measure, partition_by, rows_per_bucket)
        return r.withColumn("share", _share(F.col("_running"), F.col("_total"))).drop("_running", "_total", "_position")
    m = F.col(measure)
    zero_rows = df.filter(m == 0)
    other = df.filter(m.isNull() | (m != 0))
    positive, rows = F.sum(F.when(m > 0, m)), None
    if not partition_by:
        # Three scalars per report reach the Spark driver.
        rows, p, t = other.agg(F.count(F.lit(1)), positive, F.sum(m)).first()
    r = running_totals(other, order, measure, partition_by, rows_per_bucket, rows)
    ranked = r.withColumn("share", _share(F.col("_running"), F.col("_total"))).drop("_running", "_total", "_position")
    if partition_by:
        stats = other.groupBy(*partition_by).agg(positive.alias("_p"), F.sum(m).alias("_t"))
        stats = stats.select(*[F.col(p).alias(f"_s_{p}") for p in partition_by], "_p", "_t")
        cond = [zero_rows[p].eqNullSafe(stats[f"_s_{p}"]) for p in partition_by]
        z = zero_rows.join(stats, cond, "left")
        z = z.select(*df.columns, _share(F.coalesce("_p", F.lit(0)), F.col("_t")).alias("share"))
    else:
        value = float(p or 0) / float(t) if t else None
        z = zero_rows.withColumn("share", F.lit(value).cast("double"))
    return ranked.unionByName(z)


def _share(running: Column, total: Column) -> Column:
    return F.when(total != 0, running.cast("double") / total.cast("double"))


def add_abc_classes(df: DataFrame, presets: tuple[tuple[str, str], ...], share: str = "share") -> DataFrame:
    """One class column per (name, preset) from the same share."""
    return df.withColumns({name: abc_class(share, preset) for name, preset in presets})
