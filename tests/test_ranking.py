"""The running sum over ranges equals a plain ordered window, skewed and partitioned inputs included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockwise.operators.ranking import cumulative_share, in_ranges, running_totals


def _rows(n: int, seed: int = 3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of the rows share one measure value (a hot group), some codes are null.
        qty = 0 if i % 3 == 0 else rnd.choice([-2, 1, 1, 2, 5, 9, 40])
        code = None if i % 17 == 0 else f"P{rnd.randrange(60):03d}"
        brand = rnd.choice([None, "Acme", "Bolt", "acme"])
        out.append((i, code, brand, qty))
    return out


def _brute(rows, partition: bool):
    def key(r):
        return (r[3] * -1, (r[1] is not None, r[1] or ""), r[0])

    groups = {}
    for r in rows:
        groups.setdefault(r[2] if partition else None, []).append(r)
    out = {}
    for g in groups.values():
        g = sorted(g, key=key)
        total = sum(r[3] for r in g)
        run = 0
        for pos, r in enumerate(g, 1):
            run += r[3]
            out[r[0]] = (run, total, pos)
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "id long, code string, brand string, qty long").repartition(5)


def test_running_totals_match_brute_force(spark):
    rows = _rows(600)
    df = _df(spark, rows)
    order = [-F.col("qty"), F.col("code"), F.col("id")]
    got = {r.id: (r._running, r._total, r._position) for r in running_totals(df, order, "qty", rows_per_bucket=40).collect()}
    assert got == _brute(rows, partition=False)


def test_running_totals_per_partition(spark):
    rows = _rows(500, seed=5)
    df = _df(spark, rows)
    order = [-F.col("qty"), F.col("code"), F.col("id")]
    got = running_totals(df, order, "qty", partition_by=("brand",), rows_per_bucket=30).collect()
    assert {r.id: (r._running, r._total, r._position) for r in got} == _brute(rows, partition=True)


def test_single_bucket_equals_many_buckets(spark):
    rows = _rows(300, seed=9)
    df = _df(spark, rows)
    order = [-F.col("qty"), F.col("code"), F.col("id")]
    a = {r.id: r.share for r in cumulative_share(df, order, "qty", rows_per_bucket=10**9).collect()}
    b = {r.id: r.share for r in cumulative_share(df, order, "qty", rows_per_bucket=20).collect()}
    assert a == b


def test_hot_group_is_split_across_buckets(spark):
    rows = [(i, f"P{i:05d}", None, 0 if i < 2000 else 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, code string, brand string, qty long")
    placed = in_ranges(df, [-F.col("qty"), F.col("code"), F.col("id")], rows_per_bucket=300)
    zeros = {r["_bucket"]: r["count"] for r in placed.where("qty = 0").groupBy("_bucket").count().collect()}
    assert len(zeros) >= 4 and max(zeros.values()) < 1000


def test_zero_total_share_is_null(spark):
    df = spark.createDataFrame([(1, "A", 2), (2, "B", -2)], "id long, code string, qty long")
    out = cumulative_share(df, [-F.col("qty"), F.col("code")], "qty").collect()
    assert all(r.share is None for r in out)


def test_many_ranges_run_and_agree(spark):
    rows = _rows(3000, seed=11)
    df = _df(spark, rows)
    order = [-F.col("qty"), F.col("code"), F.col("brand"), F.col("id")]
    many = {r.id: (r._running, r._position) for r in running_totals(df, order, "qty", rows_per_bucket=5).collect()}
    one = {r.id: (r._running, r._position) for r in running_totals(df, order, "qty", rows_per_bucket=10**9).collect()}
    assert many == one


def test_zero_shortcut_equals_full_ordering(spark):
    rows = _rows(900, seed=21)
    df = _df(spark, rows)
    order = [-F.col("qty"), F.col("code"), F.col("id")]
    for part in ((), ("brand",)):
        for rpb in (10**9, 25):
            a = {r.id: r.share for r in cumulative_share(df, order, "qty", part, rpb).collect()}
            b = {r.id: r.share for r in cumulative_share(df, order, "qty", part, rpb, measure_leads=True).collect()}
            assert a == b
