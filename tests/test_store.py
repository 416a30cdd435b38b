"""Run-partitioned storage and the merged standing table."""

from __future__ import annotations

import os
import uuid

from stockwise.session import store_root
from stockwise.sources import store


def test_same_run_replaces_and_other_runs_stay(spark):
    path = f"{store_root(spark)}/t_{uuid.uuid4().hex}"
    a = spark.createDataFrame([(1, "x"), (2, None)], "k long, v string")
    b = spark.createDataFrame([(3, "y")], "k long, v string")
    store.write_run(a, path, "2024-12-15")
    store.write_run(b, path, "007")
    store.write_run(a, path, "2024-12-15")
    got = store.read_run(spark, path, "2024-12-15", a.schema).collect()
    assert sorted((r.run_id, r.k, r.v) for r in got) == [("2024-12-15", 1, "x"), ("2024-12-15", 2, None)]
    other = store.read_run(spark, path, "007", b.schema).collect()
    assert [(r.run_id, r.k) for r in other] == [("007", 3)]


def test_merge_inserts_replaces_and_is_idempotent(spark):
    path = f"{store_root(spark)}/m_{uuid.uuid4().hex}"
    first = spark.createDataFrame([("A", 1), ("B", 2)], "product_code string, v long")
    store.merge_into(spark, path, first, ["product_code"])
    second = spark.createDataFrame([("B", 20), ("C", 3)], "product_code string, v long")
    t = store.merge_into(spark, path, second, ["product_code"])
    assert sorted(map(tuple, t.collect())) == [("A", 1), ("B", 20), ("C", 3)]
    again = store.merge_into(spark, path, second, ["product_code"])
    assert sorted(map(tuple, again.collect())) == [("A", 1), ("B", 20), ("C", 3)]


def test_an_empty_rerun_empties_the_run_and_earlier_frames_stay_readable(spark):
    path = f"{store_root(spark)}/e_{uuid.uuid4().hex}"
    rows = spark.createDataFrame([(1, "f1"), (2, "f2")], "k long, folder string")
    first = store.write_run(rows, path, "r", partition_by=("folder",))
    second = store.write_run(rows.limit(0), path, "r", partition_by=("folder",))
    assert second.count() == 0
    assert store.read_run(spark, path, "r", rows.schema).count() == 0
    assert sorted(map(tuple, first.collect())) == [("r", 1, "f1"), ("r", 2, "f2")]


def test_absent_tables_are_empty(spark, data_root, tmp_path):
    from stockwise import jobs

    folder = str(tmp_path)
    spark.read.parquet(f"{data_root}/sf0.001/stock_levels.parquet").write.parquet(f"{folder}/stock_levels.parquet")
    assert jobs.stock_snapshot(spark, folder).count() > 0
    assert jobs.open_order_lines(spark, folder).count() == 0


def test_whole_numbers_are_exact_beyond_double_precision(spark):
    from stockwise.functions.numbers import lenient_int

    texts = ["9007199254740993", "0.99999999999999999999", "-3.9", "+5", "1e3", "1,5", "1d"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int("t")).collect()
    assert [r[0] for r in got] == [9007199254740993, 0, -3, 5, 1000, 0, 0]


def test_a_staged_search_keeps_only_its_result(spark):
    from urllib.parse import urlparse

    from stockwise.session import materialize, staged

    files = []

    @staged
    def search():
        step = materialize(spark.range(9))
        files.extend(urlparse(f).path for f in step.inputFiles())
        return step.where("id > 5")

    assert search().count() == 3
    assert files and not any(os.path.exists(f) for f in files)
