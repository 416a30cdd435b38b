"""Repeated rows of a source."""

from __future__ import annotations

import pytest

from stockwise.operators import quality as qa


@pytest.mark.parametrize("marks", [1, 8, 1 << 27])
def test_repeated_rows_are_found_without_a_shuffle_of_all_rows(spark, monkeypatch, marks):
    monkeypatch.setattr(qa, "MARKS", marks)
    rows = [(i, f"a{i}", None) for i in range(500)]
    rows += [(500, "x", None), (501, None, "x"), (502, "x", None), (503, None, None), (504, None, None), (505, None, None)]
    df = spark.createDataFrame(rows, "src_order long, a string, b string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = qa.repeated_rows(df, ("src_order",))
        assert sorted(tuple(r)[2:] for r in found.collect()) == [(500, 2), (503, 3)]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
