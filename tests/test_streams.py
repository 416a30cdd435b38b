"""Streaming aggregates over arriving invoice lines."""

from __future__ import annotations

from stockwise.streaming import demand_stream as ds


def test_a_backlog_of_files_is_one_micro_batch(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / name) for name in ("landing", "checkpoint", "sink"))
    lines = spark.sql(
        "SELECT IF(id % 4 = 0, NULL, 'A1') AS product_code, '1' AS qty, '05/03/2024' AS invoice_date,"
        " TIMESTAMP '2024-03-06 10:00:00' AS loaded_at FROM range(0, 20, 1, 5)"
    )
    for batches in (1, 2):
        lines.write.mode("append").parquet(landing)
        ds.run_to_end(ds.start_aggregate(ds.audit_updates(ds.invoice_stream(spark, landing, lines.schema)), checkpoint, sink))
        assert spark.read.parquet(sink).select(ds.BATCH_COLUMN).distinct().count() == batches
        (row,) = ds.current_result(spark, sink, ["load_date"], ["lines", "null_keys", "bad_numbers"]).collect()
        assert tuple(row)[1:] == (20 * batches, 5 * batches, 0)
