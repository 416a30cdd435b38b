"""Continuous demand and data-quality counts over arriving invoice lines.

Invoice lines land as Parquet files in a folder. A Structured Streaming query
keeps a running aggregate in its state store, under a checkpoint folder, and
emits the groups each micro-batch changed (update mode). Every micro-batch is
written to the sink under its batch id with dynamic partition overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it. The current result is, per group, the row of the latest batch that
touched it.

There is no watermark: a line that arrives months after its invoice date
still updates its month, and no line is dropped for lateness. State therefore
holds one entry per (product, month) or per load date, which grows with the
catalog and calendar, not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwise.functions import is_number, normalize_key, parse_sales_date, utc_date
from stockwise.operators.demand import counted_lines
from stockwise.operators.inventory import typed_sales

BATCH_COLUMN = "batch_id"


def invoice_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``landing``, oldest file first.

    A micro-batch takes all files that are new, or at most ``files_per_batch``. Each one
    has a fixed cost, so a limit makes a backlog of many files slow.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def demand_updates(lines: DataFrame) -> DataFrame:
    """Running net quantity per product and month (the monthly demand rules)."""
    return (
        counted_lines(typed_sales(lines))
        .groupBy("product_code", "month")
        .agg(F.sum("qty").alias("qty"))
    )


def audit_updates(lines: DataFrame) -> DataFrame:
    """Running line, null-key, bad-number and bad-date counts per UTC load date."""
    return lines.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(normalize_key("product_code").isNull()).alias("null_keys"),
        F.count_if(~is_number("qty")).alias("bad_numbers"),
        F.count_if(parse_sales_date("invoice_date").isNull()).alias("bad_dates"),
    )


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    return write


def start_aggregate(updates: DataFrame, checkpoint: str, sink: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a batch-keyed Parquet sink."""
    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(sink)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_result(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per group, the values emitted by the latest batch that touched it."""
    df = spark.read.parquet(sink)
    latest = F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
