"""Distributed sinks: run-partitioned report storage and a merged standing table.

Plain Parquet, so any Spark deployment can read it back without extra jars.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

RUN_COLUMN = "run_id"
VERSION_COLUMN = "version"


def _write_path(path: str, run_id: str, written: str) -> str:
    """Folder of one write; reading the whole ``data`` folder gives both names as partition columns."""
    return f"{path}/data/{RUN_COLUMN}={quote(run_id, safe=' ')}/write={written}"


def _run_rows(spark: SparkSession, path: str, run_id: str, written: str, schema: T.StructType) -> DataFrame:
    """Rows of one write. The schema is given so that partition values such as ``007`` keep their types."""
    df = spark.read.schema(schema).parquet(_write_path(path, run_id, written))
    return df.select(F.lit(run_id).alias(RUN_COLUMN), *schema.fieldNames())


def write_run(df: DataFrame, path: str, run_id: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` under ``run_id`` and return the stored rows, with ``run_id`` first.

    The report is partitioned by run. Within a run every write has a folder of its own, and a log names the latest. So
    a rerun replaces the run as a whole, even by an empty result, and frames that
    read an earlier write stay readable.
    """
    spark = df.sparkSession
    written = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(_write_path(path, run_id, written))
    entry = spark.createDataFrame([(run_id, written)], f"{RUN_COLUMN} string, written string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return _run_rows(spark, path, run_id, written, df.schema)


def read_run(spark: SparkSession, path: str, run_id: str, schema: T.StructType) -> DataFrame:
    """What the latest write of ``run_id`` stored, with ``run_id`` first and the columns of ``schema``."""
    log = spark.read.parquet(f"{path}/log").where(F.col(RUN_COLUMN) == run_id)
    written = log.agg(F.max("written")).first()[0]
    if written is None:
        raise ValueError(f"no run {run_id} is stored in {path}")
    return _run_rows(spark, path, run_id, written, schema)


def _latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        row = spark.read.parquet(path).agg(F.max(VERSION_COLUMN)).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def read_standing(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a standing table, or None before its first merge."""
    v = _latest_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(path).filter(F.col(VERSION_COLUMN) == v).drop(VERSION_COLUMN)


def merge_into(spark: SparkSession, path: str, updates: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``updates`` into the standing table at ``path`` by ``key``.

    New keys are inserted and existing keys replaced whole. Each merge writes a
    new version partition and readers take the latest, so a failed merge never
    leaves a half-written current version, and rerunning with the same input
    gives the same table.
    """
    current = read_standing(spark, path)
    if current is None:
        merged, version = updates, 1
    else:
        kept = current.join(updates.select(*key).distinct(), key, "left_anti")
        merged, version = kept.unionByName(updates), _latest_version(spark, path) + 1
    merged.withColumn(VERSION_COLUMN, F.lit(version)).write.mode("append").partitionBy(VERSION_COLUMN).parquet(path)
    return read_standing(spark, path)
