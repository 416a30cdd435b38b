"""Session helpers: lineage cuts and the shared storage folder.

Both read the shared folder the cluster names in ``spark.checkpoint.dir``;
nothing here picks a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Optional session setting naming the folder where jobs store their tables.
STORE_CONF = "stockwise.store.dir"
# Spark setting: shuffle files go as soon as the query that wrote them ends, not when the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that ``materialize`` has made for the running ``staged`` function.
_made: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("_made", default=None)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: the cluster's ``spark.checkpoint.dir``, else the context's.

    The configured folder comes first because it is stable across sessions;
    the context's own folder is a fresh subfolder per application.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once as Parquet under the cluster's checkpoint folder.

    A written table is computed in one pass (an eager ``checkpoint()`` computes
    the plan twice, once to count and once to save), survives lost executors,
    and is read back with column pruning. Without a checkpoint folder it goes to
    the session's warehouse folder, so every reader sees the same rows. The shuffle
    files behind it are deleted once it is written.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/stockwise-stage/{uuid.uuid4().hex}"
    if (made := _made.get()) is not None:
        made.append((spark, path))
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def staged(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have ``function`` return its result written out, and delete the tables that it materialized on the way.

    A search of many steps then holds only the tables that its running steps need.
    """

    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        outer, made = _made.get(), []
        _made.set(made)
        try:
            found = function(*args, **kwargs)
            _made.set(outer)
            return materialize(found)
        finally:
            _made.set(outer)
            for spark, path in made:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return run


def store_root(spark: SparkSession) -> str:
    """Folder for stored tables.

    ``stockwise.store.dir`` when set; else a ``stockwise-store`` folder under the
    cluster's checkpoint folder; else one under the session's warehouse folder,
    the place the cluster gives Spark for managed tables.
    """
    d = spark.conf.get(STORE_CONF, None)
    if d:
        return d.rstrip("/")
    c = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not c:
        raise RuntimeError(
            f"no storage folder: set {STORE_CONF} or spark.checkpoint.dir to a folder all executors share"
        )
    return f"{c.rstrip('/')}/stockwise-store"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the store root for a table made by this run."""
    return f"{store_root(spark)}/{name}/{uuid.uuid4().hex}"
