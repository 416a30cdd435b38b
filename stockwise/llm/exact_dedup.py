"""Exact duplicate documents, found with an extendible-hash index on shared files.

The index is a directory of hash prefixes over buckets. While a bucket holds
more distinct keys than its capacity it splits on one more bit, and the
directory doubles when that bit is new to it. Each bucket is owned by one task,
which gets every text whose key falls in the bucket's key range, compares the
bytes of texts that share a key, and chains different texts with equal keys one
after another. Copies are folded into one entry per map batch before they are
shuffled, so a text that makes up a third of the corpus does not load its owner.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.session import materialize

# Distinct keys per bucket, so that an owner task holds some 60 MB of average texts.
# The directory has about two slots of 8 bytes per bucket: 1 MB for a billion texts.
BUCKET_KEYS = 20_000

_ENTRY = "bucket int, key long, text string, keep_id long, copies long"


def _slot(key: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit key: its slot in a directory of that depth.

    Shifts in two steps, because a shift by all 64 bits would do nothing.
    """
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 63 - bits), 1).cast("int")


def split_buckets(slot_keys: dict[int, int], bits: int, capacity: int) -> list[int] | None:
    """The directory for keys counted per ``bits``-bit slot, or None if that is too coarse.

    Entry i of the result is the bucket that slot i points to, named by the
    bucket's first slot. Starts with one bucket and splits overfull ones.
    """
    directory = [0] * (1 << bits)
    todo = [(0, 1 << bits)]
    while todo:
        first, width = todo.pop()
        if sum(slot_keys.get(s, 0) for s in range(first, first + width)) <= capacity:
            directory[first : first + width] = [first] * width
        elif width == 1:
            return None
        else:
            todo += [(first, width // 2), (first + width // 2, width // 2)]
    return directory


def build_directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> tuple[int, list[int]]:
    """Global depth and directory of an index over the distinct ``key`` values of ``keys``."""
    distinct = materialize(keys.select("key").distinct())
    bits = max(0, math.ceil(math.log2(max(1, distinct.count()) / capacity)))
    while True:
        counts = {r[0]: r[1] for r in distinct.groupBy(_slot(F.col("key"), bits)).count().collect()}
        directory = split_buckets(counts, bits, capacity)
        if directory is not None:
            return bits, directory
        bits += 1


def _fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text of each batch, with the largest id and the number of copies."""
    for batch in batches:
        t = pa.Table.from_batches([batch]).group_by(["bucket", "key", "text"])
        t = t.aggregate([("keep_id", "max"), ("copies", "sum")])
        t = t.rename_columns([c.removesuffix("_max").removesuffix("_sum") for c in t.column_names])
        yield from t.select(["bucket", "key", "text", "keep_id", "copies"]).combine_chunks().to_batches()


def build_index(texts: DataFrame, bits: int, directory: list[int]) -> DataFrame:
    """Index entries of ``texts`` (doc_id, key, text): bucket, key, chain, text_sha256, keep_id, copies.

    ``chain`` is the entry's place among different texts with the same key. The
    index is written to the shared checkpoint folder by the buckets' owner tasks.
    """
    spark = texts.sparkSession
    slots = spark.createDataFrame(list(enumerate(directory)), "slot int, bucket int")
    entries = texts.withColumn("slot", _slot(F.col("key"), bits)).join(F.broadcast(slots), "slot")
    entries = entries.select("bucket", "key", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    owned = entries.mapInArrow(_fold_copies, _ENTRY).repartition("bucket")
    compared = owned.groupBy("bucket", "key", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
    chains = compared.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    return materialize(chains.withColumn("chain", chain))


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    bucket_keys: int = BUCKET_KEYS,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are equal when their normalised texts have the same bytes; a null
    text counts as empty. Of equal documents the one with the largest doc_id is
    kept. A null doc_id ranks below all others, and rows that repeat a doc_id and
    text share one verdict. Further columns of ``docs`` are ignored, and an empty
    table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce(normalize(F.col("text")), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    rows = materialize(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")))
    bits, directory = build_directory(rows, bucket_keys)
    index = build_index(texts, bits, directory)
    found = rows.join(index.select("key", "text_sha256", "keep_id", "copies"), ["key", "text_sha256"])
    return found.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the stored documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
