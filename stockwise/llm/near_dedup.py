"""Near-duplicate documents from sparse weighted signatures (DartMinHash).

A document is a set of five-word shingles weighted by how often they occur. Each
unit of weight has its own region, on which hashed darts fall at hashed ranks, the
same in every document. A document keeps the earliest dart per coordinate, so two
documents agree on a coordinate with the probability of their weighted similarity.
Documents that agree on a whole band of coordinates are candidates. Within a band's
bucket, documents are first compared with one of them, so that a large group of
copies costs a link per member instead of all pairs. Then all pairs are compared that
share a bucket but no group yet. Signatures only rule out what is clearly unlike; the
shingles themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.text_arrays import joined, mix, slices, span_hashes, word_spans
from stockwise.session import materialize, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Power of two. The similarity estimate has a standard error of 0.025 at 0.8.
COORDINATES = 256
# 42 bands of 6 coordinates find all but 3 in a million pairs at similarity 0.8.
BANDS, BAND = 42, 6
# Taken off the threshold, so that only estimates four standard errors low keep two documents from the exact comparison.
TOLERANCE = 0.1
# Documents of a bucket that are compared at once with as many others; larger buckets are dealt over several tasks.
BLOCK = 256
# Shingle hashes of up to 32 MB are sent to the pairs; a few texts can have so many pairs that shuffling them would be slow.
FEW_UNITS = 1 << 22

_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_weights(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all units of weight, the text of each, and a hash of each whole text.

    Words are separated by single spaces. The n-th occurrence of a shingle in a
    text is a unit of its own. A text of fewer than five words has one shingle.
    """
    data, text_starts = joined(texts)
    starts, ends = word_spans((data != 32) & (data != 10))
    words = np.append(span_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64))
    first = np.searchsorted(starts, text_starts)
    n_words = np.diff(first)
    units = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    text_of = np.repeat(np.arange(len(texts)), units)
    at = np.arange(len(text_of)) - np.repeat(np.cumsum(units) - units, units) + first[text_of]
    shingles = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE_WORDS):
        shingles = mix(shingles * _STEP + np.where(at + j < first[text_of + 1], words[at + j], np.uint64(0)))
    own = mix(shingles + text_of.astype(np.uint64) * _STEP)
    order = np.argsort(own, kind="stable")
    new = np.append(True, own[order][1:] != own[order][:-1])[: len(order)]
    places = np.arange(len(order))
    occurrence = np.zeros(len(order), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    whole = span_hashes(data, text_starts[:-1], text_starts[1:])
    return mix(shingles + occurrence * _STEP), text_of, whole


def _dart_counts(area: int) -> np.ndarray:
    """Cumulative Poisson probabilities for the number of darts on an area."""
    n = np.arange(1, area + 10 * int(area**0.5) + 12)
    return np.exp(np.logaddexp.accumulate(np.append(-area, -area + np.cumsum(np.log(area / n)))))


def dart_signatures(units: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest dart per text and coordinate, as 64-bit numbers that start with its rank.

    Ranks are visited in growing ranges [0, 1), [1, 2), [2, 4), ... A text is done
    when every coordinate has a dart: later ranges hold only later ones. Texts
    without units keep the largest number everywhere.
    """
    none = np.uint64((1 << 64) - 1)
    earliest = np.full(n_texts * COORDINATES, none)
    level = 0
    while len(units):
        area = 1 << max(0, level - 1)
        seed = mix(units + np.array([level + 1], np.uint64) * _STEP)
        thrown = np.searchsorted(_dart_counts(area), (seed >> np.uint64(11)).astype(float) / (1 << 53))
        of = np.repeat(np.arange(len(units)), thrown)
        number = np.arange(len(of)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        dart = mix(seed[of] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        cell = text_of[of] * COORDINATES + (dart & np.uint64(COORDINATES - 1)).astype(np.int64)
        np.minimum.at(earliest, cell, (np.uint64(level) << np.uint64(56)) | (dart >> np.uint64(8)))
        unfilled = (earliest.reshape(n_texts, -1) == none).any(axis=1)[text_of]
        units, text_of = units[unfilled], text_of[unfilled]
        level += 1
    return earliest.reshape(n_texts, COORDINATES)


def sign_documents(docs: DataFrame) -> DataFrame:
    """doc_id, words, whole (their hash), signature (a byte per coordinate) and buckets (one per band)."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at, texts in slices(frame["text"].tolist(), 1 << 19):
                units, text_of, whole = shingle_weights(texts)
                darts = dart_signatures(units, text_of, len(texts))
                bands = darts[:, : BANDS * BAND].reshape(len(texts), BANDS, BAND)
                buckets = np.full(bands.shape[:2], np.arange(bands.shape[1]), np.uint64)
                for k in range(BAND):
                    buckets = mix(buckets * _STEP + bands[:, :, k])
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[at : at + len(texts)].astype("Int64").to_numpy(),
                        "words": texts,
                        "whole": whole.view(np.int64),
                        "signature": [row.tobytes() for row in darts.astype(np.uint8)],
                        "buckets": list(buckets.view(np.int64)),
                    }
                )

    words = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("text")).where("text <> ''")
    return texts.mapInPandas(sign, "doc_id long, words string, whole long, signature binary, buckets array<long>")


def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated similarity of two signatures: the share of equal bytes, less those equal by chance."""
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (a, b))
    return pd.Series(((x == y).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def text_units(texts: DataFrame) -> DataFrame:
    """row and units, the hashes of a text's units of weight, of ``texts`` (row, words)."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at, words in slices(frame["words"].tolist(), 1 << 19):
                units, text_of, _ = shingle_weights(words)
                each = np.split(units.view(np.int64), np.searchsorted(text_of, np.arange(1, len(words))))
                yield pd.DataFrame({"row": frame["row"].iloc[at : at + len(words)].to_numpy(), "units": each})

    return texts.select("row", "words").mapInPandas(hashed, "row long, units array<long>")


def similar_texts(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose ``texts`` (row, words) share enough of the shingles that either has."""
    pairs = materialize(pairs)
    # Written out, the ids have a known size: Spark sends them to the texts if they are few.
    needed = materialize(pairs.select("a").union(pairs.select("b")).distinct().toDF("row"))
    units = materialize(text_units(texts.join(needed, "row", "left_semi")))
    if (units.agg(F.sum(F.size("units"))).first()[0] or 0) <= FEW_UNITS:
        units = F.broadcast(units)
    # Pairs are small but take long to compare, so they are dealt over all tasks.
    dealt = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    checked = dealt.join(units.toDF("a", "units"), "a").join(units.toDF("b", "other"), "b")
    # A text's units are all different.
    shared = F.size(F.array_intersect("units", "other"))
    return materialize(checked.where(shared / (F.size("units") + F.size("other") - shared) >= similarity).select("a", "b"))


def block_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Blocks of each bucket's rows outside its main part, each beside every block of the bucket's rows.

    ``members`` has bucket, main, part, row and ``columns``. They become lists: rows, parts
    and ``columns``, and other_rows, other_parts and so on.
    """
    names = ["row", "part", *columns]
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))

    def blocks(rows: DataFrame, prefix: str) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / BLOCK)).alias("block")
        listed = rows.groupBy("bucket", "main", block).agg(F.collect_list(F.struct(*names)).alias("m"))
        return listed.select("bucket", "main", *(F.col(f"m.{c}").alias(f"{prefix}{c}s") for c in names))

    members = members.join(sizes, "bucket")
    return blocks(members.where("part <> main"), "").join(blocks(members, "other_").drop("main"), "bucket")


def _apart(r) -> np.ndarray:
    """Which rows of two blocks are in different parts; of two rows outside the main part, only one order counts."""
    return (r.parts[:, None] != r.other_parts) & ((r.other_parts == r.main) | (r.rows[:, None] < r.other_rows))


def likely_members(members: DataFrame, least: float) -> DataFrame:
    """The bucket and row of ``members`` that have a likely partner in another part of the bucket.

    Likely means an estimated similarity of ``least`` or more. Two documents that share
    several buckets are partners in the first of them only.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (r.signatures, r.other_signatures))
                met, others_met = np.stack(r.bucketss), np.stack(r.other_bucketss)
                i, j = np.nonzero(_apart(r))
                found = [np.zeros(0, np.int64)]
                for at in range(0, len(i), 1 << 14):
                    a, b = i[at : at + (1 << 14)], j[at : at + (1 << 14)]
                    likely = ((x[a] == y[b]).mean(axis=1) - 1 / 256) / (1 - 1 / 256) >= least
                    a, b = a[likely], b[likely]
                    first = met[a, (met[a] == others_met[b]).argmax(axis=1)] == r.bucket
                    found += [r.rows[np.unique(a[first])], r.other_rows[np.unique(b[first])]]
                rows = np.unique(np.concatenate(found))
                yield pd.DataFrame({"bucket": np.full(len(rows), r.bucket), "row": rows})

    return block_pairs(members, "signature", "buckets").mapInPandas(compare, "bucket long, row long").distinct()


def links_between_parts(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the parts of each bucket that hold similar documents, by the ``units`` of ``members``.

    Two blocks get only links that join parts which no other link between them has joined, fewer than they have rows.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                sizes, other_sizes = (np.array([len(u) for u in s]) for s in (r.unitss, r.other_unitss))
                _, codes = np.unique(np.concatenate([*r.unitss, *r.other_unitss]), return_inverse=True)
                each, others = np.split(codes[: sizes.sum()], np.cumsum(sizes)[:-1]), codes[sizes.sum() :]
                starts, own = np.cumsum(other_sizes) - other_sizes, np.zeros(len(codes), np.int64)
                groups, other_groups = r.parts.copy(), r.other_parts.copy()
                for i, apart in enumerate(_apart(r)):
                    apart &= other_groups != groups[i]
                    if not apart.any():
                        continue
                    own[each[i]] = 1
                    shared = np.add.reduceat(own[others], starts)
                    own[each[i]] = 0
                    similar = np.flatnonzero(apart & (shared / (sizes[i] + other_sizes - shared) >= similarity))
                    joined_groups, first = np.unique(other_groups[similar], return_index=True)
                    yield pd.DataFrame({"a": np.full(len(first), r.rows[i]), "b": r.other_rows[similar[first]]})
                    for known in (groups, other_groups):
                        known[np.isin(known, joined_groups)] = groups[i]

    return block_pairs(members, "units").mapInPandas(compare, "a long, b long")


def links_between_groups(met: DataFrame, groups: DataFrame, signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all groups with similar documents in a common bucket.

    ``met`` has row and bucket, ``groups`` node and component. Of each pair that shares a
    bucket but no group, one document is outside the bucket's largest group, so only those
    are compared with all others of the bucket, block by block. Pairs are never listed:
    their number can grow with the square of a group, that of the documents cannot.
    """
    placed = met.join(groups.withColumnRenamed("node", "row"), "row", "left")
    placed = materialize(placed.select("row", "bucket", F.coalesce("component", "row").alias("part")))
    parts = placed.groupBy("bucket", "part").agg(F.count("*").alias("n")).groupBy("bucket")
    parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    placed = materialize(placed.join(parts, "bucket"))
    likely = materialize(likely_members(placed.join(signed.select("row", "signature", "buckets"), "row"), similarity - TOLERANCE))
    units = text_units(texts.join(likely.select("row").distinct(), "row", "left_semi"))
    return links_between_parts(placed.join(likely, ["bucket", "row"]).join(units, "row"), similarity)


@staged
def similar_links(signed: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between rows of ``signed`` (row, signature, buckets) that join similar ones into groups.

    ``texts`` (row, words) has their words. Each bucket's documents are compared with its
    first, the hub, which joins most of a large group. Then every other pair that shares a
    bucket is compared, unless links already join the two.
    """
    signatures = signed.select("row", "signature")
    buckets = signed.select("row", F.explode("buckets").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("row").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = materialize(buckets.join(hubs, "bucket"))
    pairs = met.where("row <> hub").select(F.col("row").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = pairs.join(signatures.toDF("a", "signature"), "a").join(signatures.toDF("b", "other"), "b")
    likely = pairs.where(F.pandas_udf(agreement, "double")("signature", "other") >= similarity - TOLERANCE).select("a", "b")
    links = similar_texts(likely, texts, similarity)
    return links.union(links_between_groups(met.drop("hub"), connected_components(links), signed, texts, similarity))


@staged
def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, group_id (the group's smallest doc_id), group_size and kept.

    Case and everything but letters and digits are ignored. Documents whose words
    are equal are one to the search, so copies are compared once. Of each group
    the document with the smallest doc_id is kept; rows that repeat it are not.
    Texts that are null or hold no word, and null ids, are groups of their own.
    """
    signed = materialize(sign_documents(docs.where("doc_id IS NOT NULL")).withColumn("row", F.monotonically_increasing_id()))
    copies = signed.groupBy("whole").agg(F.min("row").alias("first"))
    distinct = materialize(signed.drop("words").join(copies.select(F.col("first").alias("row")), "row", "left_semi"))
    groups = connected_components(similar_links(distinct, signed.select("row", "words"), similarity))
    grouped = signed.select("doc_id", "row", "whole").join(copies, "whole").join(groups.withColumnRenamed("node", "first"), "first", "left")
    grouped = materialize(grouped.select("doc_id", "row", F.coalesce("component", "first").alias("component")))
    sizes = grouped.groupBy("component").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"), F.min_by("row", F.struct("doc_id", "row")).alias("stays")
    )
    found = grouped.join(sizes, "component").select("doc_id", "group_id", "group_size", (F.col("row") == F.col("stays")).alias("kept"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False)) | F.col("doc_id").isNull()
    alone = docs.where(wordless).select(F.col("doc_id").cast("long").alias("doc_id"))
    return found.union(alone.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all stored documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
