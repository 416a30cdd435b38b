"""Fuzzy line deduplication: one occurrence stays of lines that say nearly the same.

Lines are compared without case and punctuation, and equal ones are one to the
search. The others are similar if at most a fifth of their words must be edited to
make them equal. Candidates are lines that agree on one of several samples of their
words: the hashes of a line's words lie on a ring, and each sample is the few words
that follow a fixed point of it. Samples only choose what is compared; the edit
similarity alone decides. All lines that agree on a sample are compared with one of
them, then with each other, unless links already join them or their words differ too
much. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.session import materialize, staged

# Of shorter lines only equal ones are one: a word more or less gives them another meaning.
MIN_CHARS = 20
# Scripts without spaces between words; each of their letters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# All of these lie beyond this range, which is quick to look for.
FAR_LETTER = r"[^\x{0}-\x{DFF}]"
SIMILARITY = 0.8
# 8 samples of 4 words find nearly all lines that differ in a word, and some 83 % of those of 30 words that differ in 6.
SAMPLES, SAMPLE_WORDS = 8, 4
# Lines of at most so many different words take a sample after each of them, as fixed points would miss too many changes.
FEW_WORDS = 12
# Of lines with more words, those whose sets of words differ too much are told apart by these before edits are counted.
MANY_WORDS = 1000
# Larger buckets are split by runs of words if that leaves fewer pairs.
MOST_LINES = 2048
# Lines of a bucket that one task compares with all others of it.
BLOCK = 256
# At most a fifth of the words are edited, so similar lines of more than SHORT words share a run of RUN words.
RUN, SHORT = 3, 6


def normalize_line(line: Column) -> Column:
    """Lower-case words separated by single spaces.

    The first pattern leaves single spaces alone, which are most of what separates
    words; only lines with several in a row need the second.
    """
    spaced = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N} ][^\p{L}\p{M}\p{N}]*", " ")
    single = lambda s: F.trim(F.when(s.contains("  "), F.regexp_replace(s, " {2,}", " ")).otherwise(s))
    return F.transform(F.array(spaced), single)[0]


def line_words(said: Column) -> Column:
    """The words of a normalised line as an array."""
    apart = F.trim(F.regexp_replace(F.regexp_replace(said, UNSPACED, " $1 "), " {2,}", " "))
    # Text of one byte per letter needs no search.
    far = (F.octet_length(said) > F.char_length(said)) & said.rlike(FAR_LETTER)
    return F.split(F.when(far & said.rlike(UNSPACED), apart).otherwise(said), " ")


def word_codes(words: Column) -> Column:
    """One character per word, of some 40,000, so that edits of words can be counted on short strings."""
    code = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xD800 - 0x3400)) + 0x3400))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def document_lines(docs: DataFrame) -> DataFrame:
    """All lines that are not blank: doc, doc_id, line (its number), said (its words) and key, a hash of them.

    A line of marks alone says its marks. Lines that open or close an armoured
    block, such as a key, are left out: without them the block is not recognised.

    ``doc`` stands for the id and text together, so rows that repeat an id with
    another text are told apart.
    """
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    # Generating from a one-row array normalises each line once.
    armour = F.col("text").contains("-----BEGIN ") | F.col("text").contains("-----END ")
    words = normalize_line(F.col("text"))
    said = lines.where(~armour).select("doc_id", "doc", "line", "text", F.explode(F.array(words)).alias("said"))
    said = said.withColumn("said", F.when(F.col("said") == "", F.btrim("text", F.lit(" \t\r\f\v"))).otherwise(F.col("said"))).drop("text")
    return said.where("said <> ''").withColumn("key", F.xxhash64("said"))


def sample_buckets(said: Column) -> Column:
    """The hashes of a line's samples, without repeats."""

    def samples(ring: Column) -> Column:
        twice, words = F.concat(ring, ring), F.least(F.size(ring), F.lit(SAMPLE_WORDS))
        # The points part the ring into equal arcs. A sample starts at the first word of an arc; one without words adds none.
        arcs = F.transform(ring, lambda word: F.shiftright(word, 64 - (SAMPLES - 1).bit_length()))
        places = F.sequence(F.lit(0), F.size(ring) - 1)
        firsts = F.transform(F.array_distinct(arcs), lambda arc: (F.array_position(arcs, arc) - 1).cast("int"))
        starts = F.when(F.size(ring) <= FEW_WORDS, places).otherwise(firsts)
        return F.array_distinct(F.transform(starts, lambda start: F.xxhash64(F.slice(twice, start + 1, words))))

    ring = F.sort_array(F.array_distinct(F.transform(line_words(said), lambda w: F.xxhash64(w))))
    return F.transform(F.array(ring), samples)[0]


def word_bits(codes: Column) -> Column:
    """A 64-bit set of a line's words. An edit changes at most two of its bits."""
    bit = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(code) % 64)
    return F.aggregate(F.split(codes, ""), F.lit(0).cast("long"), lambda bits, code: bits.bitwiseOR(bit(code)))


def word_runs(codes: Column) -> Column:
    """The hashes of all runs of RUN words, and a fixed one for short lines: similar lines have at least one in common."""

    def runs(each: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(each) - RUN + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(each, i, RUN)))

    found = F.transform(F.array(F.split(codes, "")), runs)[0]
    return F.array_distinct(F.when(F.char_length(codes) <= SHORT, F.array_append(found, F.lit(0).cast("long"))).otherwise(found))


def edits_allowed(size: Column, other: Column) -> Column:
    """How many words similar lines of ``size`` and ``other`` words may differ in."""
    return F.floor(F.greatest(size, other) * round(100 * (1 - SIMILARITY)) / 100).cast("int")


def few_edits(codes: Column, other: Column, most: Column) -> Column:
    """Whether at most ``most`` words must be edited to make two lines equal.

    Each word that only one line has takes an edit, which rules out most long
    lines that are unlike at little cost.
    """
    lacking = lambda a, b: F.size(F.array_except(F.split(a, ""), F.split(b, "")))
    apart = (F.char_length(codes) > MANY_WORDS) & (F.greatest(lacking(codes, other), lacking(other, codes)) > most)
    return F.when(apart, False).otherwise(F.call_function("levenshtein", codes, other, most) >= 0)


def unlinked(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` (bucket, part, key) in buckets of several parts, with main, the largest part, and n, the bucket's rows.

    Of buckets with the same lines, which copies with small changes often share, one stays.
    """
    lines = F.bit_xor(F.xxhash64("key")).alias("lines")
    parts = placed.groupBy("bucket", "part").agg(F.count("*").alias("n"), lines).groupBy("bucket")
    parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"), F.bit_xor("lines").alias("lines"))
    one = parts.where("n > most").groupBy("lines", "n").agg(F.min_by(F.struct("bucket", "main"), "bucket").alias("one"))
    return placed.join(one.select("one.*", "n"), "bucket")


def links_between_groups(met: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between similar lines that share a bucket but no group.

    ``met`` has key and buckets, ``groups`` node and component, ``texts`` key and codes.
    Of each such pair, one line is outside the bucket's largest group, so only those are
    compared with the bucket's other lines. Blocks of them are dealt over the tasks.
    """
    placed = met.select("key", F.explode("buckets").alias("bucket")).join(groups.withColumnRenamed("node", "key"), "key", "left")
    placed = materialize(unlinked(placed.select("key", "bucket", F.coalesce("component", "key").alias("part"))))
    runs = placed.where(F.col("n") > MOST_LINES).join(texts, "key")
    runs = materialize(runs.select("key", "part", "bucket", "n", F.explode(word_runs(F.col("codes"))).alias("run")))
    pairs = runs.groupBy("bucket", "n", "run").agg(F.count("*").alias("lines")).groupBy("bucket", "n").agg(F.sum(F.expr("lines * lines")).alias("pairs"))
    splits = materialize(pairs.where("pairs < n * n").select("bucket"))
    split = unlinked(runs.join(splits, "bucket", "left_semi").select("key", F.xxhash64("bucket", "run").alias("bucket"), "part"))
    members = placed.join(splits, "bucket", "left_anti").unionByName(split).join(texts.select("key", word_bits(F.col("codes")).alias("bits"), F.char_length("codes").alias("size"), "codes"), "key")
    members = materialize(members.withColumn("blocks", F.ceil(F.col("n") / BLOCK)))
    outside = members.where("part <> main").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    others = members.select("bucket", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.struct("key", "part", "bits", "size", "codes").alias("other"))
    apart = F.expr("part <> other.part AND (other.part = main OR other.key > key)")
    most = edits_allowed(F.col("size"), F.col("other.size"))
    close = (F.abs(F.col("size") - F.col("other.size")) <= most) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other.bits"))) <= 2 * most)
    alike = F.when(apart & close, few_edits(F.col("codes"), F.col("other.codes"), most)).otherwise(False)
    # Blocks are small but take long to compare, so their number of tasks is fixed.
    tasks = int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outside, others = (rows.repartition(tasks, "bucket", "block") for rows in (outside, others))
    found = outside.join(others, ["bucket", "block"]).where(alike)
    return materialize(found.select(F.col("key").alias("a"), F.col("other.key").alias("b")))


@staged
def similar_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) between the keys of different lines with at least 80 % edit similarity.

    Each line is compared with one line of each of its buckets, the hub, which joins most
    of a large group. Then every other pair that shares a bucket is compared, unless links
    already join the two.
    """
    long_lines = lines.where(F.char_length("said") >= MIN_CHARS).select("key", "said")
    sampled = long_lines.select("key", sample_buckets(F.col("said")).alias("buckets")).dropDuplicates(["key"])
    # Most lines are alone in most buckets, so only one shuffle moves them all.
    hub = F.min("key").over(Window.partitionBy("bucket"))
    met = sampled.select("key", F.explode("buckets").alias("bucket")).select("key", "bucket", hub.alias("hub")).where("key <> hub")
    met = materialize(met.groupBy("key", "hub").agg(F.collect_list("bucket").alias("buckets")))
    compared = met.select("key").union(met.select("hub")).distinct()
    found = long_lines.join(compared, "key", "left_semi").dropDuplicates(["key"])
    texts = materialize(found.select("key", word_codes(line_words(F.col("said"))).alias("codes")))
    pairs = met.select("key", "hub").join(texts, "key").join(texts.toDF("hub", "other"), "hub")
    most = edits_allowed(F.char_length("codes"), F.char_length("other"))
    alike = pairs.where(few_edits(F.col("codes"), F.col("other"), most))
    links = materialize(alike.select(F.col("key").alias("a"), F.col("hub").alias("b")))
    return links.union(links_between_groups(met, connected_components(links), texts))


@staged
def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove, per document: doc and lines, their numbers.

    Of each group of equal or similar lines the one in the smallest doc_id, and
    there the first, stays.
    """
    lines = materialize(document_lines(docs))
    groups = connected_components(similar_lines(lines))
    placed = lines.select("doc_id", "doc", "line", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.select(F.coalesce("component", "key").alias("group"), F.struct("doc_id", "doc", "line").alias("place"))
    first = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    extra = placed.join(first, "group").where(~F.col("place").eqNullSafe(F.col("first")))
    return extra.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_set("place.line").alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only one occurrence of each group of similar lines; rows and other columns stay.

    Blank lines always stay, and a null text stays null. Rows
    that repeat both id and text are one document to the search and lose the same lines.
    """
    extra = repeated_lines(docs).toDF("_doc", "_lines")
    joined = docs.join(extra, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_doc"), "left")
    left = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(F.col("_lines"), i))
    text = F.when(F.col("_lines").isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents without the repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
