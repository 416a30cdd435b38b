"""URL filter: allow or block pages by rules and, where no rule fits, by how the URL is spelt.

Rules name a host and the start of a path. The URLs that they decide also teach two
character language models, one of allowed and one of blocked URLs. Each predicts a
character from up to four before it, from as many as are frequent enough (variable order),
and blends every context with the next shorter one. A URL that no rule decides is allowed
if the models' log-likelihood ratio per character reaches a cut, which is calibrated on
decided URLs that the models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.session import materialize

# Host and start of the path -> verdict; a rule holds for subdomains too, and the longest rule that fits wins.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Longest run of characters that the models count: four of context and the one they predict.
ORDER = 5
# A run must make up this share of all characters, so a model has at most ORDER / MIN_SHARE runs.
MIN_SHARE = 1 / 50_000
# Weight of the next shorter context, in characters seen.
BLEND = 5.0
# One of this many decided URLs is kept from the models and calibrates the cut.
FOLDS = 5
# Log-likelihoods are summed in whole millionths, so that sums don't depend on their order.
UNIT = 1_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits host and path, null if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def runs(text: Column) -> Column:
    """All runs of up to ``ORDER`` characters of a text between line ends, but for those that predict its start."""
    framed = F.concat(F.lit("\n"), text, F.lit("\n"))
    ending_at = lambda i: F.transform(F.sequence(F.lit(1), F.least(i, F.lit(ORDER))), lambda n: F.substring(framed, i - n + 1, n))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.char_length(framed)), ending_at))


def learn_ratios(urls: DataFrame) -> DataFrame:
    """The models' difference, from ``urls`` (text, allowed, blocked: how often each was decided so).

    Returns run and gain: what seeing the run adds to the log-likelihood ratio beyond the
    same run without its first character. So the gains of all runs that end at a character
    sum to the ratio in the longest context known.
    """
    counted = urls.select(F.explode(runs(F.col("text"))).alias("run"), "allowed", "blocked").groupBy("run")
    counts = materialize(counted.agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")))
    total = counts.where(F.char_length("run") == 1).agg(F.sum(F.col("a") + F.col("b"))).first()[0] or 0
    context = F.expr("left(run, char_length(run) - 1)")
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("a").alias("of_a"), F.sum("b").alias("of_b"))
    known = counts.where(F.col("a") + F.col("b") >= max(2.0, total * MIN_SHARE))
    known = known.withColumn("context", context).join(contexts, "context").drop("context")
    # Every end of a frequent run is at least as frequent, so all ends of a run are known too.
    ends = known.select("run", F.explode(F.sequence(F.lit(1), F.char_length("run"))).alias("n"))
    ends = ends.select(F.col("run").alias("whole"), "n", F.expr("right(run, n)").alias("run")).join(known, "run")
    chains = ends.groupBy("whole").agg(F.sort_array(F.collect_list(F.struct("n", "a", "b", "of_a", "of_b"))).alias("chain"))

    def blend(so_far: Column, step: Column) -> Column:
        allow = (step["a"] + BLEND * so_far["allow"]) / (step["of_a"] + BLEND)
        block = (step["b"] + BLEND * so_far["block"]) / (step["of_b"] + BLEND)
        return F.struct(allow.alias("allow"), block.alias("block"), F.ln(so_far["allow"] / so_far["block"]).alias("shorter"))

    start = F.struct(F.lit(1 / 256).alias("allow"), F.lit(1 / 256).alias("block"), F.lit(0.0).alias("shorter"))
    gain = F.aggregate("chain", start, blend, lambda end: F.ln(end["allow"] / end["block"]) - end["shorter"])
    return chains.select(F.col("whole").alias("run"), F.round(gain * UNIT).cast("long").alias("gain"))


def score_texts(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """The log-likelihood ratio per character of ``texts`` (text, without repeats), in whole millionths."""
    found = texts.select("text", F.explode(runs(F.col("text"))).alias("run"))
    # At most ORDER / MIN_SHARE short rows, whatever the number of URLs.
    sums = found.join(F.broadcast(ratios), "run").groupBy("text").agg(F.sum("gain").alias("sum"))
    return sums.select("text", F.floor(F.col("sum") / (F.char_length("text") + 1)).alias("score"))


def best_cut(scored: DataFrame) -> int | None:
    """The score from which on to allow, best by the shares of allowed and blocked URLs it tells right.

    Null if ``scored`` (score, allowed, blocked) lacks either kind. Cuts are tried in steps
    of a thousandth between -5 and 5, so the ordered window has at most 10,001 rows.
    """
    step = UNIT // 1000
    place = F.greatest(F.lit(-5000), F.least(F.lit(5000), F.floor(F.col("score") / step)))
    steps = scored.groupBy(place.alias("cut")).agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    below, all_steps = Window.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda c: F.coalesce(F.sum(c).over(below), F.lit(0)) / F.nullif(F.sum(c).over(all_steps), F.lit(0))
    rated = steps.select("cut", (share("b") - share("a")).alias("gap")).where("gap IS NOT NULL")
    best = rated.agg(F.max_by("cut", F.struct("gap", -F.abs("cut")))).first()[0]
    return None if best is None else best * step


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and score.

    ``score`` is the models' ratio in millionths, null where a rule decides. URLs
    without host and path, and all undecided ones if the rules never allow or never
    block, are allowed. Rows with null or repeated ids are judged on their own, and other
    columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = materialize(pages.select("page_id", host.alias("host"), path.alias("path")))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path"))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()], F.lit(None).cast("string"))
    decided = ruled.withColumn("verdict", verdict)
    known = decided.where("verdict IS NOT NULL").groupBy("text").agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    unseen = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    ratios = materialize(learn_ratios(known.where(~unseen)))
    cut = best_cut(score_texts(known.where(unseen).select("text"), ratios).join(known, "text"))
    open_texts = decided.where("verdict IS NULL AND text <> ''").select("text").distinct()
    scores = score_texts(open_texts, ratios)
    judged = decided.join(scores, "text", "left")
    blocked = F.coalesce(F.col("score") < F.lit(cut), F.lit(False))
    final = F.coalesce("verdict", F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", final.alias("verdict"), "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all stored pages."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
