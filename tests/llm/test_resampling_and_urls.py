"""Importance resampling and the URL filter against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from stockwise.llm import importance_resampling as ir
from stockwise.llm import url_filter as uf


def runs(text: str | None, longest: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs: list, target: list, longest: int, buckets: int, percent: int) -> set:
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    source, wanted = (Counter(bucket(r) for t in texts for r in runs(t, longest)) for texts in ([t for _, t in docs], target))
    rows = []
    for i, text in docs:
        found = [bucket(r) for r in runs(text, longest)]
        gain = lambda b: math.floor(
            1000 * math.log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets)))
        )
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score, len(runs(text, 1)) >= 20))
    eligible = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = {r[0]: rank for rank, r in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {(*r[:4], drawn.get(r[0])) for r in rows}


def test_resampling_equals_plain_version(spark):
    rng = random.Random(8)
    words = ["Été", "日本", "don't", "A_b", *(f"w{i}" for i in range(40))]
    docs = [(i, " -\n".join(rng.choices(words, k=rng.randrange(1, 90)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "?! ."), (203, docs[0][1]), (204, "w1 w2 " * 20_000)]
    target = ["w1 w2 w3", None, "w1 w2 don't"]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, found string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets, percent in ((1, 10_000, 10), (3, 97, 50)):
        got = {tuple(r) for r in ir.resample(frame, wanted, percent, longest, buckets).collect()}
        assert got == plain_resample(docs, target, longest, buckets, percent)
        assert sum(r[4] is not None for r in got) >= 10
    assert ir.resample(frame.limit(0), wanted).count() == 0
    assert ir.resample(frame, wanted.limit(0)).count() == len(docs)


def test_rules_and_odd_urls(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "x://net?/": ("net", "", None, "allow"),
        "x://internet/": ("internet", "/", None, "allow"),
        "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "a\nb://w.org/fr/x://y": ("w.org", "/fr/x://y", "org/fr/", "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)]
    frame = spark.createDataFrame([*rows, (None, "x://net/", "y")], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in uf.judge_urls(frame).collect()}
    assert got.pop(None) == ("net", "/", "net/")
    assert got == {i: want[:3] for i, want in enumerate(cases.values())}
    assert uf.judge_urls(frame.limit(0)).count() == 0
    # Without blocked URLs to learn from, everything undecided is allowed.
    assert {r.verdict for r in uf.judge_urls(frame.where("url LIKE '%internet%'")).collect()} == {"allow"}


def test_gains_sum_to_the_blended_ratio(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choices("abc/", k=rng.randrange(3, 12))): (rng.randrange(4), rng.randrange(4)) for _ in range(80)}
    frame = spark.createDataFrame([(t, *n) for t, n in texts.items()], "text string, allowed long, blocked long")
    counts = [Counter(), Counter()]
    for text, both in texts.items():
        framed = f"\n{text}\n"
        for end in range(2, len(framed) + 1):
            for n in range(1, min(end, uf.ORDER) + 1):
                for kind in (0, 1):
                    counts[kind][framed[end - n : end]] += both[kind]
    known = {run for run in counts[0] | counts[1] if counts[0][run] + counts[1][run] >= 2}
    contexts = [Counter(), Counter()]
    for kind in (0, 1):
        for run, n in counts[kind].items():
            contexts[kind][run[:-1]] += n

    def chance(kind: int, run: str) -> float:
        shorter = chance(kind, run[1:]) if len(run) > 1 else 1 / 256
        return (counts[kind][run] + uf.BLEND * shorter) / (contexts[kind][run[:-1]] + uf.BLEND)

    def ratio(text: str) -> float:
        framed, total = f"\n{text}\n", 0.0
        for end in range(2, len(framed) + 1):
            ends = [framed[end - n : end] for n in range(1, min(end, uf.ORDER) + 1)]
            longest = max((run for run in ends if run in known), key=len, default=None)
            total += math.log(chance(0, longest) / chance(1, longest)) if longest else 0.0
        return total / (len(text) + 1)

    got = {r.text: r.score / uf.UNIT for r in uf.score_texts(frame.select("text"), uf.learn_ratios(frame)).collect()}
    assert len(got) == len(texts) and all(abs(got[t] - ratio(t)) < 1e-4 for t in texts)


def test_unseen_urls_follow_the_decided_ones(spark):
    rng = random.Random(4)
    good, bad = (["garden", "recipe", "museum", "library"], ["casino", "jackpot", "bonus", "lottery"])
    name = lambda words: f"{rng.choice(words)}{rng.choice(words)}"
    rows = [(i, f"http://www.{name(bad)}.net/{name(bad)}" if i % 2 else f"http://www.{name(good)}.org/fr/{name(good)}") for i in range(600)]
    rows += [(1000 + i, f"http://www.{name(bad if i % 2 else good)}.com/{name(bad if i % 2 else good)}") for i in range(200)]
    got = {r.page_id: r.verdict for r in uf.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    right = sum((got[1000 + i] == "block") == bool(i % 2) for i in range(200))
    assert right >= 190
