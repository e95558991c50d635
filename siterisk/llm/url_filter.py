"""Decide from a URL alone whether to fetch or keep a page.

Fixed rules for hosts and paths come first. For all other URLs, names run together without a
separator ("cheappills") are split into words by a unigram Viterbi search, and a multinomial naive
Bayes model scores the words of host and path.
"""

from __future__ import annotations

import functools
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets for hashed words; the model has two numbers for each.
BUCKETS = 1 << 16
#: Least share of all words that a word has in the dictionary, which so has at most 100,000.
LEAST_SHARE = 1e-5
LONGEST_WORD = 24

#: Words that mark the host of unwanted pages, from which the model learns the others beside them.
UNWANTED = ("casino", "bet", "bets", "poker", "pill", "pills", "viagra", "porn", "xxx", "spam", "ads", "track", "warez", "torrent")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, below a path that starts with `/`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://` and for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. Among equal lengths, the first in the alphabet."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path), reverse=True):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        fit = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fit)
    return fit


def word_costs(texts: DataFrame, text: str) -> dict[str, float]:
    """Cost, minus the log of its share, of each word of 2 to 24 letters that makes up at least LEAST_SHARE of all words."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    words = words.filter(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count().persist()
    total = words.agg(F.sum("count")).first()[0] or 1
    common = words.filter(F.col("count") >= max(2, LEAST_SHARE * total)).collect()  # bounded by 1 / LEAST_SHARE
    words.unpersist()
    return {r["word"]: -math.log(r["count"] / total) for r in common}


class Segmenter:
    """Splits names into words by the cheapest path. Unknown letters cost more each than any known word."""

    def __init__(self, costs: dict[str, float]):
        self.costs = costs
        self.unknown = 2 + max(costs.values(), default=10.0)
        self.split = functools.lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best, begin = [0.0], [0]
        for end in range(1, len(name) + 1):
            ways = [(best[end - 1] + self.unknown, end - 1)]
            for at in range(max(0, end - LONGEST_WORD), end):
                cost = self.costs.get(name[at:end])
                if cost is not None:
                    ways.append((best[at] + cost, at))
            cost, at = min(ways)
            best.append(cost)
            begin.append(at)
        words, end = [], len(name)
        while end:
            words.append(name[begin[end] : end])
            end = begin[end]
        words.reverse()
        joined = [""]
        for w in words:  # neighbouring unknown letters are one unknown word
            if len(w) == 1 and w not in self.costs and joined[-1] and joined[-1] not in self.costs:
                joined[-1] += w
            else:
                joined.append(w)
        return tuple(joined[1:])

    def words(self, host: str, path: str) -> list[str]:
        """Words of the host as they are, those of the path marked with `/`; digits become `0`."""
        out = []
        for mark, text in (("", host), ("/", path.lower())):
            for name in re.findall(r"[^\W\d_]+|\d+", text):
                out += [mark + "0"] if name[0].isdigit() else [mark + w for w in self.split(name)]
        return out


def url_words(host: Column, path: Column, costs: dict[str, float]) -> Column:
    """Array of the words that `Segmenter` finds."""

    @F.pandas_udf("array<string>")
    def split(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        segmenter = _segmenter(costs)
        return pd.Series([segmenter.words(h, p) for h, p in zip(hosts, paths)], dtype=object)

    return split(host, path)


_known: dict[int, Segmenter] = {}


def _segmenter(costs: dict[str, float]) -> Segmenter:
    """One segmenter, with its memory of names, for each dictionary sent to this worker."""
    if id(costs) not in _known:
        _known.clear()
        _known[id(costs)] = Segmenter(costs)
    return _known[id(costs)]


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit_bayes(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Log-odds of `unwanted` for each bucket, and of the classes, from rows (words, unwanted). At most BUCKETS rows are collected."""
    words = examples.select(F.explode("words").alias("word"), "unwanted").groupBy(bucket(F.col("word")).alias("bucket"))
    tallies = words.agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")).toPandas()
    counts = np.ones((2, BUCKETS))
    counts[0, tallies["bucket"]] += tallies["bad"]
    counts[1, tallies["bucket"]] += tallies["good"]
    logs = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    bad, good = examples.agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    return logs[0] - logs[1], math.log((bad + 1) / (good + 1))


def judge(pages: DataFrame, rules: list[UrlRule], texts: DataFrame, text: str, unwanted: tuple[str, ...] = UNWANTED, url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `words`, `score` (log-odds that the page is unwanted) and `verdict`.

    `texts` teaches the dictionary which words exist. URLs whose host has an `unwanted` word are the
    model's examples of one class, all others of the other. A URL without host or words, null included,
    is allowed unless a rule says otherwise. Each row is judged alone; columns with these names are
    replaced.
    """
    costs = word_costs(texts, text)
    rarest = max(costs.values(), default=1.0)
    costs = {w: rarest for w in unwanted} | costs
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parts = parts.withColumn("words", url_words(F.col("host"), F.col("path"), costs))
    odds, prior = fit_bayes(parts.select("words", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))).alias("unwanted")))

    @F.pandas_udf("double")
    def score(buckets: pd.Series) -> pd.Series:
        return pd.Series([prior + float(odds[np.asarray(b, np.int64)].sum()) if len(b) else -math.inf for b in buckets])

    fit = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        parts.withColumn("score", score(F.transform("words", bucket)))
        .withColumn("_fit", fit)
        .withColumn("rule", F.col("_fit.rule"))
        .withColumn("verdict", F.coalesce("_fit.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")))
        .drop("_fit")
    )
