"""Quality rules whose cutoffs provably spare good documents.

Fixed rules reject very short and very repetitive texts. Beyond them, every document gets one
severity: the worst of its junk measures, each as a multiple of its usual limit. For each stratum
(language), labelled good documents tell how many of them a cutoff on severity would reject. A
cutoff counts as safe if the exact binomial test rules out a false-rejection rate above `risk`, at
a confidence that is corrected for the number of cutoffs and strata tested. The lowest safe cutoff
is used; a stratum with too few labels has none and loses nothing beyond the fixed rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.llm.storage import stored
from siterisk.operators.broadcast import broadcast_if_small

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Junk measures as shares, and the share from which each is unusual.
USUAL_LIMITS = {
    "n_symbols / n_words": 0.5,
    "n_exclamations / n_words": 0.25,
    "n_repeat_words / n_words": 0.2,
    "n_dup_lines / n_lines": 0.3,
}
#: Cutoffs on severity that are tested.
CUTOFFS = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with its text replaced by counts: words, characters in words, symbols, lines and repeats.

    Words are separated by ASCII blanks. A repeated word lies in a five-word window that occurs twice
    or more in the text. Null and empty texts have no words. Each text is measured on its own row, and
    only texts with a repeated window sort their windows.
    """
    whole = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(whole, F.lit(BLANKS))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    out = docs.withColumns(
        {
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")),
            "_lines": lines,
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
            "n_exclamations": (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long"),
        }
    ).drop(text)
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    enough = F.size("_words") >= WINDOW
    none = F.array().cast("array<bigint>")
    out = out.withColumns(
        {
            "_windows": F.when(enough, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window)).otherwise(none),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    ).drop("_words", "_lines")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    same = lambda x, i: F.coalesce(x["h"] == F.get("_placed", i)["h"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    out = out.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("_placed")
    covered = F.aggregate(
        "_at",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"],
    )
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


def severity() -> Column:
    """The worst junk measure, as a multiple of its usual limit; 0 for a text without words."""
    parts = [F.coalesce(F.expr(f"try_divide({share.replace(' / ', ', ')})") / limit, F.lit(0.0)) for share, limit in USUAL_LIMITS.items()]
    return F.greatest(*parts)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p), for k below n * p: from the largest term down, so nothing underflows early."""
    log_choose = F.aggregate(F.sequence(F.lit(1), k), F.lit(0.0), lambda a, j: a + F.log((n - k + j) / j))
    log_top = F.when(k > 0, log_choose).otherwise(0.0) + k * F.log(F.lit(p)) + (n - k) * F.log1p(F.lit(-p))
    odds = (1 - p) / p
    rest = F.aggregate(
        F.sequence(k, F.lit(1)),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * i / (n - i + 1) * odds).alias("term"), (a["sum"] + a["term"] * i / (n - i + 1) * odds).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.exp(log_top) * F.when(k > 0, rest).otherwise(1.0)


def safe_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """One row for each stratum of `good` (stratum, severity): the lowest safe cutoff, null if there is none."""
    tallies = stored(
        good.groupBy("stratum").agg(
            F.count("*").alias("n"),
            F.array(*[F.struct(F.lit(c).alias("cutoff"), F.count_if(F.col("severity") > c).alias("k")) for c in CUTOFFS]).alias("tests"),
        )
    )
    level = error / max(1, tallies.count() * len(CUTOFFS))
    tests = tallies.select("stratum", "n", F.inline("tests"))
    safe = F.when(F.col("k") < risk * F.col("n"), binomial_at_most(F.col("k"), F.col("n"), risk) <= level)
    return tests.groupBy("stratum").agg(F.min(F.when(safe, F.col("cutoff"))).alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Every row's measures with its mark `row`, `base_failed`, `severity`, the `cutoff` of its stratum and `kept`.

    `labels` (key, quality) names good documents by quality 1. With confidence 1 - `error`, for all
    strata at once, cutoffs reject at most the share `risk` of good documents. Repeated rows are each
    judged; a repeated label counts once, as good if any of its rows says so. A null stratum is one of
    its own. Without labels, only the fixed rules apply.
    """
    own = docs.select(F.col(key), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col("text"), row_mark(stratum).alias("row"))
    measured = stored(with_measures(own).withColumn("severity", severity()))
    known = labels.groupBy(key).agg(F.max("quality").alias("quality")).filter("quality = 1").select(key)
    cutoffs = safe_cutoffs(measured.join(known, key), risk, error)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.join(broadcast_if_small(cutoffs), "stratum", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False)))
    )


def row_mark(stratum: str) -> Column:
    """A hash of what decides about a row."""
    return F.xxhash64(F.col(stratum).cast("string"), "text")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `judge` keeps, unchanged. Each row is judged for itself, also if others share its key or it has none."""
    key, stratum = options.get("key", "doc_id"), options.get("stratum", "lang")
    good = judge(docs, labels, **options).filter("kept").select(F.col(key).alias("_key"), F.col("row").alias("_row"))
    return docs.join(good, (row_mark(stratum) == good["_row"]) & docs[key].eqNullSafe(good["_key"]), "left_semi")
