"""Find documents that leak benchmark questions, also with other numbers, names or units.

Texts become templates: each word that is a number, a name or a unit turns into a typed
placeholder. Windows of template words are joined by hash with those of the benchmark. A document
leaks a question if its windows cover enough of the question's words at nearly one place, so that a few
words more or fewer in between do no harm, and if the values in the placeholders can be swapped
consistently: one value of the question always stands for the same value in the document. Questions
too short for a window leak where all their words stand, values included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.llm.columns import once
from siterisk.llm.storage import stored
from siterisk.operators.broadcast import broadcast_if_small

WINDOW = 8
#: Questions of fewer words are everyday phrases and say nothing about a leak.
SHORTEST = 4
#: Words that may be missing or added between the parts of a question, at least; up to twice as many are found by luck.
SHIFT = 4
#: Units of measure and money that follow a number. Others count as plain words.
UNITS = (
    "%|°c|°f|kg|g|mg|lb|lbs|oz|km|m|cm|mm|mi|mile|miles|ft|feet|inch|inches|l|ml|h|hour|hours|min|minute|minutes|s|second|seconds"
    "|day|days|week|weeks|month|months|year|years|dollar|dollars|euro|euros|cent|cents|pound|pounds|usd|eur"
)


def spaced(text: Column) -> Column:
    """Words of a text with one or more blanks before and after each, without other signs. A number with separators is one word."""
    joined = F.regexp_replace(text, r"[,.](?<=\p{N}[,.])(?=\p{N})", "")
    return F.concat(F.lit(" "), F.regexp_replace(joined, r"[^\p{L}\p{N}%°]+", " "), F.lit(" "))


def plain_words(text: Column) -> Column:
    """Words of a text in lower case; none for a text without any."""
    return F.array_remove(F.split(F.lower(spaced(text)), " "), "")


def template_words(text: Column) -> Column:
    """The words of `plain_words`, or a placeholder each: <number>, <unit> after a number, <name> for a word with a capital.

    The first word of a sentence may be a name as well, so it always counts as one.
    """
    # Each pattern begins with a blank, which is quick to search for.
    words = F.lower(F.regexp_replace(spaced(text), r" \p{Lu}\p{Ll}+(?= )", " <name>"))
    words = F.regexp_replace(words, r" \p{N}+(?= )", " <number>")
    words = F.regexp_replace(words, f" <number> ({UNITS})(?= )", " <number> <unit>")
    return F.array_remove(F.split(words, " "), "")


def windows(words: Column, size: int = WINDOW) -> Column:
    """Hashes of all windows of `size` words, none for a shorter text."""
    hashes = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size)))
    return once(words, lambda w: F.when(F.size(w) >= size, hashes(w)))


def questions(benchmark: DataFrame, key: str) -> DataFrame:
    """One row for each template of the benchmark: item (its first), variants, hashes.

    Questions with one template differ in which of their values are equal. Each way is a variant, with
    its first question and, for each placeholder, the first one that holds the same value.
    """
    rows = benchmark.select(F.col(key).alias("item"), plain_words(F.col("text")).alias("words"), template_words(F.col("text")).alias("template"))
    places = F.filter(F.transform("template", lambda w, i: F.struct(i.alias("at"), w.alias("kind"))), lambda x: x["kind"].startswith("<"))
    values = F.transform(places, lambda x: F.struct(x["at"].alias("at"), F.get("words", x["at"]).alias("value")))
    rows = rows.filter(F.size("template") >= WINDOW).select("item", "template", values.alias("values"))
    slots = F.transform("values", lambda x: F.struct(x["at"].alias("at"), F.array_position(F.col("values.value"), x["value"]).alias("value")))
    rows = rows.groupBy("template", slots.alias("slots")).agg(F.min("item").alias("item"))
    rows = rows.groupBy("template").agg(F.min("item").alias("item"), F.collect_list(F.struct("item", "slots")).alias("variants"))
    # Stored, because Spark would move later filters on the hashes below this step and build the template anew for each window.
    return stored(rows.select("item", "variants", windows(F.col("template")).alias("hashes")))


def covered(places: Column) -> Column:
    """Number of words that windows at these places, in rising order, cover together."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"))
    return F.aggregate(places, begin, step, lambda a: a["n"])


def short_leaks(texts: DataFrame, benchmark: DataFrame, item: str) -> DataFrame | None:
    """(mark, item, at, share) of questions too short for a window; None if the benchmark has none."""
    asked = benchmark.select(F.col(item).alias("item"), plain_words(F.col("text")).alias("words"))
    asked = asked.filter(F.size("words").between(SHORTEST, WINDOW - 1)).groupBy("words").agg(F.min("item").alias("item"))
    asked = stored(asked.select("item", F.size("words").alias("n"), F.xxhash64("words").alias("hash")))
    sizes = [r["n"] for r in asked.select("n").distinct().collect()]
    if not sizes:
        return None
    none = F.array().cast("array<bigint>")
    placed = lambda w, n: F.transform(F.coalesce(windows(w, n), none), lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
    seen = texts.select("mark", F.inline(once(plain_words(F.col("text")), lambda w: F.flatten(F.array(*[placed(w, n) for n in sizes])))))
    found = seen.join(broadcast_if_small(asked), "hash").groupBy("mark", "item").agg(F.min("at").alias("at"))
    return found.withColumn("share", F.lit(1.0))


def leaking_texts(texts: DataFrame, benchmark: DataFrame, share: float, item: str) -> DataFrame:
    """(mark, item, at, share) for each text (mark, text) and question in it, at its best place."""
    asked = questions(benchmark, item)
    keys = broadcast_if_small(asked.select("item", F.size("hashes").alias("n"), F.posexplode("hashes").alias("place", "hash")))
    seen = texts.select("mark", F.posexplode(windows(template_words(F.col("text")))).alias("at", "hash"))
    shift = F.col("at") - F.col("place")
    runs = seen.join(keys, "hash").groupBy("mark", "item", shift.alias("shift")).agg(F.first("n").alias("n"), F.sort_array(F.collect_set("place")).alias("places"))
    # Runs at nearly one place belong together. Two ways to group them, so that no border parts those within SHIFT.
    groups = F.array(F.floor(F.col("shift") / (2 * SHIFT)) * 2, F.floor((F.col("shift") + SHIFT) / (2 * SHIFT)) * 2 + 1)
    run = F.struct(F.size("places").alias("size"), "shift", "places")
    found = runs.select("*", F.explode(groups).alias("near")).groupBy("mark", "item", "near").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(run), False).alias("runs"))
    words = covered(F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: r["places"])))))
    found = found.withColumn("covered", words).filter(F.col("covered") >= share * F.col("n") + WINDOW - 1)
    placed = broadcast_if_small(found.join(asked.select("item", "variants"), "item").drop("item"))
    found = texts.join(placed, "mark").withColumn("words", plain_words(F.col("text")))
    found = found.select("mark", "n", "covered", "runs", "words", F.inline("variants"))

    def swap(slot: Column) -> Column:
        """A value of the question, and the word of the text at its place in the longest run that holds it."""
        holds = lambda r: F.exists(r["places"], lambda p: (p <= slot["at"]) & (slot["at"] < p + WINDOW))
        return F.struct(slot["value"].alias("ours"), F.get("words", slot["at"] + F.get(F.filter("runs", holds), F.lit(0))["shift"]).alias("theirs"))

    swaps = F.array_distinct(F.filter(F.transform("slots", swap), lambda x: x["theirs"].isNotNull()))
    consistent = F.size(swaps) == F.size(F.array_distinct(F.transform(swaps, lambda x: x["ours"])))
    best = F.max(F.struct("covered", (-F.get("runs", F.lit(0))["shift"]).alias("back"), "n")).alias("best")
    best = found.filter(consistent).groupBy("mark", "item").agg(best)
    return best.select("mark", "item", (-F.col("best.back")).alias("at"), (F.col("best.covered") / (F.col("best.n") + WINDOW - 1)).alias("share"))


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """`key`, `item`, `at` (word of the text where the question would begin) and `share` (of the question's words found).

    One row for each key, text and leaked question, at its best place. Of the question's windows, at least
    the part `share` must lie in the text, or as many words as those would cover. Questions with one template and the
    same values equal count as their first, and those of fewer than SHORTEST words are not searched. Null and
    empty texts leak nothing. Each row is searched for itself, also if it has no key or shares it. Broadcasts
    are checked for size and become shuffles beyond.
    """
    texts = docs.select(F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    found = leaking_texts(texts, benchmark, share, item)
    short = short_leaks(texts, benchmark, item)
    found = found.unionByName(short) if short else found
    named = docs.select(F.col(key).alias("_key"), F.xxhash64("text").alias("mark")).join(broadcast_if_small(found), "mark")
    return named.select(F.col("_key").alias(key), F.col("item").alias(item), "at", "share").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, item: str = "item_id") -> DataFrame:
    """The rows of `docs` whose text leaks no question, unchanged, whatever their keys."""
    texts = docs.select(F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    found = leaking_texts(texts, benchmark, share, item).select("mark")
    short = short_leaks(texts, benchmark, item)
    found = found.union(short.select("mark")) if short else found
    return docs.join(broadcast_if_small(found.distinct()), F.xxhash64(docs["text"]) == F.col("mark"), "left_anti")
