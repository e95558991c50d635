"""Drop boilerplate: lines whose template recurs across documents.

Lines and sentences are parsed like log messages, by a tree of fixed depth: first the number of
words, then the leading words, then the rest. Words that hold a digit are variable fields, and so are
words with a capital beyond the first: dates, amounts, names and titles. The path of a line is its template.

Copies of a document share all their lines, but those are no boilerplate; near-duplicate removal
deals with them. So documents of which at least four fifths recur elsewhere are traced to an origin, which copies, also
edited ones, have in common; any other document is an origin of its own. A line is dropped if documents of
`least_docs` origins hold its template. A passage of `passage_words` words in adjacent lines is dropped from two origins on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterisk.llm.columns import once
from siterisk.llm.storage import stored
from siterisk.operators.broadcast import broadcast_if_small

#: Zero-width places after line breaks and sentence ends, so that the parts join up to the text again.
LINE_ENDS = r"(?<=\n)|(?<=[.!?] )"
#: Cuts texts into lines; a text that holds it already is split by the pattern.
MARK = "\x00"
BLANKS = " \t\r\n"
DEPTH = 3
#: Part of a document's lines from which it may be a copy.
COPIED = 0.8
#: Lines of a passage may be so far apart, with only short ones in between.
GAP = 3


def split_lines(text: Column) -> Column:
    """The parts of a text between its `LINE_ENDS`, found by plain replacement, which takes half the time of the pattern."""
    marked = text
    for end in ("\n", ". ", "! ", "? "):
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, LINE_ENDS)).otherwise(F.split(marked, MARK))


def words_but_one(plain: Column) -> Column:
    """Blanks within a line without outer ones."""
    return F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))


def template(plain: Column) -> Column:
    """The hash of a line's path through the tree, from a line without outer blanks."""
    variable = lambda x, i: F.rlike(x, F.lit("[0-9]")) | ((i > 0) & F.rlike(x, F.lit(r"^\p{Lu}")))
    fields = F.transform(F.split(plain, " "), lambda x, i: F.when(variable(x, i), "<*>").otherwise(F.lower(x)))
    # Most lines have no variable field, which is told without splitting them.
    path = F.when(F.rlike(plain, F.lit(r"[0-9]| \p{Lu}")), F.array_join(fields, " ")).otherwise(F.lower(plain))
    return F.xxhash64(words_but_one(plain), F.substring_index(path, " ", DEPTH), path)


def recurring(placed: DataFrame) -> DataFrame:
    """`origins` of each `template` of placed (content, copied, hits) that several have.

    `copied` is a line that copies of one document have in common, null for a document that is no copy. Edits
    take that line from some copies, so it stands for the one that most documents with it have.
    """
    own = F.when(F.col("copied").isNull(), F.col("content")).alias("own")
    held = placed.select("copied", own, F.explode(F.array_distinct(F.transform("hits", lambda x: x["template"]))).alias("template"))
    held = stored(held.groupBy("template", "copied", "own").agg(F.count("*").alias("docs")))
    usual = held.filter("copied is not null").groupBy(F.col("template").alias("copied")).agg(F.max_by("copied", F.struct("docs", "copied")).alias("origin"))
    traced = held.filter("copied is not null").join(usual, "copied").select("template", "origin").distinct()
    single = held.filter("copied is null").groupBy("template").agg(F.count("*").alias("origins"))
    origins = single.union(traced.groupBy("template").agg(F.count("*").alias("origins")))
    return origins.groupBy("template").agg(F.sum("origins").alias("origins")).filter("origins > 1")


def boilerplate(docs: DataFrame, least_words: int, least_docs: int, passage_words: int) -> DataFrame:
    """For each `row` of docs (row, content, lines) with boilerplate: the positions `drop` of those lines, and `within` long passages."""
    lines = docs.select("row", "content", F.posexplode("lines").alias("at", "line"))
    lines = lines.withColumn("plain", F.btrim("line", F.lit(BLANKS)))
    lines = lines.withColumn("n", words_but_one(F.col("plain")) + 1).filter(F.col("n") >= least_words)
    lines = stored(lines.select("row", "content", "at", "n", template(F.col("plain")).alias("template")))
    lengths = lines.groupBy("row").agg(F.count("*").alias("n_long"))
    # One row for each template and content, then one for each template: both shrink before their shuffle.
    spread = lines.select("template", "content").distinct().groupBy("template").agg(F.count("*").alias("docs")).filter("docs > 1").select("template")
    shared = lines.join(spread, "template").groupBy("row").agg(
        F.first("content").alias("content"), F.collect_list(F.struct("template", "at", "n")).alias("hits")
    )
    shared = shared.join(lengths, "row")
    copied = F.when(F.size("hits") > COPIED * F.col("n_long"), F.array_min(F.transform("hits", lambda x: x["template"])))
    placed = stored(shared.select("row", "content", copied.alias("copied"), "hits"))
    hits = placed.select("row", F.inline("hits")).join(broadcast_if_small(recurring(placed)), "template")
    order = Window.partitionBy("row").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(order) > GAP, F.lit(True))
    hits = hits.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
    passages = hits.groupBy("row", "passage").agg(
        (F.sum("n") >= passage_words).alias("long"), F.collect_list(F.struct("at", "origins")).alias("hits"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    single = F.transform(F.filter("hits", lambda x: F.col("long") | (x["origins"] >= least_docs)), lambda x: x["at"])
    within = F.when(F.col("long"), F.sequence("first", "last")).otherwise(F.array().cast("array<int>"))
    found = passages.groupBy("row").agg(F.flatten(F.collect_list(single)).alias("drop"), F.flatten(F.collect_list(within)).alias("within"))
    return found.filter(F.size("drop") > 0)


def drop_boilerplate(docs: DataFrame, key: str = "doc_id", least_words: int = 5, least_docs: int = 4, passage_words: int = 50) -> DataFrame:
    """`docs` without lines and sentences of at least `least_words` words that recur across documents, and without shared passages.

    Short lines go only within a passage. Adds `n_lines` and `n_dropped`, replacing columns of these names; all else of a
    text stays as it is. Texts without boilerplate, null and empty ones are unchanged. A row repeated with the same key
    and text counts as one document.
    """
    marked = docs.withColumn("_row", F.xxhash64(key, "text")).withColumn("_lines", split_lines(F.coalesce("text", F.lit(""))))
    rows = marked.select(F.col("_row").alias("row"), F.xxhash64("text").alias("content"), F.col("_lines").alias("lines"))
    found = boilerplate(rows, least_words, least_docs, passage_words).select(F.col("row").alias("_row"), F.col("drop").alias("_drop"), F.col("within").alias("_within"))
    short = lambda x: words_but_one(F.btrim(x, F.lit(BLANKS))) < least_words - 1
    goes = lambda x, i: F.array_contains("_drop", i) | (F.array_contains("_within", i) & short(x))
    def result(lines: Column) -> Column:
        kept = F.when(F.col("_drop").isNotNull(), F.filter(lines, lambda x, i: ~goes(x, i)))
        text = lambda k: F.when(k.isNull(), F.col("text")).otherwise(F.array_join(k, ""))
        dropped = lambda k: F.coalesce(F.size(lines) - F.size(k), F.lit(0))
        return once(kept, lambda k: F.struct(text(k).alias("text"), F.size(lines).alias("n_lines"), dropped(k).alias("n_dropped")))

    whole = split_lines(F.coalesce("text", F.lit("")))
    joined = marked.drop("_lines").join(found, "_row", "left").withColumn("_result", once(whole, result))
    kept = [F.col("_result.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, "_result.n_lines", "_result.n_dropped")
