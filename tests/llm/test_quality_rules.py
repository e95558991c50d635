"""Quality rules against a plain Python version. All texts are made up for the tests."""

import math
import re

import pytest
from pyspark.sql import functions as F

from siterisk.llm import quality_rules as rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e",
    "a a a a a a",
    "a b c d e x a b c d e f a b c d e",
    "same line\nsame line\n \n \nother\x0bwords\fhere\r\n#*$%&|<>!",
    "é ü 漢字 🙂 x y",
    "w1 w2 w3 " * 400,
    " ".join(f"n{i}" for i in range(3000)),
]


def test_measures(spark):
    docs = spark.createDataFrame([(7, x) for x in TEXTS], "doc_id long, text string")
    rows = rules.with_measures(docs).collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [plain(x) for x in TEXTS]


def test_binomial(spark):
    cases = [(0, 100, 0.05), (3, 100, 0.05), (40, 1000, 0.05), (900, 100_000, 0.01)]
    for k, n, p in cases:
        row = spark.range(1).select(rules.binomial_at_most(F.lit(k), F.lit(n), p).alias("x")).first()
        terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p) for i in range(k + 1)]
        assert row.x == pytest.approx(sum(map(math.exp, terms)), rel=1e-6)


def test_cutoff_spares_good_documents(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    junk = " ".join(f"word{i}***" for i in range(30))
    docs = [(i, "en", clean if i % 3 else junk) for i in range(3000)] + [(-1, "de", junk), (-2, None, None), (-2, None, clean)]
    labels = [(i, int(i % 3 != 0)) for i in range(3000)] * 2
    docs = spark.createDataFrame(docs, "doc_id long, lang string, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r.doc_id for r in rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(3000) if i % 3} | {-1, -2}
    assert rules.keep_good(docs, labels.limit(0)).count() == 3002  # all but the row without text
    assert rules.keep_good(docs.limit(0), labels).columns == docs.columns


def test_rows_are_judged_alone(spark):
    """Rows without a key stay if they are good, and a bad row goes even if its key has a good one."""
    clean = " ".join(f"word{i}" for i in range(30))
    rows = [(None, "en", clean), (None, None, clean), (None, "en", "short"), (1, "en", clean), (1, "en", "short"), (1, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = rules.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for r in rows if r[2] == clean)


def test_noisy_labels_block_the_cutoff(spark):
    junk = " ".join(f"word{i}***" for i in range(30))
    docs = spark.createDataFrame([(i, "en", junk) for i in range(1000)], "doc_id long, lang string, text string")
    assert rules.judge(docs, docs.select("doc_id", F.lit(1).alias("quality"))).filter("kept").count() == 1000
