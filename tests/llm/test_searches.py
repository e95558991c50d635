"""Secrets, archives, URLs, grades and benchmark leaks. All texts, keys and pages are made up for the tests."""

import base64
import hashlib
import random
import re
import time

from siterisk.llm import decontamination, grade_model, line_templates, secret_scan, url_filter, warc
from siterisk.llm.storage import new_folder


def test_trigram_queries():
    query = secret_scan.trigram_query(secret_scan.BASE_RULES[0])
    assert query == [[["_ke", "api", "i_k", "key", "pi_"], ["api", "ike", "key", "pik"], ["ass", "ord", "pas", "ssw", "swo", "wor"], ["ass", "pas", "ssw", "swd"], ["cre", "ecr", "ret", "sec"], ["ken", "oke", "tok"]]]
    assert secret_scan.trigram_query(secret_scan.BASE_RULES[1]) == [[["aki", "kia"]]]
    assert secret_scan.trigram_query(secret_scan.BASE_RULES[2]) == []


def plain_spans(text, rules):
    found = []
    for order, r in enumerate(rules):
        for m in re.finditer(r.pattern, text or "", re.ASCII | (re.I if r.any_case else 0)):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), order, m.end(), r.kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_secrets(spark):
    rng = random.Random(3)
    parts = ["password", "PassWd", "secret", "apikey", "API_KEY", "token", ": ", "=", '"', "'", " ", "abcdefgh", "é🙂", "AKIA", "ABCDEFGH0123", "0123456789abcdef" * 2, "ghp_" + "a1" * 20, "-----BEGIN RSA PRIVATE KEY-----", "x", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)] + [None, "", "secret=" * 3000 + "abcdefgh"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)] + [(None, "token=abcdefgh")], "doc_id long, text string")
    rules = secret_scan.BASE_RULES + secret_scan.MORE_RULES
    rows = secret_scan.scan(docs).select("doc_id", secret_scan.as_text(secret_scan.F.col("found")).alias("s")).collect()
    assert {r.doc_id: r.s for r in rows} == {i: plain_spans(x, rules) for i, x in enumerate(texts)} | {None: "assign:0:14"}
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    texts = [None, "", "<p>é🙂</p>", "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nb", "long " * 50, "long " * 50, "<p>é🙂</p>", "", "\r\n\r\n", "x" * 20, "x" * 20]
    pages = spark.createDataFrame([(i - 3, None if i == 2 else f"http://x/{i} a\r\nb", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    for least in (0, 15):
        folder = new_folder(spark)
        warc.write_archives(pages, folder, "page_id", "url", "html", least_bytes=least, segment=20)
        rows = {r.id: r for r in warc.read_records(spark, folder).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            data = (text or "").encode()
            first = max(k for k, t in enumerate(texts) if (t or "") == (text or "")) if len(data) >= least else i
            expected = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first - 3)
            assert tuple(rows[i - 3])[1:] == expected
    again = new_folder(spark)
    warc.write_archives(pages.filter("page_id = 2").union(pages.filter("page_id = 2")), again, "page_id", "url", "html", segment=20)
    assert [r.payload_bytes for r in warc.read_records(spark, again).collect()] == [250, 250]
    nothing = new_folder(spark)
    warc.write_archives(pages.limit(0), nothing, "page_id", "url", "html")
    assert warc.read_records(spark, nothing).count() == 0


def test_urls(spark):
    rules = [url_filter.UrlRule("allow", "com", "/"), url_filter.UrlRule("block", "example.com", "/en/"), url_filter.UrlRule("block", "net", "/es/")]
    cases = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "https://shop.net/es/9": ("shop.net", "/es/9", "net/es/", "block"),
        "http://É.org?a=/b": ("É.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://cheappills.org/x": ("cheappills.org", "/x", None, "block"),
        "http://cheap.org/x": ("cheap.org", "/x", None, "block"),
        "http://gardenclub.org/x": ("gardenclub.org", "/x", None, "allow"),
    }
    more = [f"http://cheap-pills.org/{i}" for i in range(30)] + [f"http://garden-offers.org/{i}" for i in range(30)]
    pages = spark.createDataFrame([(u, 1) for u in [*cases, *more]] + [(None, 1)], "url string, score int")
    texts = spark.createDataFrame([("cheap pills garden club offers " * 20,), (None,)], "text string")
    rows = {r.url: r for r in url_filter.judge(pages, rules, texts, "text").collect()}
    assert {u: (r.host, r.path, r.rule, r.verdict) for u in cases for r in [rows[u]]} == cases
    assert (rows[None].host, rows[None].verdict) == ("", "allow")
    assert rows["http://cheappills.org/x"].words[:2] == ["cheap", "pills"]
    assert url_filter.judge(pages.limit(0), rules, texts.limit(0), "text").count() == 0


def test_grades_on_held_out_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]

    def text(grade):
        own = rng.choices(words, k=60)
        if grade == 0:
            own[20:40] = rng.choices(["vile", "nasty"], k=20)
        return " ".join(own if grade != 1 else [w + "***" for w in own])

    truth = {i: i % 3 for i in range(900)}
    docs = spark.createDataFrame([(i, text(g), "mine") for i, g in truth.items()] + [(-1, None, ""), (-2, "", "")], "doc_id long, text string, kept string")
    ratings = spark.createDataFrame([(i, g) for i, g in truth.items() if i < 600] + [(5, None)], "doc_id long, grade int")
    rows = {r.doc_id: r for r in grade_model.grade(docs, ratings).collect()}
    right = [rows[i].kept == (truth[i] == 2) for i in range(600, 900)]
    assert len(rows) == 902 and sum(right) > 0.95 * len(right)
    means = [sum(rows[i].expected_grade for i in range(600, 900) if truth[i] == g) for g in range(3)]
    assert means == sorted(means)
    assert grade_model.grade(docs.limit(3), ratings.limit(0)).count() == 3


def test_leaks(spark):
    asked = "If Anna buys 12 apples and Ben buys 30 apples, how many apples does Anna need to reach 30 apples in total?"
    other = "If Carla buys 15 apples and Tom buys 70 apples, how many apples does Carla need to reach 70 apples in total?"
    broken = "If Carla buys 15 apples and Tom buys 70 apples, how many apples does Carla need to reach 99 apples in total?"
    words = " ".join(f"plain{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    texts = [asked, f"{words} {other} {words}", broken, words, None, "", asked[:40], f"{words}. {asked.upper()}"]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, asked), (8, asked), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert {(0, 7), (1, 7)} <= found and not found & {(d, 7) for d in (2, 3, 4, 5, 6)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {2, 3, 4, 5, 6}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_leaks_of_questions_with_one_template(spark):
    asked = "a box holds {} red balls and {} blue balls, so how many balls are in the box now?"
    benchmark = spark.createDataFrame([(1, asked.format(3, 3)), (2, asked.format(3, 5)), (3, asked.format(4, 9))], "item_id long, text string")
    docs = spark.createDataFrame([(1, asked.format(3, 5)), (2, asked.format(6, 6))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(1, 2), (2, 1), (2, 2)}


FRENCH = "What is the capital of France today?"


def test_short_and_altered_questions(spark):
    """A question of seven words, one with a word more in its middle, other names at sentence starts, and a number with a separator."""
    boxes = "Anna has 12 apples in a box. Anna gives 5 apples to her friend. How many apples are left in the box of Anna now?"
    other = "Maria has 1,200 apples in a box. Maria gives 8 apples to her friend. How many apples are left in the box of Maria now?"
    mixed = other.replace("Maria gives", "Peter gives")
    longer = boxes.replace("to her friend", "to her very best friend")
    plain = "The garden was quiet that morning and nobody had seen the old cat for at least a week."
    texts = [FRENCH, f"{plain} {FRENCH.lower()} {plain}", other, longer, mixed, plain, "What is the capital of Spain today?", "What is the capital?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, FRENCH), (2, boxes), (3, "How old?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == {(0, 1), (1, 1), (2, 2), (3, 2)}


def test_only_leaking_rows_go(spark):
    """Rows without a key, or with the key of a leaking row, stay."""
    rows = [(None, FRENCH), (None, "clean text"), (None, None), (1, FRENCH), (1, "clean text"), (1, "clean text"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_leaks(docs, spark.createDataFrame([(1, FRENCH)], "item_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for r in rows if r[1] != FRENCH)


def test_long_texts_take_seconds(spark):
    began = time.monotonic()
    hashes = " ".join(["0123456789abcdef" * 2] * 100_000)
    docs = spark.createDataFrame([(1, hashes), (2, "\n" * 1_000_000 + "End."), (3, "x" * 1_000_000 + "1")], "doc_id long, text string")
    found = {r.doc_id: len(r.found) for r in secret_scan.scan(docs).collect()}
    assert found == {1: 100_000, 2: 0, 3: 0}
    assert decontamination.leaks(docs, spark.createDataFrame([(1, FRENCH)], "item_id long, text string")).count() == 0
    assert line_templates.drop_boilerplate(docs).count() == 3
    assert time.monotonic() - began < 60


def test_record_borders_within_archives(spark):
    """Payloads, segments and addresses that end like the first line of a record."""
    texts = ["WARC/1.0", "a page on WARC/1.0", "x" * 12 + "WARC/1.0" + "y" * 30, "WARC/1.0\r\n" * 5, "WARC/1"]
    pages = spark.createDataFrame([(i, "http://x/WARC/1.0", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    folder = new_folder(spark)
    warc.write_archives(pages, folder, "page_id", "url", "html", segment=20)
    rows = {r.id: (r.payload_bytes, r.payload_digest) for r in warc.read_records(spark, folder).collect()}
    assert rows == {i: (len(t), base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()) for i, t in enumerate(texts)}


def test_repeated_keys_in_the_sample(spark, monkeypatch):
    """Rows that share a rated key count once, and the number of features is bounded."""
    seen = []
    monkeypatch.setattr(grade_model, "fit", lambda at, value, grades, n, **_: seen.append((len(at), sum(map(len, at)))))
    docs = spark.createDataFrame([(i % 10, f"some words {i % 10}") for i in range(5000)], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, grade int")
    grade_model.learn(docs, ratings, 2)
    monkeypatch.setattr(grade_model, "MOST_FEATURES", 9)
    grade_model.learn(docs, ratings, 2)
    assert seen == [(10, 30), (3, 9)]
