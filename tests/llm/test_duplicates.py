"""Near-duplicates, components and boilerplate against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from siterisk.llm import components, line_templates, simhash


def plain_fingerprint(text, size=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, edges):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(40)] + [(5, 5), (7, 8)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = plain_components({x for e in edges for x in e}, edges)
    assert found == {n: r for n, r in expected.items() if n != r}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_trie_pairs():
    rng = np.random.default_rng(1)
    near = 0b1011 ^ np.array([sum(1 << int(b) for b in rng.integers(0, 32, rng.integers(0, 4))) for _ in range(200)])
    rows = sorted({(int(g), int(x)) for g, x in zip(rng.integers(0, 3, 200), near)})
    group, low = np.array(rows).T
    a, b = simhash.trie_pairs(group, low.astype(np.uint32), 2)
    found = sorted(tuple(sorted(p)) for p in zip(a.tolist(), b.tolist()))
    same = lambda i, j: group[i] == group[j] and int(low[i] ^ low[j]).bit_count() <= 2
    assert found == [(i, j) for i, j in combinations(range(len(rows)), 2) if same(i, j)]


def test_near_duplicates(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "ONE two", "É é", *base, *base]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(300)] = "new"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 10, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {i + 10: plain_fingerprint(x) for i, x in enumerate(texts)}
    edges = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(prints, edges)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(expected.values())
    odd = docs.union(docs).union(spark.createDataFrame([(None, "one", 0), (None, "alone here", 0)], docs.schema))
    assert simhash.near_duplicates(odd).count() == 2 * len(texts) + 2
    assert simhash.keep_one_of_each(docs.limit(0)).columns == docs.columns


def test_lines_are_split_at_every_end(spark):
    texts = ["", "\n", "One. Two! Three? Four", "One.\nTwo. \n\n Three.  Four... ", "e.g. this\r\n", "With a \x00 mark. And more\n", "Ünï. Çödé\n"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", line_templates.split_lines(F.col("text")).alias("lines"))
    for text, lines in found.collect():
        assert lines == ([""] if not text else re.split(r"(?<=\n)|(?<=[.!?] )", text))


def test_boilerplate(spark):
    rng = random.Random(6)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(7)).capitalize() + ". "
    clean = ["".join(sentence() for _ in range(8)) for _ in range(20)]
    notice = ["Page {} of our site was made with great care. ", "All rights are reserved by its many owners.\n"]
    marked = ["".join(sentence() for _ in range(5)) for _ in range(10)]
    texts = clean + [clean[0], clean[0], None, "", "Short. " * 9] + [m + notice[0].format(i) + notice[1] + "End" for i, m in enumerate(marked)]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, n_lines int")
    rows = {r.doc_id: r for r in line_templates.drop_boilerplate(docs.union(docs)).collect()}
    n = len(texts) - len(marked)
    assert [rows[i].text for i in range(n)] == texts[:n]  # clean documents and copies stay whole
    assert [rows[n + i].text for i in range(10)] == [m + "End" for m in marked]
    assert rows[n].n_dropped == 2 and rows[n].n_lines == 8
    assert line_templates.drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_in_copies_and_shared_passages(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(7)).capitalize() + ". "
    notice = "This notice stands below every text of ours. "
    base = [sentence() for _ in range(20)]
    edited = []
    for _ in range(300):
        lines = list(base)
        for _ in range(rng.randrange(4)):
            lines[rng.randrange(20)] = sentence()
        edited.append("".join(lines))
    others = ["".join(sentence() for _ in range(6)) for _ in range(40)]
    passages = [sentence() for _ in range(12)]
    mixed = [("".join(rng.sample(passages, 4)), sentence()) for _ in range(60)]
    texts = [x + notice for x in edited + others] + [a + b for a, b in mixed]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == edited + others + [b for _, b in mixed]


def plain_boilerplate(texts, least_docs=4):
    """Texts without the lines that `least_docs` of them hold, for texts of different lines beside those."""
    lines = [re.split(r"(?<=\n)|(?<=[.!?] )", x) for x in texts]
    fields = lambda line: tuple("*" if re.search("[0-9]", w) or (i and w != w.lower()) else w.lower() for i, w in enumerate(line.split()))
    held = Counter(t for found in lines for t in {fields(x) for x in found})
    return ["".join(x for x in found if len(x.split()) < 5 or held[fields(x)] < least_docs) for found in lines]


@pytest.mark.parametrize("own", [2, 5])
def test_short_pages_lose_their_footer(spark, own):
    """Most of each page is boilerplate; names, titles and dates in it differ."""
    rng = random.Random(own)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    sentence = lambda: " ".join(word() for _ in range(7)).capitalize() + ". "
    footer = "Posted by {} {} in {}\nAll rights are reserved by its owners.\nThis page was changed on {} March 2024.\nWrite to us if you find any mistake.\n"
    texts = ["".join(sentence() for _ in range(own)) + "\n" + footer.format(*[word().title() for _ in range(3)], rng.randint(1, 31)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert [found[i] for i in range(200)] == plain_boilerplate(texts)
    assert all("rights" not in x and "Posted" not in x for x in found.values())


def test_passage_that_two_documents_share(spark):
    """A long passage goes with the short lines within it; a shared line alone stays."""
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(9)).capitalize() + ". "
    own = [["".join(sentence() for _ in range(6)) for _ in range(2)] for _ in range(2)]
    passage = "".join(sentence() + "So it is. " for _ in range(6))
    line = sentence()
    texts = [a + passage + line * n + b for (a, b), n in zip(own, (0, 0))] + ["".join(sentence() for _ in range(6)) + line for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert [found[0], found[1]] in ([a + b for a, b in own], [a + "So it is. " + b for a, b in own])
    assert [found[2], found[3]] == texts[2:]
