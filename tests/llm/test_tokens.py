"""Token counts and packing against the tokenizer library and brute force. All texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siterisk.llm import bpe_transducer, packing
from siterisk.llm.token_counts import count_tokens

ODD_TEXTS = [
    None,
    "",
    " ",
    "don't we'll they're we've I'm he'd 'tis  ''s '' 're 'r 'v 'l 'll's  a",
    "a<|endoftext|>  b <|endoftext|>",
    "  \n\n x\t\ty  ",
    "'rest 'lx 'v",
    "\n's !'s 9's '9",
    "naïve 漢字 １２  　x 🙂🙂",
    "word " * 5000,
]


def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_random_texts_encode_as_the_library_does(tokenizer_path, monkeypatch):
    monkeypatch.setattr(bpe_transducer, "PART_CHARS", 50)
    rng, encode = random.Random(5), library(tokenizer_path)
    texts = ["".join(rng.choice("  \n\t'''srtvlemdxyA19.,!é漢 ") for _ in range(rng.randint(0, 90))) for _ in range(2000)]
    ids, sizes = bpe_transducer.batch_tokenizer(tokenizer_path).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [encode(x) for x in texts]


def test_counts(spark, tokenizer_path):
    docs = spark.createDataFrame([(i // 2, x, "mine") for i, x in enumerate(ODD_TEXTS)], "doc_id long, text string, n_tokens string")
    rows = count_tokens(docs, tokenizer_path, limit=5).collect()
    encode = library(tokenizer_path)
    assert [(r.n_tokens, r.n_bytes, r.over_limit) for r in rows] == [
        (n := len(encode(x)), len((x or "").encode()), n > 5) for x in ODD_TEXTS
    ]
    assert count_tokens(docs.limit(0), tokenizer_path).count() == 0


def test_windows_cost_as_little_as_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(30):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 40))])
        costs = rng.integers(0, 6, len(cuts))
        cost, _ = packing.plan_windows(cuts, costs, 16)
        best = [0]
        for j in range(1, len(cuts)):
            best.append(min(best[i] + 16 - (cuts[j] - cuts[i]) + costs[j] for i in range(j) if cuts[j] - cuts[i] <= 16))
        assert cost.tolist() == best


def test_packing_keeps_every_token_once(spark, tokenizer_path, monkeypatch):
    texts = ODD_TEXTS + ["One. Two three! " * k for k in range(40)]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, length int").coalesce(2)
    rows = packing.pack(docs, tokenizer_path, window=64).collect()
    encode, parts, sequences = library(tokenizer_path), defaultdict(dict), defaultdict(list)
    for r in rows:
        parts[r.doc_id][r.start] = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(parts[r.doc_id][r.start]) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert [x for _, p in sorted(parts[i].items()) for x in p] == [*encode(text), 1]
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(encode(text)) + 1}
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
        padding += 0 if end & (end - 1) == 0 else 64 - end
    assert padding < 0.08 * sum(r.length for r in rows)
    assert packing.pack(docs.limit(0), tokenizer_path).count() == 0


def test_streams_longer_than_one_plan(tokenizer_path):
    machine = bpe_transducer.batch_tokenizer(tokenizer_path)
    import pyarrow as pa

    packer, seen = packing.Packer(0, machine.sentence_ends(), 32, pa.int64()), []
    for k in range(20):
        ids, tokens = machine.encode(["Some words. And more of them, on and on. " * (k + 3)])
        packer.add([k], np.append(ids, 1), tokens + 1)
        if packer.size > 64:
            seen += packer.close(last=False).to_pylist()
    seen += packer.close(last=True).to_pylist()
    for k in range(20):
        pieces = sorted((r["start"], r["length"], r["doc_tokens"]) for r in seen if r["key"] == k)
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
        assert [s for s, _, _ in pieces] == np.cumsum([0, *(n for _, n, _ in pieces[:-1])]).tolist()
