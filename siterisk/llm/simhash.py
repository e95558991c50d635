"""Near-duplicate documents by SimHash, linked through a self-join of a binary trie.

Two fingerprints of 64 bits that differ in at most two have at least two of four 16-bit blocks in
common. Fingerprints are dealt to tasks by each pair of blocks, and what they share becomes the
upper part of a trie. The lower part is joined with itself: pairs of nodes are followed down
together, differing bits add up, and a pair is dropped once it exceeds the error budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.llm.components import components
from siterisk.llm.storage import stored

SEED = 42
BLOCK = 16
#: Fingerprints joined at once in a task, if no group is larger.
BATCH = 200_000


def fingerprint_of(text: str, size: int) -> int:
    """SimHash of the text's word shingles; ASCII letters count in lower case, words are separated by ASCII blanks."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - size + 1)
    digest, places = xxhash.xxh64_intdigest, zip(begins[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in places), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """64-bit SimHash of a text's shingles of `size` words, as a long. No words give zero."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(x, size) for x in texts], dtype="int64")

    return compute(F.coalesce(text, F.lit("")))


def trie_pairs(group: np.ndarray, low: np.ndarray, budget: int, bits: int = 2 * BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose `low` bits differ in at most `budget` places.

    Rows are sorted by group and `low` and differ from each other. A node of the trie is a run of rows
    with the same leading bits; all groups are followed down at once.
    """
    new = np.append(True, group[1:] != group[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(group)) - 1
    a = b = np.flatnonzero(last > first)
    errors = np.zeros(len(a), np.int8)
    for depth in range(bits):
        bit = (low >> np.uint32(bits - 1 - depth)) & np.uint32(1)
        new = new | np.append(True, bit[1:] != bit[:-1])
        node = np.cumsum(new) - 1
        zero = np.where(bit[first] == 0, node[first], -1)
        one = np.where(bit[last] == 1, node[last], -1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(group)) - 1
        other = a != b
        a, b, errors = (
            np.concatenate([zero[a], one[a], zero[a], one[a[other]]]),
            np.concatenate([zero[b], one[b], one[b], zero[b[other]]]),
            np.concatenate([errors, errors, errors + 1, errors[other] + 1]),
        )
        alive = (a >= 0) & (b >= 0) & (errors <= budget)
        alive &= (a != b) | (last[a] > first[a])
        a, b, errors = a[alive], b[alive], errors[alive]
    return first[a], first[b]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest row that the pairs connect it to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) between documents that connect all fingerprints at most `distance` bits apart.

    `prints` has distinct fingerprints, each with one document. A task returns at most one edge for
    each row, not all pairs.
    """
    if distance > 2:
        raise ValueError("two shared blocks of four are certain for up to 2 differing bits")
    part = lambda i: F.shiftrightunsigned("fingerprint", i * BLOCK).bitwiseAND(0xFFFF)
    dealt = []
    for i, j in combinations(range(4), 2):
        k, m = (x for x in range(4) if x not in (i, j))
        dealt.append(F.struct(F.lit(4 * i + j).alias("blocks"), (part(i) * 65536 + part(j)).alias("high"), (part(k) * 65536 + part(m)).alias("low")))
    rows = prints.select("doc", F.inline(F.array(*dealt)))
    rows = rows.repartition("blocks", "high").sortWithinPartitions("blocks", "high", "low")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            doc, group, low = rows[0], rows[1], rows[2].astype(np.uint32)
            root = roots(len(doc), *trie_pairs(group, low, distance))
            own = np.flatnonzero(root != np.arange(len(doc)))
            return pa.record_batch([pa.array(doc[own]), pa.array(doc[root[own]])], names=["a", "b"])

        for batch in batches:
            doc, blocks, high, low = (batch.column(c).to_numpy() for c in ("doc", "blocks", "high", "low"))
            waiting.append(np.stack([doc, (blocks.astype(np.int64) << 32) + high, low]))
            if sum(x.shape[1] for x in waiting) >= BATCH:
                rows = np.concatenate(waiting, axis=1)
                cut = int(np.searchsorted(rows[1], rows[1, -1]))  # the last group may go on
                waiting = [rows[:, cut:]]
                if cut:
                    yield linked(rows[:, :cut])
        if waiting:
            yield linked(np.concatenate(waiting, axis=1))

    return rows.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 2, key: str = "doc_id") -> DataFrame:
    """`key`, `fingerprint` (long) and `component_id`, the smallest key reachable over links, for every row.

    Fingerprints link at up to `distance` differing bits; equal ones always do, so all texts without
    words form one component. Copies are folded before the join, however many there are. Keys are whole
    numbers; rows that repeat a key are each returned, and a row without a key keeps a null component
    unless its fingerprint has another document.
    """
    prints = stored(docs.select(F.col(key).cast("long").alias("doc"), fingerprint(F.col("text"), size).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    edges = links(distinct.filter("first is not null").select(F.col("first").alias("doc"), "fingerprint"), distance)
    found = components(edges)
    component = distinct.join(found, distinct["first"] == found["node"], "left").select(
        "fingerprint", F.coalesce("root", "first").alias("component_id")
    )
    return prints.join(component, "fingerprint").select(F.col("doc").alias(key), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` with the smallest key of their component, and those without a key."""
    first = near_duplicates(docs, key=key, **options).filter(f"{key} = component_id").select(key)
    return docs.filter(F.col(key).isNotNull()).join(first, key, "left_semi").union(docs.filter(F.col(key).isNull())).select(docs.columns)
