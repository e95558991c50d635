"""Pack documents into training windows in their stored order.

Each partition is one stream of tokens. Windows may be cut after a document, after a sentence, or
within a long stretch without sentence ends, at rising cost. Dynamic programming chooses the cuts
that minimise padding plus cut costs. Padding is linear in the window's length, so the best
earlier cut is a sliding-window minimum, which a monotone queue keeps in constant time per cut.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterisk.llm.bpe_transducer import batch_tokenizer

# Cost of a cut after a sentence and within one, in tokens of padding.
SENTENCE_COST = 4
BROKEN_COST = 24
# Where sentences are longer than this, they may be broken at every so many tokens.
BROKEN_EVERY = 64
# Tokens planned at once, which bounds a task's memory.
PLAN_TOKENS = 1 << 20

SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def plan_windows(cuts: np.ndarray, costs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Least cost of ending a window at each cut, and the number of the cut where that window begins.

    `cuts` are rising positions, the first being the stream's begin, no two further apart than `window`.
    """
    cost, begin = [0] * len(cuts), [0] * len(cuts)
    positions, costs = cuts.tolist(), costs.tolist()
    queue = deque([(positions[0], 0)])  # (cost + position, cut), rising
    for j in range(1, len(positions)):
        position = positions[j]
        while positions[queue[0][1]] < position - window:
            queue.popleft()
        least, begin[j] = queue[0]
        cost[j] = least + window - position + costs[j]
        key = cost[j] + position
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    return np.array(cost), np.array(begin)


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `ids` where a window may end, from 0, and the cost of each."""
    step = min(BROKEN_EVERY, window)
    sentences = np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1
    known = np.unique(np.concatenate([[0], doc_ends, sentences, [len(ids)]]))
    gaps = (np.diff(known) - 1) // step
    broken = np.repeat(known[:-1], gaps) + step * (1 + np.arange(gaps.sum()) - np.repeat(np.cumsum(gaps) - gaps, gaps))
    cuts = np.sort(np.concatenate([known, broken]))
    costs = np.full(len(cuts), BROKEN_COST)
    costs[np.searchsorted(cuts, sentences)] = SENTENCE_COST
    costs[np.searchsorted(cuts, doc_ends)] = 0
    return cuts, costs


def windows(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, window: int, last: bool) -> np.ndarray:
    """Ends of the windows to close now. The rest, under two windows, waits for more unless it is the last.

    At the end of the stream, the final window is split into powers of two, which need no padding.
    """
    cuts, costs = possible_cuts(ids, doc_ends, ends, window)
    cost, begin = plan_windows(cuts, costs, window)
    at = len(cuts) - 1
    if not last:  # the cut from which going on is cheapest
        near = np.searchsorted(cuts, len(ids) - window)
        at = near + int(np.argmin((cost + cuts)[near:]))
    chosen = []
    while at:
        chosen.append(int(cuts[at]))
        at = begin[at]
    chosen.reverse()
    if last and chosen:
        end = chosen.pop()
        position = chosen[-1] if chosen else 0
        while position < end:
            position += 1 << ((end - position).bit_length() - 1)
            chosen.append(position)
    return np.array(chosen, np.int64)


class Packer:
    """The stream of one partition."""

    def __init__(self, partition: int, ends: np.ndarray, window: int, key: pa.DataType):
        self.next_sequence, self.ends, self.window, self.key = partition << 33, ends, window, key
        self.waiting, self.size = [], 0
        self.keys: list = []  # documents with waiting tokens
        self.doc_begins = np.zeros(0, np.int64)  # relative to the first waiting token, so the first may be negative
        self.doc_tokens = np.zeros(0, np.int64)

    def add(self, keys: list, ids: np.ndarray, tokens: np.ndarray) -> None:
        self.keys += keys
        self.doc_begins = np.concatenate([self.doc_begins, self.size + np.cumsum(tokens) - tokens])
        self.doc_tokens = np.concatenate([self.doc_tokens, tokens])
        self.waiting.append(ids)
        self.size += len(ids)

    def close(self, last: bool) -> pa.RecordBatch:
        """Pieces of the windows that are complete."""
        ids = np.concatenate(self.waiting)
        doc_ends = self.doc_begins + self.doc_tokens
        closed = windows(ids, doc_ends, self.ends, self.window, last)
        stop = int(closed[-1])
        begins = np.unique(np.concatenate([[0], self.doc_begins[(self.doc_begins > 0) & (self.doc_begins < stop)], closed[:-1]]))
        lengths = np.diff(np.append(begins, stop))
        doc = np.searchsorted(self.doc_begins, begins, side="right") - 1
        sequence = np.searchsorted(closed, begins, side="right")
        offset = begins - np.concatenate([[0], closed])[sequence]
        raw = ids[:stop].astype("<u4").tobytes()
        out = pa.record_batch(
            [
                pa.array([self.keys[d] for d in doc.tolist()], self.key),
                pa.array(begins - self.doc_begins[doc]),
                pa.array(lengths),
                pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(np.append(begins * 4, stop * 4).astype(np.int32)), pa.py_buffer(raw)]),
                pa.array(self.doc_tokens[doc]),
                pa.array(sequence + self.next_sequence),
                pa.array(offset),
            ],
            names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.next_sequence += len(closed)
        first = int(np.searchsorted(doc_ends, stop, side="right"))
        self.keys, self.doc_begins, self.doc_tokens = self.keys[first:], self.doc_begins[first:] - stop, self.doc_tokens[first:]
        self.waiting, self.size = [ids[stop:]], len(ids) - stop
        return out


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in windows of at most `window` tokens: key, start, length, ids, doc_tokens, sequence_id, offset.

    A document is the token ids of its text and then `end_id`; a null or empty text is `end_id`
    alone. `start` counts the document's tokens before the piece, `offset` those of the window
    before it, and `ids` holds little-endian unsigned 32-bit ids. Every token lies in one piece.
    Windows keep the stored order, so nothing is shuffled; only the last window of a partition can
    be short, and it is split into powers of two. Repeated rows and keys are packed like any others.
    `sequence_id` is unique, and the same again if a lost task is repeated over the same files.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, packer = batch_tokenizer(tokenizer), None
        for batch in batches:
            packer = packer or Packer(TaskContext.get().partitionId(), machine.sentence_ends(), window, batch.schema.field("key").type)
            keys, texts, begin = batch.column("key").to_pylist(), batch.column("text").to_pylist(), 0
            while begin < len(texts):
                end, size = begin, 0
                while end < len(texts) and size < PLAN_TOKENS:
                    size, end = size + len(texts[end]), end + 1
                ids, tokens = machine.encode(texts[begin:end])
                ids = np.insert(ids, np.cumsum(tokens), end_id)
                packer.add(keys[begin:end], ids, tokens + 1)
                if packer.size >= PLAN_TOKENS:
                    yield packer.close(last=False)
                begin = end
        if packer and packer.size:
            yield packer.close(last=True)

    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("key", key)
