"""Byte-level BPE compiled to a finite-state transducer that runs over whole batches with numpy.

The tokenizer first cuts a text into words by a fixed pattern and then merges bytes within each
word. The pattern is compiled here into a deterministic machine over 12 character classes. Each
transition is annotated with what it emits: the tokens of the word that it ends, taken from a table
that the tokenizer itself fills once for each distinct word.

A batch of texts is one long array. It is cut into chunks of equal length, and every chunk computes
its state map (entry state to exit state) at the same time as the others. State maps compose
associatively, so a prefix scan yields the state in which each chunk really begins, and a second
pass writes the state after every character. No text is cut, so results equal the tokenizer's own.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken

CHUNK = 128
# Distinct words whose tokens a worker keeps; beyond that the table starts afresh.
MAX_WORDS = 1_500_000

# Characters taken at once, which bounds a worker's memory. Longer texts are cut between two plain
# words, where the machine is in the same state whatever comes before.
PART_CHARS = 1_000_000
SAFE_CUT = regex.compile(r"\p{L}(?= \p{L})")

# Character classes. Some letters have their own, because 's 't 'm 'd 're 've 'll are words.
(LETTER, STMD, R_OR_V, L, E, NUMBER, APOSTROPHE, OTHER, SPACE, BLANK, END) = range(11)
LETTERS = (LETTER, STMD, R_OR_V, L, E)
N_CLASSES = 11

# States: what the last character belongs to. QUOTE is an apostrophe that begins a word, QUOTE_RV
# and QUOTE_L are one letter further, SHORT is a finished contraction.
(START, WORD, DIGITS, SIGNS, QUOTE, QUOTE_RV, QUOTE_L, SHORT, AFTER_SPACE, AFTER_BLANK) = range(10)
N_STATES = 10


@functools.cache
def character_classes() -> np.ndarray:
    """Class of each code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    chars = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for found in regex.finditer(pattern, chars):
            low, high = ord(chars[found.start()]), ord(chars[found.end() - 1])
            if low < 0xD800 <= high:  # a run across the gap of the surrogates
                table[low:0xD800], table[0xE000 : high + 1] = kind, kind
            else:
                table[low : high + 1] = kind
    for letters, kind in (("stmd", STMD), ("rv", R_OR_V), ("l", L), ("e", E), ("'", APOSTROPHE), (" ", SPACE)):
        table[[ord(x) for x in letters]] = kind
    return table


@functools.cache
def transitions() -> np.ndarray:
    """Next state, at `class * N_STATES + state`."""
    table = np.zeros((N_CLASSES, N_STATES), np.uint8)
    table[list(LETTERS)] = WORD
    table[STMD, QUOTE] = SHORT
    table[R_OR_V, QUOTE] = QUOTE_RV
    table[L, QUOTE] = QUOTE_L
    table[E, QUOTE_RV] = SHORT
    table[L, QUOTE_L] = SHORT
    table[NUMBER] = DIGITS
    table[OTHER] = SIGNS
    table[APOSTROPHE] = QUOTE
    table[APOSTROPHE, [SIGNS, QUOTE, AFTER_SPACE]] = SIGNS
    table[SPACE] = AFTER_SPACE
    table[BLANK] = AFTER_BLANK
    table[END] = START
    return table.ravel()


def composed(maps: np.ndarray) -> np.ndarray:
    """Prefix scan: row i becomes the map of chunks 0 to i together, in log2(rows) steps."""
    maps, step = maps.copy(), 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    return maps


def states(classes: np.ndarray) -> np.ndarray:
    """State after each character, from START."""
    table = transitions()
    n = -(-len(classes) // CHUNK)
    padded = np.full(n * CHUNK, END, np.int16)
    padded[: len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(n, CHUNK).T) * N_STATES
    maps = np.tile(np.arange(N_STATES, dtype=np.uint8), (n, 1))
    for column in columns:
        if maps.shape[1] > 1 and (maps == maps[:, :1]).all():
            maps = maps[:, :1]  # whatever the entry state, every chunk is in one state by now
        maps = table[column[:, None] + maps]
    maps = composed(np.broadcast_to(maps, (n, N_STATES)))
    state = np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)
    out = np.empty((CHUNK, n), np.uint8)
    for k, column in enumerate(columns):
        state = out[k] = table[column + state]
    return out.T.ravel()[: len(classes)]


@functools.cache
def continues() -> np.ndarray:
    """Whether a character goes on with the word before it, at `class * N_STATES + state before`."""
    table = np.zeros((N_CLASSES, N_STATES), bool)
    for letter in LETTERS:
        table[letter, [WORD, AFTER_SPACE, QUOTE_RV, QUOTE_L]] = True
    table[STMD, QUOTE] = True
    table[NUMBER, [DIGITS, AFTER_SPACE]] = True
    table[OTHER, [SIGNS, QUOTE, AFTER_SPACE]] = True
    table[APOSTROPHE, [SIGNS, QUOTE, AFTER_SPACE]] = True
    table[SPACE, [AFTER_SPACE, AFTER_BLANK]] = True
    table[BLANK, [AFTER_SPACE, AFTER_BLANK]] = True
    return table.ravel()


def word_starts(classes: np.ndarray) -> np.ndarray:
    """True where a word begins. The last blank of several begins a word of its own if text follows."""
    after = states(classes)
    before = np.concatenate([[START], after[:-1]]).astype(np.int16)
    starts = ~continues()[classes * np.int16(N_STATES) + before]
    following = np.concatenate([classes[1:], [END]])
    starts |= ((classes == SPACE) | (classes == BLANK)) & (following < SPACE)
    # 'r, 'v and 'l are contractions only if the next letter completes them.
    half = np.flatnonzero((before == QUOTE) & ((after == QUOTE_RV) | (after == QUOTE_L)))
    starts[half] = np.append(after, START)[half + 1] != SHORT
    return starts


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others for the rest in order from 256.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BatchTokenizer:
    """Token ids of many texts at once, as `tokenizers` gives them without added special tokens.

    `path` is a byte-level BPE file for the `tokenizers` library that splits words by the standard
    pattern of that kind (contractions, letters, numbers, signs, blanks).
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids must rise in the order of the merges")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        byte_of = printable_bytes()
        ranks = {bytes(map(byte_of.get, x)): i for x, i in vocabulary.items() if x not in self.special}
        # The words are cut already, so each is one piece to merge.
        self.merge = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._sentence_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in ranks.items():
            self._sentence_ends[i] = token.rstrip(b"\"')*").endswith((b".", b"!", b"?", "。".encode())) or b"\n" in token
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.rows = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int32)
        self.begins = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add the tokens of new words to the table, which is sorted by key."""
        if len(self.keys) + len(keys) > MAX_WORDS:
            self._forget()
        new = [[self.special[w]] if w in self.special else self.merge.encode_ordinary(w) for w in words]
        lengths = np.fromiter(map(len, new), np.int32, len(new))
        ids = np.fromiter((i for x in new for i in x), np.int32, int(lengths.sum()))
        rows = np.arange(len(self.lengths), len(self.lengths) + len(new))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, at, keys), np.insert(self.rows, at, rows)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 if new."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rows[at], -1)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word of all texts: the number of its text, and its row in the table."""
        whole = "\n".join(texts) + "\n"
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = character_classes()[points]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        ends = np.cumsum(sizes) - 1
        classes[ends] = END
        special = []
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                classes[at : at + len(token)] = END
                special.append((at, len(token)))
                at = whole.find(token, at + len(token))
        starts = word_starts(classes)
        for at, n in special:
            starts[at + 1 : at + n] = False
        begins = np.flatnonzero(starts)
        lengths = np.diff(np.append(begins, len(points)))
        within = np.arange(len(points)) - np.repeat(begins, lengths)
        weights = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        mixed = (points + np.uint64(0x632BE5AB)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        keys = np.add.reduceat(mixed * weights[within], begins)
        real = ~np.isin(begins, ends, assume_unique=True)
        begins, lengths, keys = begins[real], lengths[real], keys[real]
        unique, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        rows = self._find(unique)
        if (rows < 0).any():
            if len(self.keys) + len(unique) > MAX_WORDS:
                self._forget()
                rows[:] = -1
            new = np.flatnonzero(rows < 0)
            at = first[new]
            self._learn(unique[new], [whole[b : b + n] for b, n in zip(begins[at].tolist(), lengths[at].tolist())])
            rows = self._find(unique)
        return np.searchsorted(ends, begins), rows[inverse]

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for numbers, strings in parts(texts):
            text, row = self.words(strings)
            np.add.at(total, numbers, np.bincount(text, self.lengths[row], len(strings)).astype(np.int64))
        return total

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of tokens of each."""
        total, out = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        for numbers, strings in parts(texts):
            text, row = self.words(strings)
            lengths = self.lengths[row].astype(np.int64)
            offsets = np.cumsum(lengths) - lengths
            out.append(self.ids[np.arange(int(lengths.sum())) + np.repeat(self.begins[row] - offsets, lengths)])
            np.add.at(total, numbers, np.bincount(text, lengths, len(strings)).astype(np.int64))
        return np.concatenate(out), total

    def sentence_ends(self) -> np.ndarray:
        """For each token id, whether a sentence or line may end with it."""
        return self._sentence_ends


def parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of about PART_CHARS characters: the numbers of the texts and their strings, long ones in pieces."""
    numbers, strings, size = [], [], 0
    for number, text in enumerate(texts):
        begin = 0
        while begin < len(text):
            end = len(text)
            if end - begin > PART_CHARS and (cut := SAFE_CUT.search(text, begin + PART_CHARS)):
                end = cut.end()
            numbers.append(number)
            strings.append(text[begin:end])
            size, begin = size + end - begin, end
            if size >= PART_CHARS:
                yield numbers, strings
                numbers, strings, size = [], [], 0
    if strings:
        yield numbers, strings


@functools.lru_cache(maxsize=2)
def batch_tokenizer(path: str) -> BatchTokenizer:
    """One tokenizer for each file and Python worker."""
    return BatchTokenizer(path)
