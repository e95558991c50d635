"""Extract the main text of web pages with a graphical model over their element trees.

Every element and text of a page is a node that is either part of the article or not. Its tag, the
words in its class names, its length and its links speak for one or the other, and so does its parent:
potentials connect parent and child, because a part of the article mostly holds more of it. Messages
passed up and then down the tree give the exact probability of each node, and texts that are
more likely part of the article are kept.

The model learns from labelled pages. Pages whose markup names their article label themselves; made-up
layouts add the many parts that such pages may lack (`page_layouts`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siterisk.llm.html_tree import Tree, parse
from siterisk.llm.page_layouts import labelled_page

#: Elements that hold the article, and those within them that do not belong to it.
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset(["nav", "aside", "footer", "header", "form", "menu", "dialog", "search", "button"])
#: Features that fewer training nodes have are left out.
LEAST_NODES = 3
#: Elements that hold one text, and so never a whole article.
SINGLE = frozenset(["#text", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "tr", "pre", "blockquote", "figcaption", "ul", "table"])
#: Characters of pages that are handled together, besides one page of any length.
BATCH_CHARS = 2_000_000
STEPS, RATE, PENALTY = 150, 0.2, 1e-5
#: Made-up layouts, and at most so many labelled pages of at most so many characters, to learn from.
LAYOUTS, SAMPLE, SAMPLE_CHARS = 800, 200, 200_000


@dataclass(frozen=True)
class Model:
    """Weight of each feature for the article, and potentials [kind of child, parent's label, child's label]."""

    features: dict[str, int]
    weights: np.ndarray
    links: np.ndarray


class Forest:
    """The trees of several pages as arrays, grouped by depth so that one step handles a level of all pages."""

    def __init__(self, trees: list[Tree]):
        sizes = [len(t.parent) for t in trees]
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.parent = np.concatenate([np.array(t.parent) + s for t, s in zip(trees, self.starts)]) if trees else np.zeros(0, np.int64)
        self.parent[self.starts[:-1]] = -1
        depth = [0] * len(self.parent)
        for i, p in enumerate(self.parent.tolist()):
            if p >= 0:
                depth[i] = depth[p] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth)))[:-1] if depth else []
        self.kind = np.array([x is not None for t in trees for x in t.text], np.int64)


def chars(tree: Tree, of: list[int]) -> list[int]:
    """For each node, the sum of `of` over its subtree."""
    total = list(of)
    for i in range(len(total) - 1, 0, -1):
        total[tree.parent[i]] += total[i]
    return total


def size_class(n: int) -> int:
    return min(n.bit_length(), 12)


def node_features(tree: Tree) -> list[list[str]]:
    """Names of what speaks for or against each node."""
    own = [len(t) if t else 0 for t in tree.text]
    total, linked = chars(tree, own), chars(tree, tree.linked)
    out = []
    for i, (tag, names, text) in enumerate(zip(tree.tag, tree.names, tree.text)):
        links = f"links {4 * linked[i] // max(total[i], 1)}"
        if text is None:
            found = [f"<{tag}>", links, f"all {size_class(total[i])}", *{f"name {w}" for w in names}, *{f"stem {w[:4]}" for w in names}]
        else:
            up = tree.parent[i]
            found = ["text", f"text in <{tree.tag[up]}>", f"text {links}", f"text {size_class(own[i])}", f"text ends {text[-1] in '.!?:;,'}"]
            if text[0] in "©®" or text.startswith("(c)"):
                found.append("text begins ©")
        out.append(found)
    return out


def scores(forest: Forest, features: list[list[int]], model: Model) -> np.ndarray:
    """Log potential of each node for the article."""
    node = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.fromiter((x for f in features for x in f), np.int64, len(node))
    return np.bincount(node, model.weights[flat], len(features))


def marginals(forest: Forest, score: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact probability of each node's label, and of each (parent's, child's) pair of labels, by sum-product message passing."""
    n = len(score)
    up = np.stack([np.zeros(n), score], 1)  # own potential and all messages from below
    message = np.zeros((n, 2))
    for level in reversed(forest.levels[1:]):
        both = links[forest.kind[level]] + up[level][:, None, :]
        message[level] = np.logaddexp(both[:, :, 0], both[:, :, 1])
        np.add.at(up, forest.parent[level], message[level])
    down = np.zeros((n, 2))
    pairs = np.zeros((n, 2, 2))
    for level in forest.levels[1:]:
        parent = forest.parent[level]
        rest = up[parent] + down[parent] - message[level]
        both = links[forest.kind[level]] + rest[:, :, None]
        down[level] = np.logaddexp(both[:, 0], both[:, 1])
        joint = both + up[level][:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        pairs[level] = joint / joint.sum((1, 2), keepdims=True)
    belief = up + down
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True), pairs


def labels_from_text(tree: Tree, article: str) -> list[bool]:
    """Which texts of a page are lines of `article`; each line counts as often as it is there."""
    lines = Counter(article.split("\n"))
    found = []
    for text in tree.text:
        found.append(text is not None and lines[text] > 0)
        lines[text] -= found[-1]
    return found


def labels_from_markup(tree: Tree) -> list[bool] | None:
    """Which texts lie in the page's article by its markup; None if that names no article."""
    inside = []
    for parent, tag in zip(tree.parent, tree.tag):
        inside.append(tag in ARTICLE or (tag not in ASIDE and parent >= 0 and inside[parent]))
    return [x and t is not None for x, t in zip(inside, tree.text)] if ARTICLE & set(tree.tag) else None


def node_labels(tree: Tree, texts: list[bool]) -> list[bool]:
    """Which nodes are part of the article, given which texts are.

    Its elements are those with any of its texts, from the smallest that has all of them downwards, and
    from there upwards as long as they hold nothing else.
    """
    kept, total = chars(tree, [int(x) for x in texts]), chars(tree, [int(t is not None) for t in tree.text])
    smallest = max(i for i, k in enumerate(kept) if k == kept[0])  # the last one, as children follow parents
    while tree.tag[smallest] in SINGLE:
        smallest = tree.parent[smallest]
    found = []
    for i, parent in enumerate(tree.parent):
        found.append(kept[i] > 0 and (i == smallest or kept[i] == total[i] or (parent >= 0 and found[parent])))
    return found


def train(pages: list[tuple[Tree, list[bool]]]) -> Model:
    """The model that makes the labels of `pages` (for each text: part of the article or not) most likely."""
    trees = [t for t, _ in pages]
    forest = Forest(trees)
    named = [f for t in trees for f in node_features(t)]
    counts = Counter(x for f in named for x in f)
    features = {x: i for i, x in enumerate(sorted(x for x, n in counts.items() if n >= LEAST_NODES))}
    found = [[features[x] for x in f if x in features] for f in named]
    truth = []
    for tree, texts in pages:
        truth += node_labels(tree, texts)
    y = np.array(truth, np.int64)
    node = np.repeat(np.arange(len(found)), [len(f) for f in found])
    flat = np.fromiter((x for f in found for x in f), np.int64, len(node))
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.kind[child], y[forest.parent[child]], y[child]), 1)
    values = np.zeros(len(features) + 8)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):  # gradient ascent with a step size for each weight
        weights, links = values[:-8], values[-8:].reshape(2, 2, 2)
        belief, pairs = marginals(forest, np.bincount(node, weights[flat], len(y)), links)
        expected = np.stack([pairs[forest.kind == k].sum(0) for k in (0, 1)])
        slope = np.append(np.bincount(flat, (y - belief[:, 1])[node], len(features)), (seen - expected).ravel()) / max(len(pages), 1) - PENALTY * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(features, values[:-8], values[-8:].reshape(2, 2, 2))


def learn(pages: DataFrame, html: str = "html") -> Model:
    """A model from made-up layouts and the first SAMPLE rows of `pages` whose markup names their article."""
    made = [labelled_page(seed) for seed in range(LAYOUTS)]
    examples = [(tree := parse(page), labels_from_text(tree, article)) for page, article in made]
    named = pages.filter(F.rlike(F.lower(html), F.lit("<(article|main)[ >]")) & (F.length(html) <= SAMPLE_CHARS))
    for row in named.select(F.col(html).alias("html")).limit(SAMPLE).collect():
        tree = parse(row["html"])
        texts = labels_from_markup(tree)
        if texts:
            examples.append((tree, texts))
    return train(examples)


def articles(pages: list[str], model: Model) -> list[str]:
    """The main text of each page: its texts in order, one a line."""
    trees = [parse(p) for p in pages]
    forest = Forest(trees)
    found = [[model.features[x] for x in f if x in model.features] for t in trees for f in node_features(t)]
    belief, _ = marginals(forest, scores(forest, found, model), model.links)
    kept = belief[:, 1] > 0.5
    return ["\n".join(t for t, k in zip(tree.text, kept[s:].tolist()) if k and t) for tree, s in zip(trees, forest.starts)]


def extract(pages: DataFrame, model: Model, html: str = "html", out: str = "text") -> DataFrame:
    """`pages` with the main text `out` of each page, in place of `html` and of any column named `out`.

    Character references are decoded, white space becomes single blanks, and blocks are joined by line
    breaks. Null and empty pages, and those without an article, have an empty text.
    """
    kept = [c for c in pages.columns if c not in (html, out)]
    schema = StructType([*pages.select(*kept).schema.fields, StructField(out, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, now, size = [], [], 0
            for page in batch.column("_html").to_pylist():
                now.append(page)
                size += len(page)
                if size > BATCH_CHARS:
                    texts += articles(now, model)
                    now, size = [], 0
            texts += articles(now, model)
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], names=[*kept, out])

    return pages.select(*kept, F.coalesce(html, F.lit("")).alias("_html")).mapInArrow(run, schema)
