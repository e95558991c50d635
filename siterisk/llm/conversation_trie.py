"""Share the common beginnings of conversations: a trie with one node for each distinct sequence of first turns.

Turns are taken in blocks of a fixed length. Conversations are grouped by the digest of their turns
up to the end of each block, which needs one row for each block instead of each turn, and copies
fold into one group at once. Only where blocks that follow the same beginning differ are their
turns looked at one by one, to find where they part.

Every node belongs to its smallest conversation. If that is the smallest at one node, it is so at all
nodes further down its own path, and hence the sum over a whole subtree is a sum over the
conversations that pass its top: no step walks the trie level by level.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterisk.llm.storage import stored
from siterisk.operators.broadcast import broadcast_if_small

BLOCK = 4
BLANKS = " \t\n\x0b\f\r"
#: Rows of one group that a running total takes in one piece.
PIECE = 4096
NODE = ["depth", "x", "y"]


@dataclass(frozen=True)
class Trie:
    """`nodes`: one row for each node, named by `node`. `endings`: the node at which each conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def placed(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns (key, at, role, text) of each conversation, numbered from 1 by `turn`.

    A null turn comes first, and equal turns are ordered by role and text. Null roles and texts become
    empty. Rows without a key belong to no conversation and are left out. A conversation of any length
    is sorted in parts: its rows are numbered within each part, and parts begin where those before end.
    """
    rows = turns.filter(F.col(key).isNotNull()).select(key, "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = stored(rows.orderBy(key, F.asc_nulls_first("turn"), "role", "text").withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("row", 33)).withColumn("at", F.row_number().over(Window.partitionBy(key, "part").orderBy("row")))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy(key, "part").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier)).filter("before > 0")
    rows = rows.join(broadcast_if_small(begins.drop("n")), [key, "part"], "left")
    return rows.select(key, (F.col("at") + F.coalesce("before", F.lit(0))).alias("at"), "role", "text")


def running(df: DataFrame, group: str, order: str, names: list[str], total: Callable, add: Callable) -> DataFrame:
    """`df` with the columns `names` replaced by running totals within each group, which is cut into pieces by `order`."""
    df = df.withColumn("_piece", F.floor(F.col(order) / PIECE))
    so_far = Window.partitionBy(group, "_piece").orderBy(order)
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = df.groupBy(group, "_piece").agg(*[total(c).alias(c) for c in names])
    begins = begins.select(group, "_piece", *[total(c).over(earlier).alias(f"_{c}") for c in names]).filter(F.col(f"_{names[0]}").isNotNull())
    df = df.withColumns({c: total(c).over(so_far) for c in names}).join(broadcast_if_small(begins), [group, "_piece"], "left")
    return df.withColumns({c: add(F.col(c), F.coalesce(f"_{c}", F.lit(0))) for c in names}).drop("_piece", *[f"_{c}" for c in names])


def digests(*parts: Column) -> tuple[Column, Column]:
    """Two hashes of 64 bits, together enough to tell all nodes apart."""
    return F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)


def paths(turns: DataFrame) -> DataFrame:
    """The blocks of each conversation: id, block, its turns (a, b, words), and the digest x, y of all turns up to its end."""
    a, b = digests(F.col("role"), F.col("text"))
    plain = F.btrim("text", F.lit(BLANKS))
    words = F.when(plain == "", 0).otherwise(F.size(F.split(plain, "[ \t-\r]+"))).cast("long")
    turn = F.struct("at", a.alias("a"), b.alias("b"), words.alias("words"))
    blocks = turns.groupBy("id", F.floor((F.col("at") - 1) / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    x, y = digests(F.transform("turns", lambda t: F.struct(t["at"], t["a"], t["b"])))
    return running(blocks.withColumns({"x": x, "y": y}), "id", "block", ["x", "y"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def over_nodes(groups: DataFrame, *sums: Column) -> DataFrame:
    """`sums` of the block groups at each node (depth, x, y), with its parent's digest and the words of its last turn.

    Where one block alone follows a beginning, all its nodes have the same conversations, and so the same sums.
    """
    turns = F.transform("turns", lambda t: F.struct(t["at"], t["a"], t["b"]))
    whole = digests(turns)
    start = [F.col(c).bitwiseXOR(d) for c, d in zip("xy", whole)]

    def node(t: Column, i: Column) -> Column:
        here, above = digests(F.slice(turns, 1, i + 1)), digests(F.slice(turns, 1, i))
        up = [F.when(i == 0, s).otherwise(s.bitwiseXOR(d)) for s, d in zip(start, above)]
        return F.struct(t["at"].alias("depth"), *[s.bitwiseXOR(d).alias(c) for s, d, c in zip(start, here, "xy")], up[0].alias("up_x"), up[1].alias("up_y"), t["words"].alias("words"))

    names = [c for c in groups.columns if c not in ("block", "x", "y", "turns", "alone")]
    nodes = groups.select("alone", *names, F.inline(F.transform("turns", node)))
    single = nodes.filter("alone").drop("alone")
    apart = nodes.filter("not alone").groupBy(*NODE).agg(F.first("up_x").alias("up_x"), F.first("up_y").alias("up_y"), F.first("words").alias("words"), *sums)
    return single.unionByName(apart)


def build(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> Trie:
    """The trie of `placed` turns, under a root without a turn to which all `conversations` belong, also those without turns.

    `nodes` has, for each node: `key`, its smallest conversation; `depth`; `parent`, the parent's `key`
    (null for the root); `n_convs`; `n_children`; `n_leaves`, the ends without children below it or
    itself; and `saved_words`, what sharing saves in its subtree: the words of each node's last turn
    times all but one of its conversations. `endings` has `key`, `depth` and `node`. Without any
    conversation, both are empty.
    """
    own = turns.select(F.col(key).alias("id"), "at", "role", "text")
    everyone = (conversations or turns).select(F.col(key).alias("id")).filter("id is not null").distinct()
    blocks = stored(paths(own))
    groups = blocks.groupBy("block", "x", "y").agg(F.count("*").alias("n_convs"), F.min("id").alias("id"), F.first("turns").alias("turns"))
    start = digests(F.transform("turns", lambda t: F.struct(t["at"], t["a"], t["b"])))
    groups = groups.withColumns({f"up_{c}": F.col(c).bitwiseXOR(d) for c, d in zip("xy", start)})
    # At the beginning, conversations always part; that also keeps their common start from being one large key.
    siblings = groups.filter("block > 0").groupBy("block", "up_x", "up_y").agg((F.count("*") == 1).alias("alone"))
    groups = groups.join(siblings, ["block", "up_x", "up_y"], "left").withColumn("alone", F.coalesce("alone", F.lit(False))).drop("up_x", "up_y")
    groups = stored(groups)
    nodes = stored(over_nodes(groups, F.sum("n_convs").alias("n_convs"), F.min("id").alias("id")))

    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).withColumn("own_saved", F.col("saved"))
    nodes = stored(running(nodes, "id", "depth", ["saved"], F.sum, lambda a, b: a + b))
    owners = stored(nodes.groupBy("id").agg(F.sum("own_saved").alias("all_saved"), F.count_if(F.col("n_children") == 0).alias("n_leaves")))
    passed = blocks.select("id", "block", "x", "y").join(owners, "id").groupBy("block", "x", "y")
    passed = passed.agg(F.sum("all_saved").alias("all_saved"), F.sum("n_leaves").alias("n_leaves"))
    below = over_nodes(groups.drop("n_convs", "id").join(passed, ["block", "x", "y"]), F.sum("all_saved").alias("all_saved"), F.sum("n_leaves").alias("n_leaves"))

    total = everyone.agg(F.count("*").alias("n_convs"), F.min("id").alias("id")).filter("n_convs > 0")
    first = nodes.filter("depth = 1").agg(F.count("*").alias("n_children"))
    sums = owners.agg(F.coalesce(F.sum("all_saved"), F.lit(0)).alias("saved_words"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"))
    root = stored(total.join(F.broadcast(first)).join(F.broadcast(sums)))
    top = root.first()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("id").alias("parent"))
    found = nodes.join(below.select(*NODE, "all_saved", "n_leaves"), NODE)
    found = found.withColumn("saved_words", F.col("all_saved") - F.col("saved") + F.col("own_saved"))
    low = found.filter("depth > 1").join(above, ["depth", "up_x", "up_y"])
    high = found.filter("depth = 1").withColumn("parent", F.lit(top["id"] if top else None).cast(own.schema["id"].dataType))
    rest = ["n_convs", "n_children", "n_leaves", "saved_words"]
    name = F.struct("x", "y").alias("node")
    shape = lambda df: df.select(F.col("id").alias(key), F.col("depth").cast("long").alias("depth"), "parent", *[F.col(c).cast("long").alias(c) for c in rest], name)
    beginning = {"depth": F.lit(0), "parent": F.lit(None).cast(own.schema["id"].dataType), "x": F.lit(0).cast("long"), "y": F.lit(0).cast("long")}
    nodes = shape(root.withColumns(beginning)).unionByName(shape(high)).unionByName(shape(low))

    last = blocks.groupBy("id").agg(F.max(F.struct("block", F.get("turns", F.size("turns") - 1)["at"].alias("depth"), "x", "y")).alias("end"))
    last = everyone.join(last.select("id", "end.depth", "end.x", "end.y"), "id", "left").na.fill(0, ["depth", "x", "y"])
    return Trie(nodes, last.select(F.col("id").alias(key), F.col("depth").cast("long").alias("depth"), name))
