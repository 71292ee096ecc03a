"""The trie of conversation beginnings: which turns do conversations share, and what would sharing save?

A node is a sequence of first turns.  Its name is the exclusive or of one hash per turn and position, twice 64 bits,
so that running exclusive ors name all beginnings of a conversation at once.

Subtree totals come from tree contraction.  Rounds alternate between two steps: leaves are raked, each adding
its total to its parent, and nodes with a single child are compressed out of their chain, never two
neighbours at once.  A chain halves with each round, so their number grows with the logarithm of
the longest conversation.  Compressed nodes get their totals afterwards, last round first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.llm.running import running_total
from orgweave.llm.text import word_count
from orgweave.session import shared_dir

# Turns of a conversation that one task names in a row.
CHUNK_TURNS = 4096

# Parents with more than this share of all nodes as children are joined by broadcast; there are fewer than its inverse.
CROWDED = 1 / 1000


def _xor(column: str, window: Window) -> Column:
    return F.coalesce(F.bit_xor(column).over(window), F.lit(0))


def _name(depth: Column, one: Column, two: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), one.alias("one"), two.alias("two"))



def beginnings(turns: DataFrame) -> DataFrame:
    """node, parent, conv_id and the words of the last text, for every beginning with at least one turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), text, role).alias("two"), word_count(text).alias("words")
    )
    placed = running_total(hashed, ["conv_id"], ["turn", "one", "two"], F.lit(1), "place").select(
        "conv_id", "place", F.floor(F.col("place") / CHUNK_TURNS).alias("chunk"), "words",
        F.xxhash64("place", "one").alias("one"), F.xxhash64("place", "two").alias("two"),
    ).checkpoint()
    chunks = placed.groupBy("conv_id", "chunk").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = chunks.select("conv_id", "chunk", _xor("one", earlier).alias("base_one"), _xor("two", earlier).alias("base_two")).where("chunk > 0")
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    named = placed.withColumns({"upto_one": _xor("one", so_far), "upto_two": _xor("two", so_far)}).join(bases, ["conv_id", "chunk"], "left")
    one = F.col("upto_one").bitwiseXOR(F.coalesce("base_one", F.lit(0)))
    two = F.col("upto_two").bitwiseXOR(F.coalesce("base_two", F.lit(0)))
    return named.select(
        _name(F.col("place") + 1, one, two).alias("node"),
        _name(F.col("place"), one.bitwiseXOR(F.col("one")), two.bitwiseXOR(F.col("two"))).alias("parent"),
        "conv_id",
        "words",
    )


def subtree_totals(tree: DataFrame) -> DataFrame:
    """node, saved and leaves summed over each node's subtree.

    ``tree`` has node (a struct that holds its depth), parent (null for roots), saved and leaves.
    """
    shared_dir(tree.sparkSession)
    # ``passed_*`` is what compressed nodes between a node and its present parent add.
    active = tree.select("node", "parent", "saved", "leaves", F.lit(0).cast("long").alias("passed_saved"), F.lit(0).cast("long").alias("passed_leaves"))
    active = active.checkpoint()
    raked, compressed = [], []
    while not active.isEmpty():
        inner = active.where("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
        leaves = active.join(inner, "node", "left_anti").checkpoint()
        raked.append(leaves.select("node", "saved", "leaves"))
        gains = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.sum(F.col("saved") + F.col("passed_saved")).alias("more_saved"), F.sum(F.col("leaves") + F.col("passed_leaves")).alias("more_leaves")
        )
        active = active.join(inner, "node", "left_semi").join(gains, "node", "left").select(
            "node", "parent",
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            "passed_saved", "passed_leaves",
        ).checkpoint()

        # The lower rank of two neighbours goes: first odd depths, then odd multiples of two, and so on.
        rank = F.struct(F.expr("bit_count((node.depth & -node.depth) - 1)"), "node.depth")
        only = active.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.max("node").alias("child")).where("n = 1 AND node IS NOT NULL")
        single = active.where("parent IS NOT NULL").join(only, "node").select("*", rank.alias("rank")).drop("n").checkpoint()
        above = single.select(F.col("child").alias("node"), F.col("node").alias("above"), F.col("rank").alias("above_rank"))
        staying = single.join(above, "node").select(F.when(F.col("rank") < F.col("above_rank"), F.col("above")).otherwise(F.col("node")).alias("node"))
        going = single.join(staying, "node", "left_anti").select(
            F.col("node").alias("gone"), F.col("parent").alias("over"), F.col("child").alias("node"),
            F.col("saved").alias("own_saved"), F.col("leaves").alias("own_leaves"),
            F.col("passed_saved").alias("on_saved"), F.col("passed_leaves").alias("on_leaves"),
        ).checkpoint()
        if going.isEmpty():
            continue
        compressed.append(going.join(active, "node").select(
            "node", "gone", (F.col("own_saved") + F.col("passed_saved")).alias("own_saved"), (F.col("own_leaves") + F.col("passed_leaves")).alias("own_leaves")
        ).checkpoint())
        active = active.join(going.select(F.col("gone").alias("node")), "node", "left_anti").join(going, "node", "left").select(
            "node", F.coalesce("over", "parent").alias("parent"), "saved", "leaves",
            (F.col("passed_saved") + F.coalesce(F.col("own_saved") + F.col("on_saved"), F.lit(0))).alias("passed_saved"),
            (F.col("passed_leaves") + F.coalesce(F.col("own_leaves") + F.col("on_leaves"), F.lit(0))).alias("passed_leaves"),
        ).checkpoint()
    totals = tree.select("node", "saved", "leaves").limit(0)
    for part in raked:
        totals = totals.unionByName(part)
    for part in reversed(compressed):
        expanded = part.join(totals, "node").select(
            F.col("gone").alias("node"), (F.col("saved") + F.col("own_saved")).alias("saved"), (F.col("leaves") + F.col("own_leaves")).alias("leaves")
        ).checkpoint()
        totals = totals.unionByName(expanded)
    return totals


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids; rows come sorted, and a node's may go on in the next batch."""
    kind = pa.struct([("depth", pa.int64()), ("one", pa.int64()), ("two", pa.int64())])

    def finished(nodes: list[tuple], digests: list[str]) -> pa.RecordBatch:
        node = pa.array([dict(zip(("depth", "one", "two"), n)) for n in nodes], kind)
        return pa.RecordBatch.from_arrays([node, pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    current, running = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.stack([batch.column("node").field(part).to_numpy() for part in ("depth", "one", "two")], axis=1)
        ids = batch.column("conv_id").to_pylist()
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1).tolist(), len(ids)]
        nodes, digests = [], []
        for first, last in zip(cuts, cuts[1:]):
            name = tuple(names[first].tolist())
            if name != current:
                if running:
                    nodes.append(current)
                    digests.append(running.hexdigest())
                current, running = name, sha256()
            else:
                running.update(b",")
            running.update(",".join(map(str, ids[first:last])).encode())
        yield finished(nodes, digests)
    if running:
        yield finished([current], [running.hexdigest()])


def _with_parent_name(nodes: DataFrame, crowded: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  The children of ``crowded`` parents get it by broadcast, so that no task gets them all."""
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    crowded_names = F.broadcast(names.join(F.broadcast(crowded), "parent", "left_semi"))
    rest = nodes.join(F.broadcast(crowded), "parent", "left_anti").join(names, "parent", "left")
    return nodes.join(crowded_names, "parent").unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) also names those without turns.
    Returns conv_id (the smallest conversation that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (the words that the subtree's conversations would save by storing each shared turn once), and
    ends_sha256 (of the ids, ascending, of conversations with exactly these turns).

    Turns come in order of turn, null first; ties come in any one order.  A null role or text counts as empty.  Turns
    without a conv_id are left out, other columns are ignored, and without any conversation the result is empty.
    Ids that end at one node pass through one task in order, as the digest needs them, but are never held at once.
    """
    shared_dir(turns.sparkSession)
    visits = beginnings(turns).checkpoint()
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    none = F.lit(0).cast("long")
    at_root = ids.where("conv_id IS NOT NULL").distinct().select(
        _name(none, none, none).alias("node"), F.lit(None).cast(visits.schema["parent"].dataType).alias("parent"), "conv_id", F.lit(0).cast("long").alias("words")
    )
    visits = visits.unionByName(at_root)
    nodes = visits.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")
    ).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone_children")
    ).checkpoint()

    # Below a node that one conversation alone reaches, there is one leaf and nothing to save.
    by_node = children.withColumnRenamed("parent", "node")
    shared = nodes.where("n_convs > 1").join(by_node, "node", "left").select(
        "node", "parent", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("lone_children")).cast("long").alias("leaves"),
    )
    totals = subtree_totals(shared)

    ends = visits.groupBy("conv_id").agg(F.max("node").alias("node")).select("node", "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _hash_ends, "node struct<depth:long,one:long,two:long>, ends_sha256 string"
    )
    crowded = children.where(F.col("n_children") > nodes.count() * CROWDED).select("parent")
    return (
        _with_parent_name(nodes, crowded)
        .join(by_node, "node", "left")
        .join(totals, "node", "left")
        .join(ends, "node", "left")
        .select(
            "conv_id", "node.depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
