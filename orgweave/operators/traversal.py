"""Graph traversal as iterative DataFrame plans.

All loops cut their lineage each round with a reliable ``checkpoint()`` into the
cluster's checkpoint folder, so a lost executor recomputes at most one round,
and each round ends with a small action that decides whether to go on.

* ``shortest_hops``: breadth-first search from many starts at once.  Each round
  joins the frontier to the edges and drops (start, node) pairs already seen, so
  cycles end the walk and the hop count is the fewest steps.  A round stores only
  the pairs it finds, and the last one of a bounded walk, mostly the largest, none.
* ``follow_to_root``: walks a functional graph (each node has at most one
  parent) to its root by pointer doubling, in O(log depth) rounds; nodes whose
  walk never ends lie on or lead into a cycle.
* ``cycle_members``: the nodes lying on cycles of a functional graph.
* ``connected_components``: minimum-label propagation with pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.session import shared_dir


# After so many rounds of a walk the pairs found so far are stored together, so that a long walk doesn't read ever more parts.
MERGED_ROUNDS = 8


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shortest_hops(edges: DataFrame, starts: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(start_id, node, hops) for every node reachable from a start in 1..max_hops steps.

    ``edges`` has columns src, dst (directed); ``starts`` has start_id.  A start
    never appears as its own node.  ``max_hops`` None walks until nothing new.
    """
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    links = _cut(links)
    seeds = starts.select("start_id").where(F.col("start_id").isNotNull()).distinct()
    frontier = _cut(seeds.select("start_id", F.col("start_id").alias("node")))
    visited = frontier.withColumn("hops", F.lit(0))
    hop = 0
    while hop != max_hops:
        hop += 1
        reached = (
            frontier.join(links, frontier["node"] == links["src"])
            .select("start_id", F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("start_id", "node"), ["start_id", "node"], "left_anti")
        )
        if hop != max_hops:
            reached = _cut(reached)
            if reached.isEmpty():
                break
        visited = visited.unionByName(reached.withColumn("hops", F.lit(hop)))
        if hop % MERGED_ROUNDS == 0 and hop != max_hops:
            visited = _cut(visited)
        frontier = reached
    return visited.where(F.col("hops") > 0)


def follow_to_root(parents: DataFrame) -> DataFrame:
    """Walk each node of a functional graph to its root.

    ``parents`` has node, parent with one row per node that has a parent (a
    node may be its own parent).  Returns node, root, depth, in_cycle: root is
    the first node on the walk with no parent and depth the number of steps;
    nodes whose walk never ends get in_cycle true and null root and depth.

    Pointer doubling: a pending node points 2^r steps ahead after round r; once
    its pointer reaches a node that is resolved, it is resolved too.  A round
    that resolves nothing proves every pending node lies on or leads into a
    cycle, since any finite chain contains nodes at every distance.
    """
    links = _cut(parents.select("node", "parent").distinct())
    has_parent = links.select(F.col("node").alias("ahead"), F.lit(True).alias("ahead_has_parent"))
    state = (
        links.select("node", F.col("parent").alias("ahead"), F.lit(1).alias("steps"))
        .join(has_parent, "ahead", "left")
        .select("node", "ahead", "steps", F.col("ahead_has_parent").isNull().alias("done"))
    )
    state = _cut(state)
    pending = state.where(~F.col("done")).count()
    while pending:
        other = state.select(
            F.col("node").alias("ahead"),
            F.col("ahead").alias("next_ahead"),
            F.col("steps").alias("next_steps"),
            F.col("done").alias("next_done"),
        )
        moved = state.join(other, "ahead", "left").select(
            "node",
            F.when(F.col("done"), F.col("ahead")).otherwise(F.col("next_ahead")).alias("ahead"),
            F.when(F.col("done"), F.col("steps")).otherwise(F.col("steps") + F.col("next_steps")).alias("steps"),
            (F.col("done") | F.coalesce(F.col("next_done"), F.lit(False))).alias("done"),
        )
        state = _cut(moved)
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "node",
        F.when(F.col("done"), F.col("ahead")).alias("root"),
        F.when(F.col("done"), F.col("steps")).alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


def cycle_members(parents: DataFrame) -> DataFrame:
    """node, cycle_id, cycle_length for every node lying on a cycle of a functional graph.

    Restricted to nodes whose walk never ends, f maps the set into itself.  The
    image of f^(2^k) shrinks as k grows and stops shrinking exactly when it is
    the set of cycle nodes, where f is a permutation.  The smallest id on each
    cycle then follows by doubling min-windows until they span the longest
    possible cycle.
    """
    walks = follow_to_root(parents)
    looping = walks.where("in_cycle").select("node")
    links = _cut(parents.select("node", "parent").join(looping, "node", "left_semi"))
    jump = links.select("node", F.col("parent").alias("ahead"))
    size = jump.select("ahead").distinct().count()
    while size:
        twice = jump.alias("a").join(jump.alias("b"), F.col("a.ahead") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.ahead").alias("ahead")
        )
        twice = _cut(twice)
        smaller = twice.select("ahead").distinct().count()
        if smaller == size:
            break
        jump, size = twice, smaller
    on_cycle = jump.select(F.col("ahead").alias("node")).distinct()
    ring = _cut(links.join(on_cycle, "node", "left_semi"))
    state = ring.select(
        "node", F.col("parent").alias("ahead"), F.least(F.col("node"), F.col("parent")).alias("low")
    )
    span = 1
    while span < size:
        other = state.select(
            F.col("node").alias("ahead"), F.col("ahead").alias("next_ahead"), F.col("low").alias("next_low")
        )
        state = _cut(
            state.join(other, "ahead").select(
                "node", F.col("next_ahead").alias("ahead"), F.least("low", "next_low").alias("low")
            )
        )
        span *= 2
    lengths = state.groupBy(F.col("low").alias("cycle_id")).agg(F.count("*").cast("int").alias("cycle_length"))
    return state.select("node", F.col("low").alias("cycle_id")).join(lengths, "cycle_id").select(
        "node", "cycle_id", "cycle_length"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node id in its undirected connected group).

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label.  Labels only fall and always
    name a node of the same component, so the fixed point gives every node its
    component's minimum.  The round count is bounded by the graph's diameter
    and shortened by the jumps.  Joins are merged: broadcasts would pass the
    labels through the driver several times a round.
    """
    pairs = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = _cut(
        pairs.select(F.col("src").alias("node"), F.col("dst").alias("peer"))
        .unionByName(pairs.select(F.col("dst").alias("node"), F.col("src").alias("peer")))
        .distinct()
    )
    labels = _cut(
        both.groupBy("node").agg(F.min("peer").alias("m")).select("node", F.least("node", "m").alias("label"))
    )
    while True:
        peer_label = labels.select(F.col("node").alias("peer"), F.col("label").alias("peer_label"))
        offered = both.join(peer_label.hint("merge"), "peer").groupBy("node").agg(F.min("peer_label").alias("offer"))
        lowered = labels.join(offered.hint("merge"), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        target = lowered.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        jumped = lowered.join(target.hint("merge"), "label", "left").select(
            "node", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        jumped = _cut(jumped)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o").hint("merge"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if not changed:
            break
    return labels.select("node", F.col("label").alias("component"))
