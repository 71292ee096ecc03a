"""Ownership traversals against recursive expected-result SQL, plus small hand-made graphs."""

import pytest

from orgweave.operators import traversal
from orgweave.operators.traversal import connected_components, cycle_members, follow_to_root, shortest_hops


def _parents(spark, rows):
    return spark.createDataFrame(rows, "node bigint, parent bigint")


def test_follow_to_root_chain_loop_and_tail(spark):
    # 1 <- 2 <- 3 <- 4 (root 1); 5 <-> 6 loop with 7 leading into it; 8 owns itself.
    rows = [(2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 5), (8, 8)]
    got = {r.node: (r.root, r.depth, r.in_cycle) for r in follow_to_root(_parents(spark, rows)).collect()}
    assert got == {
        2: (1, 1, False),
        3: (1, 2, False),
        4: (1, 3, False),
        5: (None, None, True),
        6: (None, None, True),
        7: (None, None, True),
        8: (None, None, True),
    }


def test_cycle_members_excludes_tails(spark):
    rows = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (9, 9), (10, 11)]
    got = {r.node: (r.cycle_id, r.cycle_length) for r in cycle_members(_parents(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 9: (9, 1)}


def test_long_chain_depth(spark):
    rows = [(i + 1, i) for i in range(1, 70)]
    got = {r.node: r.depth for r in follow_to_root(_parents(spark, rows)).collect()}
    assert got[70] == 69 and got[2] == 1


def test_components_on_path_and_star(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 20), (30, 20)], "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 20: 10, 30: 10}


def test_shortest_hops_ends_on_cycles(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src bigint, dst bigint")
    starts = spark.createDataFrame([(1,)], "start_id bigint")
    got = {(r.node, r.hops) for r in shortest_hops(edges, starts).collect()}
    assert got == {(2, 1), (3, 1)}


def test_walks_store_each_pair_once(spark, monkeypatch):
    stored, cut = [], traversal._cut
    monkeypatch.setattr(traversal, "_cut", lambda df: stored.append(cut(df)) or stored[-1])
    edges = spark.createDataFrame([(n, n + 1) for n in range(6)], "src bigint, dst bigint")
    found = shortest_hops(edges, edges.selectExpr("src AS start_id"), 3)
    assert found.count() == 6 + 5 + 4
    assert sum(df.count() for df in stored) == 6 + 6 + (6 + 5)  # links, starts, and what the first two of three rounds found


def test_long_walks_find_everything(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(20)], "src bigint, dst bigint")
    got = {(r.start_id, r.node, r.hops) for r in shortest_hops(edges, edges.selectExpr("src AS start_id")).collect()}
    assert got == {(one, two, two - one) for one in range(20) for two in range(one + 1, 21)}


def test_components_are_not_broadcast(spark, monkeypatch, capsys):
    def cut(df):
        df.collect()
        df.explain()
        return df.checkpoint()

    monkeypatch.setattr(traversal, "_cut", cut)
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 4)], "src bigint, dst bigint")
    assert connected_components(edges).count() == 5
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastHashJoin" not in plans
