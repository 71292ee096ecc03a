"""The versioned store: readers only ever see complete versions."""

import os

import pytest

from orgweave.plans.store import GraphStore


def test_versions_publish_with_marker(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "store"))
    assert store.latest() is None
    with pytest.raises(FileNotFoundError):
        store.read("t")
    one = store.write({"t": spark.createDataFrame([(1,)], "x int")})
    assert one == 1 and store.latest() == 1
    # A version whose writer stopped before the marker stays invisible.
    store.write_table(2, "t", spark.createDataFrame([(2,)], "x int"))
    assert store.versions() == [1]
    assert [r.x for r in store.read("t").collect()] == [1]
    assert store.next_version() == 3
    store.publish(2)
    assert store.latest() == 2 and [r.x for r in store.read("t").collect()] == [2]
    assert [r.x for r in store.read("t", 1).collect()] == [1]


def test_leftover_folder_without_marker_is_ignored(spark, tmp_path):
    root = tmp_path / "store"
    os.makedirs(root / "v=000007" / "t")
    store = GraphStore(spark, str(root))
    assert store.versions() == [] and store.latest() is None
    assert store.write({"t": spark.createDataFrame([(5,)], "x int")}) == 8
