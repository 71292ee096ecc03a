"""Streams of an entity that is known only by its specification, and the table their changes go to."""

from __future__ import annotations

import json
import os

import pytest

from orgweave.plans.change_table import ChangeTable
from orgweave.sources.entities import EntitySpec
from orgweave.sources.tables import SCHEMAS
from orgweave.streaming import entities
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_match_expected_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(entities.custom_entity_stream(spark, data_dir), data_dir, entities.CUSTOM_ENTITY_STREAM_SQL)


# Made up for the tests.
BADGES = EntitySpec("badges", "badges", "badges", "Badge", ("badge_id",), ("badge_id",), (("badge_id", "integer"), ("colour", "string")))


def _messages(spark, folder, name, *values, first=0):
    rows = [("badges", 0, first + n, None, value if isinstance(value, bytes) else json.dumps(value).encode()) for n, value in enumerate(values)]
    spark.createDataFrame(rows, SCHEMAS["feed_messages"]).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMAS["feed_messages"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_own_source_writer_and_specification(spark, tmp_path):
    feed, seen = str(tmp_path / "feed"), []

    def write(changes, rejected, batch_id):
        seen.append((batch_id, {(r.badge_id, r.colour) for r in changes.collect()}, {(r.offset, r.reason) for r in rejected.collect()}))

    _messages(spark, feed, "one", [{"badge_id": 1, "colour": "red"}, {"badge_id": 1, "colour": None}], b"not json", [{"badge_id": "2"}])
    entities.run_entity_stream(_stream(spark, feed), BADGES, write, str(tmp_path / "checkpoint"))
    assert seen == [(0, {(1, None)}, {(1, "not_json"), (2, "not_applicable")})]
    _messages(spark, feed, "two", [{"badge_id": 3, "colour": "blue"}], first=3)
    entities.run_entity_stream(_stream(spark, feed), BADGES, write, str(tmp_path / "checkpoint"))
    assert seen[1:] == [(1, {(3, "blue")}, set())]


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(path, file)) for path, _, files in os.walk(folder) for file in files if file.endswith(".parquet"))


def test_changes_are_written_alone_and_merged_on_reading(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), ["id"], "at")
    stored = [(n, f"old {n}", "kept", None) for n in range(20_000)] + [(None, "old", "kept", None)]
    table.seed(spark.createDataFrame(stored, "id long, value string, origin string, at long"))
    expected = {row[0]: row[1:3] for row in stored}

    def change(rows, version):
        table.append(spark.createDataFrame(rows, "id long, value string, at long"), version)
        assert {r.id: (r.value, r.origin) for r in table.read().collect()} == expected

    expected |= {1: ("new", "kept"), None: (None, "kept"), -5: ("added", None)}
    change([(1, "new", 7), (None, None, 8), (-5, "added", 9)], 1)
    change([(1, "too late", 3)], 2)
    change([(9, "same version again", 99)], 2)
    assert _bytes(f"{tmp_path}/changes") < _bytes(f"{tmp_path}/base") / 10

    table.merge()
    assert table.pending() == []
    change([(1, "too late", 6)], 3)
    expected[1] = ("newer", "kept")
    change([(1, "newer", 10)], 4)
