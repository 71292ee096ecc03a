"""Streaming jobs: each must end where the batch computation over landing rows and the feed ends."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from orgweave.plans.store import GraphStore
from orgweave.sources.tables import SCHEMAS
from orgweave.streaming import jobs as j
from orgweave.streaming.graph import StoredGraph
from orgweave.streaming.orphans import WaitingList, stream_orphan_relink
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (j.graph_change_stream, j.GRAPH_CHANGE_STREAM_SQL),
        (stream_orphan_relink, j.STREAM_ORPHAN_RELINK_SQL),
        (j.stream_drain_available, j.STREAM_DRAIN_AVAILABLE_SQL),
        (j.feed_hourly_volume, j.FEED_HOURLY_VOLUME_SQL),
    ],
    ids=["graph_change_stream", "stream_orphan_relink", "stream_drain_available", "feed_hourly_volume"],
)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stream_matches_batch(spark, request, folder, job, sql, tmp_path):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir, str(tmp_path / "store")), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_company_stream(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    orgs = j.company_change_stream(spark, data_dir, str(tmp_path / "store"))
    assert_same(orgs.select("company_id", "company_name", "headcount"), data_dir, j.COMPANY_CHANGE_STREAM_SQL)
    rows = orgs.collect()
    assert all(r.created is not None for r in rows)
    assert all(r.updated is None or r.updated >= r.created for r in rows)


def _stage_feed(data_dir, folder, parts, newest_first=False):
    """Split the feed into files by offset range, read in that order or the other way round."""
    table = pq.read_table(os.path.join(data_dir, "feed_messages.parquet"))
    offsets = sorted(set(table.column("offset").to_pylist()))
    os.makedirs(folder)
    bounds = [offsets[len(offsets) * k // parts] for k in range(parts)] + [offsets[-1] + 1]
    import pyarrow.compute as pc

    for k in range(parts):
        mask = pc.and_(pc.greater_equal(table["offset"], bounds[k]), pc.less(table["offset"], bounds[k + 1]))
        path = os.path.join(folder, f"feed_{k:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        age = parts - k if newest_first else k
        os.utime(path, (1_000_000 + age, 1_000_000 + age))


def test_restarts_equal_one_run(spark, sf_dir, tmp_path):
    feed = str(tmp_path / "feed")
    _stage_feed(sf_dir, feed, 5)
    whole = j.run_company_stream(spark, sf_dir, feed, str(tmp_path / "whole"), "feed_*.parquet", 1)
    expected = sorted(whole.read("organizations").select("company_id", "company_name", "headcount").collect())

    store_dir = str(tmp_path / "stepwise")
    store = j.run_company_stream(spark, sf_dir, feed, store_dir, "feed_*.parquet", 1, stop_after_batches=1)
    # A run that failed between its table writes leaves an unpublished folder behind.
    next_version = max(store.versions()) + 1
    os.makedirs(os.path.join(store_dir, f"v={next_version:06d}", "organizations"))
    for _ in range(10):
        store = j.run_company_stream(spark, sf_dir, feed, store_dir, "feed_*.parquet", 1, stop_after_batches=1)
    got = sorted(store.read("organizations").select("company_id", "company_name", "headcount").collect())
    assert got == expected
    assert len(store.versions()) >= 5


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize(
    "job,sql", [(j.graph_change_stream, j.GRAPH_CHANGE_STREAM_SQL), (stream_orphan_relink, j.STREAM_ORPHAN_RELINK_SQL)], ids=["graph", "orphans"]
)
def test_file_order_does_not_matter(spark, odd_dir, tmp_path, job, sql, newest_first):
    feed = str(tmp_path / "feed")
    _stage_feed(odd_dir, feed, 3, newest_first)
    got = job(spark, odd_dir, str(tmp_path / "store"), feed_dir=feed, file_glob="feed_*.parquet", max_files_per_trigger=1)
    assert_same(got, odd_dir, sql)


def test_company_stream_takes_files_newest_first(spark, sf_dir, tmp_path):
    feed = str(tmp_path / "feed")
    _stage_feed(sf_dir, feed, 3, newest_first=True)
    store = j.run_company_stream(spark, sf_dir, feed, str(tmp_path / "store"), "feed_*.parquet", 1)
    assert_same(store.read("organizations").select("company_id", "company_name", "headcount"), sf_dir, j.COMPANY_CHANGE_STREAM_SQL)


def test_rows_leave_the_list_with_the_batch_that_brings_their_company(spark, tmp_path):
    """Made up for the test: two jobs and an acquisition wait for company 7, which arrives in the second batch."""
    known = spark.createDataFrame([(1,)], "company_id long")
    waiting = WaitingList(spark, str(tmp_path), known)

    def message(topic, offset, *records):
        return topic, 0, offset, dt.datetime(2024, 7, 1, 0, offset), json.dumps(records).encode()

    def apply(number, *messages):
        waiting.apply(spark.createDataFrame(messages, SCHEMAS["feed_messages"]), number)
        return sorted((r.src, r.dst) for r in waiting.waiting().collect()), sorted((r.src, r.dst) for r in waiting.linked().collect())

    first = message("persons", 1, {"person_id": 5, "company_id": 7}, {"person_id": 6, "company_id": 8}, {"person_id": 6, "company_id": 1})
    assert apply(0, first, message("acq_companies", 2, {"parent_company_id": 7, "acquired_company_id": 1})) == ([(5, 7), (6, 8), (7, 1)], [])
    arrival = message("companies", 5, {"company_id": 7})
    assert apply(1, arrival, message("persons", 6, {"person_id": 9, "company_id": 7})) == ([(6, 8)], [(5, 7), (7, 1)])
    assert apply(1, arrival) == ([(6, 8)], [(5, 7), (7, 1)])
    # A late message shows that the company had arrived before the acquisition.
    late = ("companies", 0, 0, dt.datetime(2024, 7, 1, 0, 1, 30), b'[{"company_id": 7}]')
    assert apply(2, late) == ([(6, 8)], [(5, 7)])


def test_graph_batches_write_only_what_they_change(spark, tmp_path):
    """Made up for the test: five companies and jobs are stored, then two batches touch one of each and bring a missing company."""
    day = dt.datetime(2024, 1, 1)
    landed = {
        "company_records": [(n, f"Company {n}", n, "f", n, day) for n in range(5)],
        "acquisition_records": [(9, 1, True, "f", 0, day)],
        "employment_records": [(n, n, "Cook", "2020-01-01", None, "f", n, day) for n in range(5)] + [(9, 7, "Cook", None, None, "f", 5, day)],
    }
    for name, rows in landed.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    def apply(number, *messages):
        rows = [(topic, 0, offset, day, json.dumps([record]).encode()) for topic, offset, record in messages]
        spark.createDataFrame(rows, SCHEMAS["feed_messages"]).coalesce(1).write.parquet(str(tmp_path / f"feed_{number}.parquet"))
        found = j.graph_change_stream(spark, str(tmp_path), str(tmp_path / "store"), feed_dir=str(tmp_path / f"feed_*.parquet"), file_glob="*.parquet")
        return sorted(tuple(r) for r in found.where("src IN (0, 7, 9)").collect())

    over = {"person_id": 0, "company_id": 0, "employment_title": "Chef", "start_date": "2020-01-01", "end_date": "2021-01-01"}
    assert apply(1, ("persons", 5, over), ("companies", 6, {"company_id": 0, "company_name": "New"})) == [("EX_EMPLOYEE_OF", 0, 0)]
    late = {**over, "end_date": None}  # was sent before the job's end
    assert apply(2, ("persons", 1, late), ("companies", 2, {"company_id": 9})) == [("ACQUIRED", 9, 1), ("EX_EMPLOYEE_OF", 0, 0), ("WORKS_AT", 7, 9)]

    store = GraphStore(spark, str(tmp_path / "store"))
    assert store.versions() == [0, 1, 2]
    assert [store.read(name, 1).count() for name in ("organizations", "persons", "stints", "acquisitions")] == [1, 1, 1, 0]
    graph = StoredGraph(store)
    companies = {r.company_id: r for r in graph.table("organizations").collect()}
    assert sorted(companies) == [0, 1, 2, 3, 4, 9]
    assert (companies[0].company_name, companies[0].created, companies[1].updated, companies[9].updated) == ("New", day, None, None)
    assert companies[0].updated > day and companies[9].created > day
    person = graph.table("persons").where("person_id = 0").first()
    assert (person.employment_title, person.end_date, person.created) == ("Chef", "2021-01-01", day)
    assert graph.table("stints").where("person_id = 0").first().end_date == dt.date(2021, 1, 1)
    assert (graph.table("persons").count(), graph.table("stints").count()) == (6, 6)
