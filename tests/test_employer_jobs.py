"""Comparisons of employers, the feed's effect on the graph, and stored edges moved forward in time."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest

from orgweave.operators import records
from orgweave.operators.edges import graph_edges
from orgweave.operators.records import STATUS_FIELDS, known_companies, restrict_to_known, stints
from orgweave.plans import company_jobs, edge_calendar, employer_jobs, feed_diff
from orgweave.sources.tables import load_tables
from orgweave.streaming.jobs import GRAPH_CHANGE_STREAM_SQL
from tests.oracle import assert_same

CASES = [
    (employer_jobs.similar_employers, employer_jobs.SIMILAR_EMPLOYERS_SQL),
    (employer_jobs.employer_headcount_history, employer_jobs.EMPLOYER_HEADCOUNT_HISTORY_SQL),
    (employer_jobs.employer_retention, employer_jobs.EMPLOYER_RETENTION_SQL),
    (feed_diff.feed_graph_diff, feed_diff.feed_graph_diff_sql(GRAPH_CHANGE_STREAM_SQL)),
    (edge_calendar.edges_as_of_advance, edge_calendar.EDGES_AS_OF_ADVANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def solved(flows):
    """Scores from the equations themselves."""
    ids = sorted({i for one, two, _ in flows for i in (one, two)})
    place = {i: n for n, i in enumerate(ids)}
    passed = np.zeros((len(ids), len(ids)))
    for one, two, moves in flows:
        passed[place[two], place[one]] += moves
    leaving = passed.sum(0)
    passed = np.where(leaving > 0, passed / np.maximum(leaving, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15))))


def checkpoints(spark):
    return len(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/rdd-*"))


def test_rank_needs_few_rounds_where_scores_circle(spark):
    flows = [(1, 2, 3), (2, 1, 1), (3, 1, 1), (3, 4, 1), (4, 5, 1), (5, 4, 2)]
    before = checkpoints(spark)
    employer_jobs.rank_by_moves(spark.createDataFrame(flows, "from_company_id long, to_company_id long, moves long"))
    assert 2 < checkpoints(spark) - before < 30


def test_feed_diff_stores_no_graph(spark, odd_dir):
    before = checkpoints(spark)
    feed_diff.feed_graph_diff(spark, odd_dir).collect()
    assert checkpoints(spark) - before == 2  # the feed's records, and companies that it brings


@pytest.mark.parametrize("job", [employer_jobs.similar_employers, company_jobs.employees_by_company])
def test_tasks_follow_the_number_of_job_records(spark, sf_dir, monkeypatch, job):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 1000)
    tasks = records.record_tasks(load_tables(spark, sf_dir).employments)
    assert tasks > 20
    assert job(spark, sf_dir).rdd.getNumPartitions() == tasks


def test_stored_edges_equal_a_rebuild(spark, odd_dir, tmp_path):
    t = load_tables(spark, odd_dir)
    calendar = edge_calendar.EdgeCalendar(spark, str(tmp_path))
    dates = [dt.date(2012, 5, 31), dt.date(2019, 1, 1), dt.date(2019, 1, 2), dt.date(2025, 1, 10)]
    calendar.seed(restrict_to_known(stints(t.employments, STATUS_FIELDS), known_companies(t.companies)), dates[0])
    files = {os.path.join(path, name) for path, _, names in os.walk(tmp_path) for name in names}
    stamps = {name: os.stat(name).st_mtime_ns for name in files}
    for earlier, later in zip(dates, dates[1:]):
        calendar.advance(earlier, later)
        rebuilt = graph_edges(t.companies, t.acquisitions, t.employments, later).where("type <> 'ACQUIRED'")
        assert sorted(calendar.edges().collect()) == sorted(rebuilt.collect())
    assert stamps == {name: os.stat(name).st_mtime_ns for name in files}
