"""Loads of people and their edges from files without null keys, of which none is rejected."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orgweave.operators.edges import graph_edges
from orgweave.operators.records import DEFAULT_AS_OF
from orgweave.plans import graph_jobs, load_jobs
from orgweave.sources.tables import load_tables
from tests.oracle import TABLES, assert_same

KEYS = {
    "company_records": ["company_id"],
    "acquisition_records": ["parent_company_id", "acquired_company_id"],
    "employment_records": ["company_id", "person_id"],
}


@pytest.fixture(scope="module")
def clean_dir(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("clean")
    for name in TABLES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        for key in KEYS.get(name, []):
            table = table.filter(pc.is_valid(table[key]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


CASES = [
    (load_jobs.upsert_persons, load_jobs.UPSERT_PERSONS_SQL),
    (load_jobs.upsert_stints, load_jobs.UPSERT_STINTS_SQL),
    (load_jobs.person_edges_latest, load_jobs.PERSON_EDGES_LATEST_SQL),
    (load_jobs.retire_works_at_edges, load_jobs.RETIRE_WORKS_AT_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_people_are_loaded(spark, clean_dir, job, sql):
    loaded = job(spark, clean_dir)
    assert not loaded.isEmpty()
    assert_same(loaded, clean_dir, sql)


def test_seeded_graph_holds_the_edges_of_all_records(spark, clean_dir):
    t = load_tables(spark, clean_dir)
    want = graph_edges(t.companies, t.acquisitions, t.employments, DEFAULT_AS_OF)
    got = graph_jobs.seed_graph_build(spark, clean_dir).select("type", "src", "dst").collect()
    assert {r.type for r in got} == {"ACQUIRED", "WORKS_AT", "EX_EMPLOYEE_OF"}
    assert sorted(got) == sorted(want.collect())
