"""Company, node and integrity jobs against their expected-result SQL."""

import datetime as dt

import pytest

from orgweave.operators import records
from orgweave.plans import company_jobs as j
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (j.latest_by_key, j.LATEST_BY_KEY_SQL),
    (j.duplicate_company_names, j.DUPLICATE_COMPANY_NAMES_SQL),
    (j.find_companies, j.FIND_COMPANIES_SQL),
    (j.nodes_by_property, j.NODES_BY_PROPERTY_SQL),
    (j.all_nodes, j.ALL_NODES_SQL),
    (j.display_labels, j.DISPLAY_LABELS_SQL),
    (j.undirected_graph, j.UNDIRECTED_GRAPH_SQL),
    (j.adjacency_list, j.ADJACENCY_LIST_SQL),
    (j.acquisitions_by_parent, j.ACQUISITIONS_BY_PARENT_SQL),
    (j.employees_by_company, j.EMPLOYEES_BY_COMPANY_SQL),
    (j.resolve_acquisition_names, j.RESOLVE_ACQUISITION_NAMES_SQL),
    (j.companies_without_links, j.COMPANIES_WITHOUT_LINKS_SQL),
    (j.orphan_acquisitions, j.ORPHAN_ACQUISITIONS_SQL),
    (j.orphan_employments, j.ORPHAN_EMPLOYMENTS_SQL),
    (j.graph_counts, j.GRAPH_COUNTS_SQL),
    (j.company_profile, j.COMPANY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_find_companies_exact_beats_prefix(spark, sf_dir):
    name = j.latest_by_key(spark, sf_dir).where("company_name IS NOT NULL").first().company_name
    rows = j.find_companies(spark, sf_dir, "  " + name.upper() + " ").collect()
    assert rows and {r.match for r in rows} == {"exact"}
    assert j.find_companies(spark, sf_dir, "   ").count() == 0


def test_nodes_by_property_single_key(spark, sf_dir):
    everything = j.nodes_by_property(spark, sf_dir)
    k = everything.where("label = 'Organization'").first().id
    one = j.nodes_by_property(spark, sf_dir, k).collect()
    assert ("Organization", k) in {(r.label, r.id) for r in one}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_staff_counts_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = dict(rows_of_spark(j.approx_staff_counts(spark, data_dir)))
    want = dict(rows_of_sql(data_dir, j.EXACT_STAFF_COUNTS_SQL))
    assert got.keys() == want.keys()
    for company, exact in want.items():
        if exact < 20:
            assert got[company] == exact
        else:
            assert abs(got[company] - exact) <= 0.05 * exact


def test_people_are_dealt_by_number_of_records(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 1000)
    tasks = spark.read.parquet(f"{odd_dir}/employment_records.parquet").count() // 1000
    assert j.all_nodes(spark, odd_dir).rdd.getNumPartitions() > tasks


def test_companies_named_like_people(spark, odd_dir, tmp_path):
    """A company that shares its label with a person is lone only if neither has a link.  All rows are made up."""
    for name in ("acquisition_records", "feed_messages", "landing_files"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    landed = dt.datetime(2024, 1, 1)
    companies = [(-1, "7:Cook"), (-2, "8:Cook"), (-3, "9:Cook"), (-4, "Kitchen"), (-5, "10:Cook"), (-6, "99999999999999999999:Cook")]
    jobs = [(-4, 7, "Cook"), (-99, 8, "Cook"), (-3, 9, "Cook"), (-4, 10, "Waiter")]
    tables = {
        "company_records": ([(*row, None, "made-up.json", n, landed) for n, row in enumerate(companies)], "company_id long, company_name string, headcount long"),
        "employment_records": (
            [(*row, None, None, "made-up.json", n, landed) for n, row in enumerate(jobs)],
            "company_id long, person_id long, employment_title string, start_date string, end_date string",
        ),
    }
    for name, (rows, schema) in tables.items():
        frame = spark.createDataFrame(rows, f"{schema}, source_file string, pos int, loaded_at timestamp")
        frame.coalesce(1).write.parquet(str(tmp_path / "written" / name))
        (part,) = (tmp_path / "written" / name).glob("*.parquet")
        (tmp_path / f"{name}.parquet").symlink_to(part)
    graph = j.undirected_graph(spark, str(tmp_path))
    assert_same(graph, str(tmp_path), j.UNDIRECTED_GRAPH_SQL)
    lone = {row.a for row in graph.where("b IS NULL").collect()}
    assert lone == {"8:Cook", "9:Cook", "10:Cook", "99999999999999999999:Cook"}


def test_adjacency_sends_links_once(spark, sf_dir):
    plan = j.adjacency_list(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(vertex" in plan and "hashpartitioning(a#" not in plan
