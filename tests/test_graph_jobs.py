"""Graph build, export, quality and publishing."""

import json

import pytest
from pyspark.sql import functions as F

from orgweave.plans import company_jobs, edge_jobs
from orgweave.plans import graph_jobs as j
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_quality_report(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    assert_same(j.quality_report(spark, data_dir, str(tmp_path / "q")), data_dir, j.QUALITY_REPORT_SQL)
    flagged = spark.read.parquet(str(tmp_path / "q"))
    assert flagged.where(F.size("reasons") == 0).count() == 0


def test_published_company_messages_round_trip(spark, odd_dir):
    messages = sorted(j.publish_company_changes(spark, odd_dir).collect(), key=lambda r: r.seq)
    assert [m.seq for m in messages] == list(range(len(messages)))
    assert all(m.records == j.MESSAGE_SIZE for m in messages[:-1]) and 0 < messages[-1].records <= j.MESSAGE_SIZE
    decoded = [rec for m in messages for rec in json.loads(bytes(m.value).decode("utf-8"))]
    records = (
        spark.read.parquet(f"{odd_dir}/company_records.parquet")
        .dropDuplicates(["source_file", "pos"])
        .orderBy("loaded_at", "source_file", "pos")
        .select("company_id", "company_name", "headcount")
        .collect()
    )
    assert decoded == [r.asDict() for r in records]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_export_lines_match_nodes_and_edges(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    lines = [json.loads(r.line) for r in j.export_graph_json(spark, data_dir, str(tmp_path / "x")).collect()]
    nodes = {(d["id"], json.dumps(d["properties"], sort_keys=True)) for d in lines if d["type"] == "node"}
    key = {"Organization": "company_id", "Subsidiary": "acquired_company_id", "Person": "person_id"}
    ints = {"company_id", "acquired_company_id", "parent_company_id", "person_id", "headcount"}
    want_nodes = set()
    for r in company_jobs.all_nodes(spark, data_dir).collect():
        props = {k: (int(v) if k in ints else (v == "true") if k == "merged_into_parent_company" else v) for k, v in r.properties.items()}
        props[key[r.label]] = r.id
        want_nodes.add((f"{r.label}:{r.id}", json.dumps(props, sort_keys=True)))
    assert nodes == want_nodes
    edges = {(d["label"], d["start"]["id"], d["end"]["id"]) for d in lines if d["type"] == "relationship"}
    want_edges = {
        (r.type, f"{r.src_label}:{r.src}", f"{r.dst_label}:{r.dst}") for r in edge_jobs.edge_view(spark, data_dir).collect()
    }
    assert edges == want_edges


def test_exported_text_is_packed(spark, odd_dir, tmp_path):
    files = j.export_graph_json(spark, odd_dir, str(tmp_path / "x")).inputFiles()
    assert files and all(name.endswith(".txt.gz") for name in files)


def test_seed_build_edges_and_rerun(spark, sf_dir, tmp_path):
    store = str(tmp_path / "store")
    first = j.seed_graph_build(spark, sf_dir, store)
    got = {(r.type, r.src, r.dst) for r in first.collect()}
    assert all(r.updated is None or r.updated >= r.created for r in first.collect())
    from orgweave.operators.edges import graph_edges
    from orgweave.operators.upsert import accepted_records
    from orgweave.sources.tables import load_tables

    t = load_tables(spark, sf_dir)
    accepted = graph_edges(
        accepted_records(t.companies, ["company_id"]),
        accepted_records(t.acquisitions, ["parent_company_id", "acquired_company_id"]),
        accepted_records(t.employments, ["person_id", "company_id"]),
        "2025-01-01",
    )
    assert got == {(r.type, r.src, r.dst) for r in accepted.collect()}
    second = j.seed_graph_build(spark, sf_dir, store)
    a = {(r.type, r.src, r.dst): r.created for r in first.collect()}
    b = {(r.type, r.src, r.dst): r.created for r in second.collect()}
    assert a == b
    from orgweave.plans.store import GraphStore

    assert GraphStore(spark, store).versions() == [1, 2]


def test_custom_entity_uses_generic_upsert(spark, sf_dir):
    nodes = j.custom_entity(spark, sf_dir)
    assert set(nodes.columns) == {"label", "company_id", "headcount", "created", "updated"}
    assert nodes.select("company_id").distinct().count() == nodes.count()
