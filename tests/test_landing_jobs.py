"""Landing-file checks and decoding against DuckDB's JSON reader."""

import json

import pytest

from orgweave.plans import landing_jobs as j
from tests.oracle import assert_same, rows_of_sql

CASES = [
    (j.company_source, j.COMPANY_SOURCE_SQL),
    (j.acquisition_source, j.ACQUISITION_SOURCE_SQL),
    (j.employment_source, j.EMPLOYMENT_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_ingest_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(j.landing_file_ingest(spark, data_dir), data_dir, j.LANDING_FILE_INGEST_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_json_array_scan_as_parsed_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = sorted((r.path, r.pos, json.dumps(json.loads(r.element), sort_keys=True)) for r in j.json_array_scan(spark, data_dir).collect())
    want = sorted((p, pos, json.dumps(json.loads(e), sort_keys=True)) for p, pos, e in rows_of_sql(data_dir, j.JSON_ARRAY_SCAN_SQL))
    assert got == want


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_published_chunks_decode_to_file_elements(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    elements = {}
    for r in j.json_array_scan(spark, data_dir).collect():
        elements.setdefault(r.path, []).append((r.pos, json.loads(r.element)))
    decoded = {}
    for r in j.publish_landing_files(spark, data_dir).collect():
        assert r.topic in ("companies", "acq_companies", "persons")
        records = json.loads(bytes(r.value).decode("utf-8"))
        assert 0 < len(records) <= j.CHUNK_SIZE
        decoded.setdefault(r.path, []).append((r.chunk, records))
    assert decoded.keys() == elements.keys()
    for path, chunks in decoded.items():
        flat = [rec for _, recs in sorted(chunks, key=lambda c: c[0]) for rec in recs]
        assert flat == [e for _, e in sorted(elements[path], key=lambda e: e[0])]


def test_published_messages_have_the_shape_of_the_feed(spark, odd_dir, tmp_path):
    out = str(tmp_path / "messages")
    j.publish_landing_files(spark, odd_dir, out)
    written = spark.read.parquet(out)
    feed = spark.read.parquet(f"{odd_dir}/feed_messages.parquet")
    assert set(feed.dtypes) <= set(written.dtypes)
    rows = written.orderBy("offset").collect()
    assert [r.offset for r in rows] == list(range(len(rows)))
    order = [(r.timestamp, r.path, r.chunk) for r in rows]
    assert order == sorted(order)
