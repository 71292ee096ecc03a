"""Change-feed jobs against DuckDB's JSON reader."""

import json

import pytest

from orgweave.plans import feed_jobs as j
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (j.parse_company_changes, j.PARSE_COMPANY_CHANGES_SQL),
    (j.quarantine_messages, j.QUARANTINE_MESSAGES_SQL),
    (j.route_topics, j.ROUTE_TOPICS_SQL),
    (j.feed_late_messages, j.FEED_LATE_MESSAGES_SQL),
    (j.feed_lag_by_topic, j.FEED_LAG_BY_TOPIC_SQL),
    (j.patch_acquisitions_from_feed, j.PATCH_ACQUISITIONS_FROM_FEED_SQL),
    (j.organization_history, j.ORGANIZATION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _as_json(rows, text_index):
    out = []
    for r in rows:
        r = list(r)
        r[text_index] = json.dumps(json.loads(r[text_index]), sort_keys=True)
        out.append(tuple(r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job,sql,text_index", [
    (j.explode_messages, j.EXPLODE_MESSAGES_SQL, 4),
    (j.change_feed_read, j.CHANGE_FEED_READ_SQL, 4),
], ids=["explode_messages", "change_feed_read"])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_records_as_parsed_json(spark, request, folder, job, sql, text_index):
    data_dir = request.getfixturevalue(folder)
    got = _as_json(rows_of_spark(job(spark, data_dir)), text_index)
    want = _as_json(rows_of_sql(data_dir, sql), text_index)
    assert got == want


def test_decoding_edge_cases(spark):
    from pyspark.sql import functions as F

    from orgweave.sources.feed import decode_messages, message_records

    # Made-up messages covering each way a value can be set aside.
    values = [
        ("companies", b'[{"company_id": 1, "company_name": "A|B\tC"}]'),
        ("companies", b"[]"),
        ("companies", b'{"company_id": 2}'),
        ("companies", b'[{"company_id": 3},]'),
        ("companies", b'[{"company_id": 4'),
        ("companies", b"not json"),
        ("companies", None),
        ("companies", b'[1, {"company_id": 5}]'),
        ("company_metrics", b'[{"x": 1}]'),
    ]
    df = spark.createDataFrame(
        [(t, 0, i, v) for i, (t, v) in enumerate(values)], "topic string, partition int, offset long, value binary"
    ).withColumn("timestamp", F.current_timestamp())
    decoded = {r.offset: (r.valid, r.reason) for r in decode_messages(df).collect()}
    assert decoded == {
        0: (True, None),
        1: (True, None),
        2: (False, "not_array"),
        3: (False, "not_json"),
        4: (False, "not_json"),
        5: (False, "not_json"),
        6: (False, "null_value"),
        7: (False, "not_array"),
        8: (True, "unknown_topic"),
    }
    records = message_records(decode_messages(df)).where("topic = 'companies'").collect()
    assert [json.loads(r.record)["company_name"] for r in records] == ["A|B\tC"]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_history_with_small_chunks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(j.organization_history(spark, data_dir, chunk_size=3), data_dir, j.ORGANIZATION_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_late_messages_with_small_buckets(spark, request, folder, monkeypatch):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(j, "LATE_BUCKET", 7)
    assert_same(j.feed_late_messages(spark, data_dir), data_dir, j.FEED_LATE_MESSAGES_SQL)
