"""Broken message texts are set aside, and feed tables stored as folders are streamed whole."""

from __future__ import annotations

import pytest

from orgweave.sources.feed import decode_messages
from orgweave.streaming.runner import read_feed_stream

# Made up for the test: deliberately corrupted message values.
VALUES = {
    b'[{"company_id":1}]': None,
    b' [{"company_id":1},{"company_id":2,"x":"a\tb"}] ': None,
    b"[]": None,
    b"[{'company_id':1}]": "not_json",
    b'"[{\\"company_id\\":1}]"': "not_array",
    b'["{\\"company_id\\":1}"]': "not_array",
    b'[{"company_id":1}],[{"company_id":2}]': "not_json",
    b'[{"company_id":1}]]': "not_json",
    b'[{"company_id":1}]] xyz': "not_json",
    b'[{"company_id":NaN}]': "not_json",
    b'[{"company_name":"\xff\xfe"}]': "not_json",
}


def test_broken_values(spark):
    rows = [("companies", bytearray(value)) for value in VALUES]
    got = decode_messages(spark.createDataFrame(rows, "topic string, value binary")).collect()
    assert {bytes(row.value): row.reason for row in got} == VALUES


@pytest.mark.parametrize("parts", [1, 3])
def test_feed_folder(spark, small_dir, tmp_path, parts):
    feed = spark.read.parquet(f"{small_dir}/feed_messages.parquet")
    feed.repartition(parts).write.parquet(f"{tmp_path}/feed_messages.parquet")
    query = (
        read_feed_stream(spark, str(tmp_path)).writeStream.format("memory").queryName(f"feed_{parts}")
        .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table(f"feed_{parts}").count() == feed.count()
