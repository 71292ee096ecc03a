"""People and job analytics against their expected-result SQL."""

import pytest

from orgweave.operators import records


def test_more_records_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 10)
    jobs = spark.range(1000).selectExpr("id AS person_id", "id % 7 AS company_id", "'2019-01-01' AS start_date")
    assert records.stints(jobs, ()).rdd.getNumPartitions() == 101
