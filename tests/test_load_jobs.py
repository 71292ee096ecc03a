"""Batch loads against their expected-result SQL, and the set-based load against file-by-file upserts."""

import pytest
from pyspark.sql import functions as F

from orgweave.operators.upsert import upsert
from orgweave.plans import load_jobs as j
from tests.oracle import assert_same

CASES = [
    (j.upsert_organizations, j.UPSERT_ORGANIZATIONS_SQL),
    (j.upsert_subsidiaries, j.UPSERT_SUBSIDIARIES_SQL),
    (j.upsert_acquisitions, j.UPSERT_ACQUISITIONS_SQL),
    (j.upsert_persons, j.UPSERT_PERSONS_SQL),
    (j.upsert_stints, j.UPSERT_STINTS_SQL),
    (j.written_keys, j.WRITTEN_KEYS_SQL),
    (j.validate_batch, j.VALIDATE_BATCH_SQL),
    (j.recently_changed, j.RECENTLY_CHANGED_SQL),
    (j.person_edges_latest, j.PERSON_EDGES_LATEST_SQL),
    (j.retire_works_at_edges, j.RETIRE_WORKS_AT_EDGES_SQL),
    (j.relink_orphans, j.RELINK_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_file_by_file_upserts_equal_one_pass(spark, small_dir):
    from orgweave.operators.upsert import accepted_records
    from orgweave.sources.tables import load_tables

    records = accepted_records(load_tables(spark, small_dir).companies, ["company_id"])
    files = [r.source_file for r in records.select("source_file", "loaded_at").distinct().orderBy("loaded_at", "source_file").collect()]
    state = spark.createDataFrame([], "company_id bigint, company_name string, headcount bigint, created timestamp, updated timestamp")
    for name in files:
        batch_rows = records.where(F.col("source_file") == name)
        stamp = batch_rows.select("loaded_at").first().loaded_at
        batch = (
            batch_rows.groupBy("company_id")
            .agg(F.max_by(F.struct("company_name", "headcount"), "pos").alias("r"))
            .select("company_id", "r.company_name", "r.headcount")
        )
        state = upsert(state, batch, ["company_id"], ["company_name", "headcount"], F.lit(stamp)).checkpoint()
    assert sorted(state.collect()) == sorted(j.upsert_organizations(spark, small_dir).collect())
