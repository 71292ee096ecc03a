"""Properties of the loads on small random inputs, generated for the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orgweave.functions.clock import epoch_millis
from orgweave.operators.upsert import accepted_records, apply_file_batches, upsert

T0 = dt.datetime(2024, 1, 1)
COMP = "company_id bigint, company_name string, headcount bigint, source_file string, pos int, loaded_at timestamp"

record = st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.sampled_from(["A", "b|c", "d\te", "Ünï", ""])),
    st.one_of(st.none(), st.integers(-5, 50)),
)
files = st.lists(st.lists(record, min_size=1, max_size=4), min_size=1, max_size=4)


def _rows(batches):
    rows = []
    for f, recs in enumerate(batches):
        for pos, (cid, name, hc) in enumerate(recs):
            rows.append((cid, name, hc, f"f{f}", pos, T0 + dt.timedelta(days=f)))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=files)
def test_file_by_file_equals_one_pass(spark, batches):
    records = spark.createDataFrame(_rows(batches), COMP)
    one_pass = sorted(apply_file_batches(records, ["company_id"], ["company_name", "headcount"]).collect())

    state = spark.createDataFrame([], "company_id bigint, company_name string, headcount bigint, created timestamp, updated timestamp")
    applied = accepted_records(records, ["company_id"])
    accepted = {r.source_file for r in applied.select("source_file").distinct().collect()}
    for f in range(len(batches)):
        name = f"f{f}"
        if name not in accepted:
            continue
        batch = (
            applied.where(F.col("source_file") == name)
            .groupBy("company_id")
            .agg(F.max_by(F.struct("company_name", "headcount"), "pos").alias("r"))
            .select("company_id", "r.company_name", "r.headcount")
        )
        state = upsert(state, batch, ["company_id"], ["company_name", "headcount"], F.lit(T0 + dt.timedelta(days=f)))
    assert sorted(state.collect()) == one_pass


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=files)
def test_replaying_a_batch_changes_only_updated(spark, batches):
    records = spark.createDataFrame(_rows(batches), COMP).where(F.col("company_id").isNotNull())
    batch = records.groupBy("company_id").agg(F.max_by(F.struct("company_name", "headcount"), "pos").alias("r")).select(
        "company_id", "r.company_name", "r.headcount"
    )
    empty = spark.createDataFrame([], "company_id bigint, company_name string, headcount bigint, created timestamp, updated timestamp")
    first = upsert(empty, batch, ["company_id"], ["company_name", "headcount"], F.lit(T0))
    again = upsert(first, batch, ["company_id"], ["company_name", "headcount"], F.lit(T0 + dt.timedelta(hours=1)))
    a = {r.company_id: (r.company_name, r.headcount, r.created) for r in first.collect()}
    b = {r.company_id: (r.company_name, r.headcount, r.created) for r in again.collect()}
    assert a == b
    assert all(r.updated == T0 + dt.timedelta(hours=1) for r in again.collect())


def test_epoch_millis(spark):
    row = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 1, 500000),)], "t timestamp").select(epoch_millis(F.col("t")).alias("m")).first()
    assert row.m == 1500
