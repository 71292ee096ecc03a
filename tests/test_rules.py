"""The shared rules on small hand-made rows, odd cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orgweave.functions.dates import is_bad_date, parse_job_date
from orgweave.operators.edges import graph_edges
from orgweave.operators.records import ended, person_company_status, stints
from orgweave.operators.upsert import apply_file_batches, upsert
from orgweave.plans.load_jobs import changed_within

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
EMP = (
    "company_id bigint, person_id bigint, employment_title string, start_date string, end_date string, "
    "source_file string, pos int, loaded_at timestamp"
)
COMP = "company_id bigint, company_name string, headcount bigint, source_file string, pos int, loaded_at timestamp"
ACQ = "parent_company_id bigint, acquired_company_id bigint, merged_into_parent_company boolean, source_file string, pos int, loaded_at timestamp"


@pytest.mark.parametrize(
    "text,want",
    [
        ("2019-02-03", dt.date(2019, 2, 3)),
        ("2019-02-03 00:00:00", dt.date(2019, 2, 3)),
        ("2019-02-03T00:00:00", dt.date(2019, 2, 3)),
        (" 2018-03-01 00:00:00", dt.date(2018, 3, 1)),
        ("2015-6-1", dt.date(2015, 6, 1)),
        ("2019-02-30", None),
        ("01/05/2012", None),
        ("unknown", None),
        ("n/a", None),
        ("", None),
        ("2019", None),
        ("2019-02", None),
        ("2019-02-03 later", None),
        (None, None),
    ],
)
def test_job_date_forms(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_job_date("t").alias("d"), is_bad_date("t").alias("bad")
    ).first()
    assert row.d == want
    assert row.bad == (text is not None and want is None)


def test_stint_identity_and_last_record(spark):
    rows = [
        # Two records with no start date are one stint; the later file wins.
        (1, 10, "Analyst", None, None, "f1", 0, T0),
        (1, 10, "Senior Analyst", "unknown", "2020-01-01", "f2", 5, T0 + dt.timedelta(days=1)),
        # A stint sent open and later again with an end date is closed.
        (1, 11, "Engineer", "2010-01-01", None, "f1", 1, T0),
        (1, 11, "Engineer", "2010-01-01 00:00:00", "2012-01-01", "f3", 0, T0 + dt.timedelta(days=2)),
        # Within one file the later position wins, whatever the row order.
        (2, 12, "Lead", "2000-01-01", "2001-01-01", "f1", 9, T0),
        (2, 12, "Head", "2000-01-01", None, "f1", 3, T0),
        # Identical repeated rows are one record.
        (2, 13, "Clerk", "2001-01-01", None, "f1", 4, T0),
        (2, 13, "Clerk", "2001-01-01", None, "f1", 4, T0),
        # Null keys are ignored.
        (None, 14, "Ghost", "2001-01-01", None, "f1", 6, T0),
    ]
    got = {
        (r.company_id, r.person_id, r.start_date): (r.employment_title, r.end_date)
        for r in stints(spark.createDataFrame(rows, EMP)).collect()
    }
    assert got == {
        (1, 10, None): ("Senior Analyst", dt.date(2020, 1, 1)),
        (1, 11, dt.date(2010, 1, 1)): ("Engineer", dt.date(2012, 1, 1)),
        (2, 12, dt.date(2000, 1, 1)): ("Lead", dt.date(2001, 1, 1)),
        (2, 13, dt.date(2001, 1, 1)): ("Clerk", None),
    }


def test_end_date_boundary_and_future_start(spark):
    as_of = dt.date(2025, 1, 1)
    rows = spark.createDataFrame(
        [(dt.date(2025, 1, 1),), (dt.date(2024, 12, 31),), (None,)], "end_date date"
    ).select("end_date", ended(as_of).alias("ended"))
    assert {r.end_date: r.ended for r in rows.collect()} == {
        dt.date(2025, 1, 1): False,
        dt.date(2024, 12, 31): True,
        None: False,
    }


def test_edges_rehire_two_jobs_unknown_employer(spark):
    companies = spark.createDataFrame([(1, "A", 5, "c", 0, T0), (2, "B", 5, "c", 1, T0)], COMP)
    acquisitions = spark.createDataFrame(
        [(1, 2, True, "a", 0, T0), (9, 2, False, "a", 1, T0), (1, 1, None, "a", 2, T0)], ACQ
    )
    employments = spark.createDataFrame(
        [
            (1, 100, "x", "2001-01-01", "2002-01-01", "e", 0, T0),  # left company 1 ...
            (1, 100, "x", "2010-01-01", None, "e", 1, T0),  # ... and came back
            (2, 100, "y", "2011-01-01", None, "e", 2, T0),  # a second open job
            (3, 100, "z", "2012-01-01", None, "e", 3, T0),  # employer 3 is unknown
            (2, 101, "w", "1990-01-01", "1991-01-01", "e", 4, T0),
            (2, 101, "w", "1992-01-01", "1993-01-01", "e", 5, T0),
            (2, 101, "w", "1994-01-01", "1995-01-01", "e", 6, T0),
        ],
        EMP,
    )
    got = {(r.type, r.src, r.dst) for r in graph_edges(companies, acquisitions, employments, "2025-01-01").collect()}
    assert got == {
        ("ACQUIRED", 1, 2),
        ("ACQUIRED", 1, 1),
        ("WORKS_AT", 100, 1),
        ("EX_EMPLOYEE_OF", 100, 1),
        ("WORKS_AT", 100, 2),
        ("EX_EMPLOYEE_OF", 101, 2),
    }


def test_upsert_null_clears_and_stamps(spark):
    state = spark.createDataFrame(
        [(1, "A", 10, T0, None), (2, "B", 20, T0, None)],
        "company_id bigint, company_name string, headcount bigint, created timestamp, updated timestamp",
    )
    batch = spark.createDataFrame([(1, "A", None), (3, "C", 30)], "company_id bigint, company_name string, headcount bigint")
    stamp = T0 + dt.timedelta(hours=1)
    got = {r.company_id: tuple(r)[1:] for r in upsert(state, batch, ["company_id"], ["company_name", "headcount"], F.lit(stamp)).collect()}
    assert got == {
        1: ("A", None, T0, stamp),
        2: ("B", 20, T0, None),
        3: ("C", 30, stamp, None),
    }


def test_upsert_matches_null_start_dates(spark):
    schema = "person_id bigint, company_id bigint, start_date date, end_date date"
    state = spark.createDataFrame([(1, 2, None, None)], schema).withColumn("created", F.lit(T0)).withColumn(
        "updated", F.lit(None).cast("timestamp")
    )
    batch = spark.createDataFrame([(1, 2, None, dt.date(2020, 1, 1))], schema)
    out = upsert(state, batch, ["person_id", "company_id", "start_date"], ["end_date"], F.lit(T0)).collect()
    assert len(out) == 1 and out[0].end_date == dt.date(2020, 1, 1)


def test_file_batches_reject_files_with_null_keys(spark):
    rows = spark.createDataFrame(
        [
            (1, "A", 1, "f1", 0, T0),
            (2, "B", 2, "f2", 0, T0 + dt.timedelta(days=1)),
            (None, "bad", 3, "f2", 1, T0 + dt.timedelta(days=1)),
            (1, "A2", None, "f3", 0, T0 + dt.timedelta(days=2)),
        ],
        COMP,
    )
    got = {r.company_id: tuple(r)[1:] for r in apply_file_batches(rows, ["company_id"], ["company_name", "headcount"]).collect()}
    assert got == {1: ("A2", None, T0, T0 + dt.timedelta(days=2))}


def test_recent_minutes_truncate(spark):
    now = dt.datetime(2024, 6, 1, 12, 0, 0)
    nodes = spark.createDataFrame(
        [
            ("Organization", 1, now - dt.timedelta(minutes=15, seconds=59), None),
            ("Organization", 2, now - dt.timedelta(minutes=16), None),
            ("Person", 3, now - dt.timedelta(days=3), now - dt.timedelta(minutes=1)),
            ("Person", 4, now + dt.timedelta(minutes=30), None),
        ],
        "label string, id bigint, created timestamp, updated timestamp",
    )
    assert {r.id for r in changed_within(nodes, now, 15).collect()} == {1, 3, 4}


def test_person_status_flags(spark):
    s = spark.createDataFrame(
        [(1, 2, dt.date(2024, 1, 1)), (1, 2, None), (1, 3, dt.date(2000, 1, 1))], "person_id bigint, company_id bigint, end_date date"
    )
    got = {(r.person_id, r.company_id): (r.has_open, r.has_ended) for r in person_company_status(s, "2025-01-01").collect()}
    assert got == {(1, 2): (True, True), (1, 3): (False, True)}
