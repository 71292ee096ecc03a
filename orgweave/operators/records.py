"""Node state derived from landing records.

* ``company_latest``: each company's last record (its name and headcount).
* ``known_companies``: every company id with a company record.
* ``stints``: every job, keyed by person, employer and parsed start date, with
  the last record of the key giving title and end date, so a re-sent stint
  closes or retitles the stored one.  Two null start dates are the same key.
* ``person_company_status``: per person and employer, whether any stint there is
  open or has ended at a status date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.dates import parse_job_date
from orgweave.functions.order import latest_by

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def company_latest(companies: DataFrame) -> DataFrame:
    """company_id, company_name, headcount, source_file, pos, loaded_at of the last record."""
    return latest_by(
        companies.where(F.col("company_id").isNotNull()),
        ["company_id"],
        ["company_name", "headcount", "source_file", "pos", "loaded_at"],
    )


def company_names(companies: DataFrame) -> DataFrame:
    return company_latest(companies).select("company_id", "company_name")


def known_companies(companies: DataFrame) -> DataFrame:
    """Distinct non-null company ids of the company records."""
    return companies.where(F.col("company_id").isNotNull()).select("company_id").distinct()


def acquisition_pairs(acquisitions: DataFrame) -> DataFrame:
    """Distinct (parent_company_id, acquired_company_id) pairs with both ids present."""
    return (
        acquisitions.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull())
        .select("parent_company_id", "acquired_company_id")
        .distinct()
    )


def valid_employments(employments: DataFrame) -> DataFrame:
    return employments.where(F.col("person_id").isNotNull() & F.col("company_id").isNotNull())


def dealt_by_person(employments: DataFrame) -> DataFrame:
    """Job records with both ids, each person's in one task, over as many tasks as their number asks for."""
    return valid_employments(employments).repartition(record_tasks(employments), "person_id")


STINT_FIELDS = ("employment_title", "start_text", "end_text", "end_date", "loaded_at", "source_file", "pos")


# Job records that one task holds at a time.  They pack well on their way, so a task sized by packed bytes would hold millions.
RECORDS_PER_TASK = 250_000


def record_tasks(employments: DataFrame) -> int:
    """Over how many tasks to deal job records, so that a task's memory doesn't grow with their number."""
    return max(employments.count() // RECORDS_PER_TASK + 1, employments.sparkSession.sparkContext.defaultParallelism)


def stints(employments: DataFrame, fields: tuple[str, ...] = STINT_FIELDS) -> DataFrame:
    """One row per (person_id, company_id, start_date) from the key's last record.

    Columns: person_id, company_id, start_date (DATE) and the requested
    ``fields`` out of employment_title, start_text, end_text, end_date (DATE),
    loaded_at, source_file, pos.  Asking only for what a job uses keeps the
    scan narrow: a title can be long, and fields carried inside the
    aggregation cannot be pruned later.

    Records are hash-partitioned on person_id once; the stint aggregation, any
    later per person-and-employer aggregation and per-person windows reuse that
    partitioning instead of shuffling again.  A person holds a handful of jobs,
    so no partition is hot under this key, while an employer can hold a tenth
    of all rows.
    """
    source = {"employment_title": "employment_title", "start_text": "start_date", "end_text": "end_date",
              "end_date": "end_date", "loaded_at": "loaded_at", "source_file": "source_file", "pos": "pos"}
    carried = sorted({source[f] for f in fields}, key=list(source.values()).index)
    rows = dealt_by_person(employments).withColumn("_start", parse_job_date("start_date"))
    keys = ["person_id", "company_id", "_start"]
    last = latest_by(rows, keys, carried) if carried else rows.select(*keys).distinct()
    out = {
        "employment_title": F.col("employment_title"),
        "start_text": F.col("start_date"),
        "end_text": F.col("end_date"),
        "end_date": parse_job_date("end_date"),
        "loaded_at": F.col("loaded_at"),
        "source_file": F.col("source_file"),
        "pos": F.col("pos"),
    }
    return last.select(
        "person_id",
        "company_id",
        F.col("_start").alias("start_date"),
        *[out[f].alias(f) for f in STINT_FIELDS if f in fields],
    )


# The fields a status decision needs.
STATUS_FIELDS = ("end_date",)


def as_date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def ended(as_of: dt.date | str, end_col: str = "end_date") -> Column:
    """A job has ended when its end date is before the status date; no end means open."""
    return F.coalesce(F.col(end_col) < as_date_literal(as_of), F.lit(False))


def person_company_status(stint_rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """person_id, company_id, has_open, has_ended over the stints of each pair."""
    is_ended = ended(as_of)
    return stint_rows.groupBy("person_id", "company_id").agg(
        F.bool_or(~is_ended).alias("has_open"),
        F.bool_or(is_ended).alias("has_ended"),
    )


def restrict_to_known(df: DataFrame, known: DataFrame, column: str = "company_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` is a known company (a semi join)."""
    keys = known.select(F.col("company_id").alias(column)) if column != "company_id" else known
    return df.join(keys, column, "left_semi")
