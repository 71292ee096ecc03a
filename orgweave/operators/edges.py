"""Edge derivation.

The edge set is a function of the stored records and a status date, never of
how the input was split into batches:

* ACQUIRED (Organization -> Subsidiary): one per recorded acquisition pair
  whose parent is a known company.  Pairs are never dropped by a resale.
* WORKS_AT (Person -> Organization): a known employer where the person holds a
  stint that has not ended.
* EX_EMPLOYEE_OF (Person -> Organization): a known employer where the person
  holds a stint that has ended.  A rehire has both edges to one company.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.records import (
    acquisition_pairs,
    known_companies,
    person_company_status,
    restrict_to_known,
    STATUS_FIELDS,
    stints,
)

ACQUIRED = "ACQUIRED"
WORKS_AT = "WORKS_AT"
EX_EMPLOYEE_OF = "EX_EMPLOYEE_OF"


def acquired_edges(acquisitions: DataFrame, known: DataFrame) -> DataFrame:
    """src (parent), dst (acquired) for pairs whose parent is known."""
    pairs = restrict_to_known(acquisition_pairs(acquisitions), known, "parent_company_id")
    return pairs.select(F.col("parent_company_id").alias("src"), F.col("acquired_company_id").alias("dst"))


def known_person_status(stint_rows: DataFrame, known: DataFrame, as_of: dt.date | str) -> DataFrame:
    """person_id, company_id, has_open, has_ended for known employers only."""
    return restrict_to_known(person_company_status(stint_rows, as_of), known)


def person_edges(status: DataFrame) -> DataFrame:
    """type, src (person), dst (company) from a person-company status table."""
    works = status.where("has_open").select(F.lit(WORKS_AT).alias("type"), "person_id", "company_id")
    former = status.where("has_ended").select(F.lit(EX_EMPLOYEE_OF).alias("type"), "person_id", "company_id")
    return works.unionByName(former).select("type", F.col("person_id").alias("src"), F.col("company_id").alias("dst"))


def graph_edges(companies: DataFrame, acquisitions: DataFrame, employments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """type, src, dst: the full edge set of the graph at ``as_of``."""
    known = known_companies(companies)
    acquired = acquired_edges(acquisitions, known).select(F.lit(ACQUIRED).alias("type"), "src", "dst")
    status = known_person_status(stints(employments, STATUS_FIELDS), known, as_of)
    return acquired.unionByName(person_edges(status))


def with_endpoint_labels(edges: DataFrame) -> DataFrame:
    """Adds src_label and dst_label from the edge type."""
    src_label = F.when(F.col("type") == ACQUIRED, F.lit("Organization")).otherwise(F.lit("Person"))
    dst_label = F.when(F.col("type") == ACQUIRED, F.lit("Subsidiary")).otherwise(F.lit("Organization"))
    return edges.select("type", src_label.alias("src_label"), "src", dst_label.alias("dst_label"), "dst")
