"""Jobs that derive and query the graph's edges at a status date.

Every job reads the landing record tables of ``data_dir`` and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.edges import acquired_edges as derive_acquired_edges
from orgweave.operators.edges import graph_edges, known_person_status, with_endpoint_labels
from orgweave.operators.records import (
    DEFAULT_AS_OF,
    acquisition_pairs,
    ended,
    known_companies,
    person_company_status,
    restrict_to_known,
    STATUS_FIELDS,
    stints,
)
from orgweave.plans.sql_parts import KNOWN_CTE, PAIRS_CTE, STINTS_CTE, status_cte
from orgweave.sources.tables import load_tables

AS_OF_SQL = DEFAULT_AS_OF.isoformat()


def acquired_alumni_at_acquirer(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For every acquisition, the people who left the acquired company and now work at its acquirer.

    Both companies must be known.  The person needs an ended stint at the
    acquired company and a stint at the parent that has not ended at ``as_of``.
    """
    t = load_tables(spark, data_dir)
    known = known_companies(t.companies)
    pairs = restrict_to_known(
        restrict_to_known(acquisition_pairs(t.acquisitions), known, "parent_company_id"),
        known,
        "acquired_company_id",
    )
    status = person_company_status(stints(t.employments, STATUS_FIELDS), as_of)
    former = status.where("has_ended").select("person_id", F.col("company_id").alias("acquired_company_id"))
    current = status.where("has_open").select("person_id", F.col("company_id").alias("parent_company_id"))
    return (
        pairs.join(former, "acquired_company_id")
        .join(current, ["parent_company_id", "person_id"])
        .select("parent_company_id", "acquired_company_id", "person_id")
    )


ACQUIRED_ALUMNI_AT_ACQUIRER_SQL = f"""
WITH {KNOWN_CTE}, {PAIRS_CTE}, {STINTS_CTE}, {status_cte(AS_OF_SQL)}
SELECT DISTINCT p.parent_company_id, p.acquired_company_id, x.person_id
FROM pairs p
JOIN known kp ON kp.company_id = p.parent_company_id
JOIN known ka ON ka.company_id = p.acquired_company_id
JOIN status x ON x.company_id = p.acquired_company_id AND x.has_ended
JOIN status w ON w.company_id = p.parent_company_id AND w.person_id = x.person_id AND w.has_open
"""


def employment_status(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For every stint, its parsed end date and whether the job has ended at ``as_of``.

    Start dates are never consulted, so a job starting in the future is current.
    """
    t = load_tables(spark, data_dir)
    return stints(t.employments, STATUS_FIELDS).select(
        "person_id", "company_id", "start_date", "end_date", ended(as_of).alias("ended")
    )


EMPLOYMENT_STATUS_SQL = f"""
WITH {STINTS_CTE}
SELECT person_id, company_id, start_date, end_date,
       coalesce(end_date < DATE '{AS_OF_SQL}', false) AS ended
FROM stints
"""


def acquired_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ACQUIRED edge per recorded acquisition pair whose parent is a known company."""
    t = load_tables(spark, data_dir)
    return derive_acquired_edges(t.acquisitions, known_companies(t.companies))


ACQUIRED_EDGES_SQL = f"""
WITH {KNOWN_CTE}, {PAIRS_CTE}
SELECT p.parent_company_id AS src, p.acquired_company_id AS dst
FROM pairs p JOIN known k ON k.company_id = p.parent_company_id
"""


def _status(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    t = load_tables(spark, data_dir)
    return known_person_status(stints(t.employments, STATUS_FIELDS), known_companies(t.companies), as_of)


def works_at_edges(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One WORKS_AT edge per person and known employer with a stint that has not ended."""
    return _status(spark, data_dir, as_of).where("has_open").select("person_id", "company_id")


WORKS_AT_EDGES_SQL = f"""
WITH {KNOWN_CTE}, {STINTS_CTE}, {status_cte(AS_OF_SQL)}
SELECT person_id, company_id FROM status WHERE has_open
"""


def ex_employee_edges(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One EX_EMPLOYEE_OF edge per person and known employer with an ended stint."""
    return _status(spark, data_dir, as_of).where("has_ended").select("person_id", "company_id")


EX_EMPLOYEE_EDGES_SQL = f"""
WITH {KNOWN_CTE}, {STINTS_CTE}, {status_cte(AS_OF_SQL)}
SELECT person_id, company_id FROM status WHERE has_ended
"""


def edge_view(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All three edge kinds as one relation, with the endpoint labels of each type."""
    t = load_tables(spark, data_dir)
    return with_endpoint_labels(graph_edges(t.companies, t.acquisitions, t.employments, as_of))


EDGE_VIEW_SQL = f"""
WITH {KNOWN_CTE}, {PAIRS_CTE}, {STINTS_CTE}, {status_cte(AS_OF_SQL)}
SELECT 'ACQUIRED' AS type, 'Organization' AS src_label, p.parent_company_id AS src,
       'Subsidiary' AS dst_label, p.acquired_company_id AS dst
FROM pairs p JOIN known k ON k.company_id = p.parent_company_id
UNION ALL
SELECT 'WORKS_AT', 'Person', person_id, 'Organization', company_id FROM status WHERE has_open
UNION ALL
SELECT 'EX_EMPLOYEE_OF', 'Person', person_id, 'Organization', company_id FROM status WHERE has_ended
"""
