"""Person edges kept in a store and moved forward in time without deriving them anew.

As time passes, an edge changes at most once: WORKS_AT ends after the last end date of the person's jobs
at the company, and EX_EMPLOYEE_OF begins after the first.  These coming changes are stored by month
beside the edges.  To advance the status date, only the months in between are read,
and only what changes is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.edges import EX_EMPLOYEE_OF, WORKS_AT
from orgweave.operators.records import STATUS_FIELDS, as_date_literal, known_companies, restrict_to_known, stints
from orgweave.plans.change_table import ChangeTable
from orgweave.plans.sql_parts import KNOWN_CTE, STINTS_CTE
from orgweave.session import run_dir
from orgweave.sources.tables import load_tables

EDGE = ["type", "src", "dst"]

DEFAULT_FROM = dt.date(2024, 12, 20)
DEFAULT_TO = dt.date(2025, 1, 10)


class EdgeCalendar:
    """Stored edges (type, src, dst) as of a status date, and their coming changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.coming = spark, f"{root}/coming"
        self.table = ChangeTable(spark, f"{root}/edges", EDGE, "changed_on")

    def seed(self, stint_rows: DataFrame, as_of: dt.date) -> None:
        """Stores the edges of ``stint_rows`` (person_id, company_id, end_date) at ``as_of``, and all later changes."""
        ends = stint_rows.groupBy(F.col("person_id").alias("src"), F.col("company_id").alias("dst")).agg(
            F.min("end_date").alias("first"), F.when(F.count_if(F.col("end_date").isNull()) == 0, F.max("end_date")).alias("last")
        )
        works = ends.select(F.lit(WORKS_AT).alias("type"), "src", "dst", F.col("last").alias("on"), F.lit(False).alias("holds"))
        former = ends.where("first IS NOT NULL").select(F.lit(EX_EMPLOYEE_OF).alias("type"), "src", "dst", F.col("first").alias("on"), F.lit(True).alias("holds"))
        edges = works.unionByName(former)
        is_past = F.coalesce(F.col("on") < as_date_literal(as_of), F.lit(False))
        coming = edges.where(~is_past & F.col("on").isNotNull()).withColumn("month", F.date_format("on", "yyyy-MM"))
        coming.hint("rebalance", "month").write.partitionBy("month").parquet(self.coming)
        self.table.seed(edges.where(is_past == F.col("holds")).select(*EDGE, F.lit(True).alias("holds"), F.lit(None).cast("date").alias("changed_on")))

    def advance(self, from_date: dt.date, to_date: dt.date) -> DataFrame:
        """Moves the stored edges from one status date to a later one, and returns what changed: type, src, dst, on, holds."""
        if from_date >= to_date:
            raise ValueError("from_date must be before to_date")
        due = self.spark.read.schema("type string, src bigint, dst bigint, on date, holds boolean, month string").parquet(self.coming)
        due = due.where(F.col("month").between(f"{from_date:%Y-%m}", f"{to_date:%Y-%m}"))
        due = due.where((F.col("on") >= as_date_literal(from_date)) & (F.col("on") < as_date_literal(to_date))).drop("month")
        self.table.append(due.select(*EDGE, "holds", F.col("on").alias("changed_on")))
        return due

    def edges(self) -> DataFrame:
        return self.table.read().where("holds").select(*EDGE)


def edges_as_of_advance(
    spark: SparkSession, data_dir: str, from_date: dt.date = DEFAULT_FROM, to_date: dt.date = DEFAULT_TO, store_dir: str | None = None
) -> DataFrame:
    """Person edges that change when the status date moves from ``from_date`` to ``to_date``.

    The edges at ``from_date`` are stored under ``store_dir`` (a fresh folder by default) and updated there.
    """
    t = load_tables(spark, data_dir)
    calendar = EdgeCalendar(spark, store_dir or run_dir(spark, "edge-calendar"))
    calendar.seed(restrict_to_known(stints(t.employments, STATUS_FIELDS), known_companies(t.companies)), from_date)
    change = F.when(F.col("holds"), "add_ex_employee").otherwise("retire_works_at")
    return calendar.advance(from_date, to_date).select(F.col("src").alias("person_id"), F.col("dst").alias("company_id"), change.alias("change"))


EDGES_AS_OF_ADVANCE_SQL = f"""
WITH {KNOWN_CTE}, {STINTS_CTE},
f AS (
  SELECT person_id, company_id,
         bool_or(NOT coalesce(end_date < DATE '{DEFAULT_FROM.isoformat()}', false)) AS w0,
         bool_or(NOT coalesce(end_date < DATE '{DEFAULT_TO.isoformat()}', false)) AS w1,
         bool_or(coalesce(end_date < DATE '{DEFAULT_FROM.isoformat()}', false)) AS x0,
         bool_or(coalesce(end_date < DATE '{DEFAULT_TO.isoformat()}', false)) AS x1
  FROM stints WHERE company_id IN (SELECT company_id FROM known) GROUP BY person_id, company_id)
SELECT person_id, company_id, 'retire_works_at' AS change FROM f WHERE w0 AND NOT w1
UNION ALL
SELECT person_id, company_id, 'add_ex_employee' FROM f WHERE x1 AND NOT x0
"""
