"""What the change feed did to the graph: for each pair of ends, its edges before and after the feed side by side.

All records of a person meet in one task, where both states of each job follow from them.  So the two graphs are never
stored or compared as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.functions.dates import parse_job_date
from orgweave.functions.order import ARRIVAL_COLUMNS
from orgweave.operators.edges import ACQUIRED, EX_EMPLOYEE_OF, WORKS_AT
from orgweave.operators.records import DEFAULT_AS_OF, acquisition_pairs, ended, known_companies, record_tasks, valid_employments
from orgweave.plans.sql_parts import KNOWN_CTE, PAIRS_CTE, STINTS_CTE, status_cte
from orgweave.session import shared_dir
from orgweave.sources.entities import ACQUISITIONS, COMPANIES, PERSONS
from orgweave.sources.feed import decode_messages, deliveries, feed_order, message_records, typed_changes
from orgweave.sources.tables import load_tables, read_table
from orgweave.streaming.graph import STINT_KEYS

PAIR = ["person_id", "company_id"]


def feed_graph_diff(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every edge that the feed added to the graph of the landing records, or removed from it."""
    shared_dir(spark)
    t = load_tables(spark, data_dir)
    records = message_records(decode_messages(deliveries(read_table(spark, data_dir, "feed_messages")))).drop("v").checkpoint()
    records = records.withColumn("v", F.try_parse_json("record"))
    known = known_companies(t.companies)
    arrived = typed_changes(records, COMPANIES).where("applicable").select("company_id").distinct().join(known, "company_id", "left_anti").checkpoint()
    known_after = known.unionByName(arrived)

    landed = acquisition_pairs(t.acquisitions)
    fed = typed_changes(records, ACQUISITIONS).where("applicable").select(*ACQUISITIONS.keys).distinct()
    parent = F.col("company_id").alias("parent_company_id")
    acquired = landed.join(arrived.select(parent), "parent_company_id", "left_semi").unionByName(
        fed.join(landed, list(ACQUISITIONS.keys), "left_anti").join(known_after.select(parent), "parent_company_id", "left_semi")
    ).distinct()

    # Job records travel once, to the other records of their person; what remains of a pair is two ids and a few flags.
    columns = [*PAIR, "start_date", "end_date"]
    changes = typed_changes(records, PERSONS).where("applicable").select(*columns, feed_order().alias("fed"))
    jobs = valid_employments(t.employments).select(*columns, F.struct(*ARRIVAL_COLUMNS).alias("landed"))
    rows = jobs.unionByName(changes, allowMissingColumns=True).repartition(record_tasks(t.employments), "person_id")
    rows = rows.withColumns({"start_date": parse_job_date("start_date"), "end_date": parse_job_date("end_date")})
    stints = rows.groupBy(*STINT_KEYS).agg(
        F.max_by(F.struct("end_date"), "landed").alias("before"), F.max_by(F.struct("end_date"), "fed").alias("fed")
    ).withColumn("after", F.coalesce("fed", "before"))

    def holds(stint: str, has_ended: bool) -> Column:
        over = ended(as_of, f"{stint}.end_date")
        return F.bool_or(F.col(stint).isNotNull() & (over if has_ended else ~over))

    edges = {WORKS_AT: False, EX_EMPLOYEE_OF: True}
    flags = {f"{when}_{type}": holds(when, has_ended) for type, has_ended in edges.items() for when in ("before", "after")}
    pairs = stints.groupBy(*PAIR).agg(*(flag.alias(name) for name, flag in flags.items()))
    companies = known.withColumn("known", F.lit(True)).unionByName(arrived.withColumn("known", F.lit(False)))
    both = [
        F.struct(F.lit(type).alias("type"), (F.col("known") & F.col(f"before_{type}")).alias("before"), F.col(f"after_{type}").alias("after"))
        for type in edges
    ]
    changed = pairs.join(companies, "company_id").select(F.col("person_id").alias("src"), F.col("company_id").alias("dst"), F.inline(F.array(*both))).where("before <> after")
    return acquired.select(
        F.lit(ACQUIRED).alias("type"), F.col("parent_company_id").alias("src"), F.col("acquired_company_id").alias("dst"), F.lit("added").alias("change")
    ).unionByName(changed.select("type", "src", "dst", F.when(F.col("after"), "added").otherwise("removed").alias("change")))


GRAPH_BEFORE_FEED_SQL = f"""
WITH {KNOWN_CTE}, {PAIRS_CTE}, {STINTS_CTE}, {status_cte(DEFAULT_AS_OF.isoformat())}
SELECT 'ACQUIRED' AS type, parent_company_id AS src, acquired_company_id AS dst FROM pairs
WHERE parent_company_id IN (SELECT company_id FROM known)
UNION ALL SELECT 'WORKS_AT', person_id, company_id FROM status WHERE has_open
UNION ALL SELECT 'EX_EMPLOYEE_OF', person_id, company_id FROM status WHERE has_ended
"""


def feed_graph_diff_sql(graph_after_feed: str) -> str:
    """The difference of two full graphs, given the statement of the one after the feed."""
    return f"""
WITH before AS ({GRAPH_BEFORE_FEED_SQL}), after AS ({graph_after_feed})
SELECT *, 'added' AS change FROM (SELECT type, src, dst FROM after EXCEPT SELECT type, src, dst FROM before)
UNION ALL SELECT *, 'removed' FROM (SELECT type, src, dst FROM before EXCEPT SELECT type, src, dst FROM after)
"""
