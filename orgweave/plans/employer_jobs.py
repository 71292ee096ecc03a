"""Jobs that compare employers: by the people who move between them, the people they share, and how their staff develops.

Everything is counted per person first, since a person holds a handful of jobs while one employer may hold a tenth of all rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.operators.records import (
    DEFAULT_AS_OF,
    STATUS_FIELDS,
    as_date_literal,
    known_companies,
    record_tasks,
    restrict_to_known,
    stints,
    valid_employments,
)
from orgweave.plans.people_jobs import talent_flows
from orgweave.plans.sql_parts import KNOWN_CTE, STINTS_CTE
from orgweave.session import shared_dir
from orgweave.sources.tables import load_tables

AS_OF_SQL = DEFAULT_AS_OF.isoformat()

DAMPING = 0.85
TOLERANCE = 0.001

# So many rounds of scores are combined into better ones.
COMBINED_ROUNDS = 3

# Flows that one task holds.
FLOWS_PER_TASK = 1_000_000


def _combined(companies: DataFrame) -> DataFrame:
    """``companies`` with the mix of their latest scores that the next round would change least.

    Changes of a round are linear in its scores, so those of a mix are known beforehand.  The latest scores stay if
    no mix is better, so that rounds always come to an end.
    """
    scores = [F.col("scores")[i] for i in range(COMBINED_ROUNDS + 1)]
    changes = [after - before for before, after in zip(scores, scores[1:])]
    products = companies.agg(*(F.sum(one * two) for one in changes for two in changes)).first()
    products = np.array(products, float).reshape(COMBINED_ROUNDS, COMBINED_ROUNDS)
    products = products / np.trace(products) + 1e-12 * np.eye(COMBINED_ROUNDS)
    shares = np.linalg.solve(products, np.ones(COMBINED_ROUNDS))
    shares = [float(share) for share in shares / shares.sum()]

    def mix(columns: list[Column]) -> Column:
        return reduce(add, (share * column for share, column in zip(shares, columns)))

    mixed, latest = companies.agg(F.sum(F.abs(mix(changes))), F.sum(F.abs(changes[-1]))).first()
    return companies.withColumn("scores", F.array(mix(scores[1:]) if mixed < latest else scores[-1]))


def rank_by_moves(flows: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """company_id and score, where a company passes its score on along its outgoing ``flows`` (from_company_id, to_company_id, moves).

    The scores average 1.  A company that nobody leaves passes its score on to all companies alike, which one sum does for all of
    them together.

    Rounds end once no score changes by more than ``tolerance`` times the share that every company gets anyway.
    What is still missing then is that change, passed on for ever, and the score itself is that
    share, passed on for ever; so every score is within ``tolerance`` of its final value, in proportion.

    Flows are dealt and sorted by the company that people leave once, for all rounds; a round sends scores only.
    """
    spark = flows.sparkSession
    shared_dir(spark)
    flows = flows.select("from_company_id", "to_company_id", "moves").checkpoint()
    leaving = flows.groupBy(F.col("from_company_id").alias("company_id")).agg(F.sum("moves").alias("leaving"))
    companies = flows.select(F.col("from_company_id").alias("company_id")).union(flows.select("to_company_id")).distinct().join(leaving, "company_id", "left")
    companies = companies.withColumn("scores", F.array(F.lit(1.0))).checkpoint()
    count, rounds = companies.count(), 0
    tasks = max(flows.count() // FLOWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)
    dealt = flows.repartition(tasks, "from_company_id").sortWithinPartitions("from_company_id").persist()
    score = F.element_at("scores", -1)
    while count:
        stuck = companies.where("leaving IS NULL").agg(F.sum(score)).first()[0] or 0.0
        base = 1 - DAMPING + DAMPING * stuck / count
        passed = companies.where("leaving IS NOT NULL").select(F.col("company_id").alias("from_company_id"), (score / F.col("leaving")).alias("share"))
        received = dealt.join(passed.hint("merge"), "from_company_id").groupBy(F.col("to_company_id").alias("company_id")).agg(
            F.sum(F.col("share") * F.col("moves")).alias("received")
        )
        new = F.lit(base) + DAMPING * F.coalesce("received", F.lit(0.0))
        companies = companies.join(received.hint("merge"), "company_id", "left").select("company_id", "leaving", F.concat("scores", F.array(new)).alias("scores")).checkpoint()
        if companies.agg(F.max(F.abs(score - F.element_at("scores", -2)))).first()[0] <= tolerance * (1 - DAMPING):
            break
        rounds += 1
        if rounds % COMBINED_ROUNDS == 0:
            companies = _combined(companies)
    dealt.unpersist()
    return companies.select("company_id", score.alias("score"))


def employer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers scored by who joins them: high where people come from high-scoring employers."""
    return rank_by_moves(talent_flows(spark, data_dir))


def similar_employers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each known company the ``k`` companies whose past and present staff overlaps most with its own.

    Companies meet through the people they share, so only pairs with somebody in common ever arise.  Every
    step is dealt over as many tasks as there are job records for, so that a task's memory doesn't grow with the table.
    """
    t = load_tables(spark, data_dir)
    known = known_companies(t.companies)
    tasks = record_tasks(t.employments)
    staff = valid_employments(t.employments).select("person_id", "company_id").repartition(tasks, "person_id").distinct()
    # Only known companies have a size, so pairs with others end where sizes are joined.
    sizes = restrict_to_known(staff.groupBy("company_id").agg(F.count("*").alias("people")), known)
    jobs = staff.groupBy("person_id").agg(F.sort_array(F.collect_list("company_id")).alias("companies")).where(F.size("companies") > 1)
    pairs = jobs.select("companies", F.posexplode("companies").alias("place", "one")).select(
        "one", F.explode(F.expr("slice(companies, place + 2, size(companies))")).alias("two")
    )
    shared = pairs.repartition(tasks, "one", "two").groupBy("one", "two").agg(F.count("*").alias("shared"))
    one, two = (sizes.select(F.col("company_id").alias(name), F.col("people").alias(f"people_{name}")) for name in ("one", "two"))
    compared = shared.repartition(tasks, "one").join(one, "one").repartition(tasks, "two").join(two, "two").withColumn(
        "similarity", F.col("shared") / (F.col("people_one") + F.col("people_two") - F.col("shared"))
    )
    both = compared.select(F.col("one").alias("company_id"), F.col("two").alias("related_id"), "shared", "similarity").unionByName(
        compared.select(F.col("two").alias("company_id"), F.col("one").alias("related_id"), "shared", "similarity")
    )
    best = Window.partitionBy("company_id").orderBy(F.desc("similarity"), F.desc("shared"), "related_id")
    return both.repartition(tasks, "company_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("company_id", "related_id", "rank", "shared", "similarity")


SIMILAR_EMPLOYERS_SQL = f"""
WITH {KNOWN_CTE},
staff AS (
  SELECT DISTINCT person_id, company_id FROM employment_records
  WHERE person_id IS NOT NULL AND company_id IN (SELECT company_id FROM known)),
sizes AS (SELECT company_id, count(*) AS people FROM staff GROUP BY company_id),
shared AS (
  SELECT a.company_id, b.company_id AS related_id, count(*) AS shared
  FROM staff a JOIN staff b ON a.person_id = b.person_id AND a.company_id <> b.company_id GROUP BY a.company_id, b.company_id),
compared AS (
  SELECT s.*, s.shared / (a.people + b.people - s.shared) AS similarity
  FROM shared s JOIN sizes a ON a.company_id = s.company_id JOIN sizes b ON b.company_id = s.related_id)
SELECT company_id, related_id, CAST(rank AS INTEGER) AS rank, shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY similarity DESC, shared DESC, related_id) AS rank FROM compared)
WHERE rank <= 10
"""


def employer_headcount_history(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open jobs at each known employer on the first of every month, from its first staffed month to its last, up to ``as_of``.

    A job counts +1 in its first month and -1 after its last, so it is never spread out over its months; a
    running sum over an employer's changes gives the level, which holds until the next change.
    """
    t = load_tables(spark, data_dir)
    month = F.trunc("start_date", "month")
    first = F.when(month == F.col("start_date"), month).otherwise(F.add_months(month, 1))
    last = F.trunc(F.least(F.coalesce("end_date", as_date_literal(as_of)), as_date_literal(as_of)), "month")
    staffed = stints(t.employments, STATUS_FIELDS).where("start_date IS NOT NULL").select("company_id", first.alias("first"), last.alias("last")).where("first <= last")
    ends = F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("change")), F.struct(F.add_months("last", 1).alias("month"), F.lit(-1).alias("change")))
    changes = staffed.select("company_id", F.inline(ends)).groupBy("company_id", "month").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("company_id").orderBy("month")
    levels = restrict_to_known(changes, known_companies(t.companies)).select(
        "company_id", "month", F.sum("change").over(in_order).alias("open_stints"), F.lead("month").over(in_order).alias("next")
    )
    months = F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))
    return levels.where("next IS NOT NULL").select("company_id", F.explode(months).alias("month"), "open_stints")


EMPLOYER_HEADCOUNT_HISTORY_SQL = f"""
WITH {KNOWN_CTE}, {STINTS_CTE},
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '1980-01-01', TIMESTAMP '{AS_OF_SQL}', INTERVAL 1 MONTH)) AS DATE) AS month),
counts AS (
  SELECT s.company_id, m.month, count(*) AS n FROM stints s JOIN months m ON s.start_date <= m.month AND (s.end_date IS NULL OR s.end_date >= m.month)
  WHERE s.company_id IN (SELECT company_id FROM known) GROUP BY s.company_id, m.month),
spans AS (SELECT company_id, min(month) AS first, max(month) AS last FROM counts GROUP BY company_id)
SELECT s.company_id, m.month, coalesce(c.n, 0) AS open_stints
FROM spans s JOIN months m ON m.month BETWEEN s.first AND s.last LEFT JOIN counts c ON c.company_id = s.company_id AND c.month = m.month
"""


def _anniversaries(until: Column) -> Column:
    """How many anniversaries of the start date lie no later than ``until``."""
    years = F.year(until) - F.year("start_date")
    return years - (F.add_months("start_date", 12 * years) > until).cast("int")


def employer_retention(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For each known employer and number of years, how many of those hired at least so long before ``as_of`` stayed that long.

    Jobs are first counted by how many anniversaries have passed and how many were reached in the job.
    """
    t = load_tables(spark, data_dir)
    passed = _anniversaries(as_date_literal(as_of))
    reached = F.least(passed, F.coalesce(_anniversaries(F.col("end_date")), passed))
    jobs = stints(t.employments, STATUS_FIELDS).where("start_date IS NOT NULL AND coalesce(end_date >= start_date, true)")
    counted = jobs.groupBy("company_id", passed.alias("passed"), reached.alias("reached")).agg(F.count("*").alias("n")).where("passed > 0")
    # Dealt by company before years are listed, so that the longer list isn't sent.
    dealt = restrict_to_known(counted, known_companies(t.companies)).repartition(record_tasks(t.employments), "company_id")
    by_year = dealt.withColumn("years", F.explode(F.sequence(F.lit(1), "passed")))
    counts = by_year.groupBy("company_id", "years").agg(
        F.sum("n").alias("started"), F.sum(F.when(F.col("years") <= F.col("reached"), F.col("n")).otherwise(0)).alias("stayed")
    )
    return counts.select("company_id", "years", "started", "stayed", (F.col("stayed") / F.col("started")).alias("retention"))


EMPLOYER_RETENTION_SQL = f"""
WITH {KNOWN_CTE}, {STINTS_CTE},
dates AS (
  SELECT company_id, end_date, n AS years, CAST(start_date + to_years(CAST(n AS INTEGER)) AS DATE) AS day
  FROM stints, (SELECT unnest(generate_series(1, 150)) AS n)
  WHERE company_id IN (SELECT company_id FROM known) AND start_date IS NOT NULL AND coalesce(end_date >= start_date, true)),
counts AS (
  SELECT company_id, CAST(years AS INTEGER) AS years, count(*) AS started, count(*) FILTER (WHERE end_date IS NULL OR end_date >= day) AS stayed
  FROM dates WHERE day <= DATE '{AS_OF_SQL}' GROUP BY company_id, years)
SELECT company_id, years, started, stayed, stayed / started AS retention FROM counts
"""
