"""Batch loads of the landing record tables into graph tables.

Landing files are batches applied in (loaded_at, source_file) order; a file
holding a null key is rejected whole.  The jobs compute the state after all
files in one pass per table (see ``operators.upsert``); ``seed_graph_build``
also writes every graph table as a new, complete version of a store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.functions.dates import parse_job_date
from orgweave.functions.order import latest_by
from orgweave.operators.records import (
    DEFAULT_AS_OF,
    STATUS_FIELDS,
    as_date_literal,
    ended,
    known_companies,
    person_company_status,
    restrict_to_known,
    stints,
    valid_employments,
)
from orgweave.operators.upsert import accepted_records, any_null, apply_file_batches, file_order, rejected_files
from orgweave.plans.store import GraphStore
from orgweave.session import run_dir
from orgweave.plans.sql_parts import KNOWN_CTE, PAIRS_CTE, STINTS_CTE, parse_date_sql, status_cte
from orgweave.sources.tables import load_tables

AS_OF_SQL = DEFAULT_AS_OF.isoformat()

COMPANY_KEYS = ("company_id",)
ACQUISITION_KEYS = ("parent_company_id", "acquired_company_id")
EMPLOYMENT_KEYS = ("person_id", "company_id")


def _file_batches_sql(table: str, keys: str, columns: str, reject: str, key_select: str | None = None) -> str:
    """Reference statement for applying the files of ``table`` in order."""
    key_select = key_select or keys
    return f"""
WITH ok AS (
  SELECT *, {key_select.replace(' AS ', ' AS _k_') if ' AS ' in key_select else key_select} FROM {table}
  WHERE source_file NOT IN (SELECT source_file FROM {table} WHERE {reject})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn_last,
         first_value(loaded_at) OVER (PARTITION BY {keys} ORDER BY loaded_at, source_file) AS first_at,
         first_value(source_file) OVER (PARTITION BY {keys} ORDER BY loaded_at, source_file) AS first_file
  FROM ok)
SELECT {keys}, {columns}, first_at AS created,
       CASE WHEN source_file <> first_file OR loaded_at <> first_at THEN loaded_at END AS updated
FROM ranked WHERE rn_last = 1
"""


def organization_nodes(companies: DataFrame) -> DataFrame:
    """Company nodes after applying every accepted company file: the last record
    per company_id replaces all properties; created and updated are load stamps."""
    return apply_file_batches(companies, COMPANY_KEYS, ["company_name", "headcount"])


def upsert_organizations(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Validate every company file, apply the accepted ones in order, and write the
    organizations table with the rejected files as a new version of the store
    at ``store_dir`` (a fresh folder under the shared folder by default).
    Returns the organizations as written."""
    t = load_tables(spark, data_dir)
    store = GraphStore(spark, store_dir or run_dir(spark, "organizations"))
    version = store.write(
        {"organizations": organization_nodes(t.companies), "rejected_files": rejected_files(t.companies, COMPANY_KEYS)}
    )
    return store.read("organizations", version)


UPSERT_ORGANIZATIONS_SQL = _file_batches_sql(
    "company_records", "company_id", "company_name, headcount", "company_id IS NULL"
)


def upsert_subsidiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subsidiary node per acquired company holding its latest parent, so a resale moves it."""
    t = load_tables(spark, data_dir)
    return apply_file_batches(
        t.acquisitions,
        ["acquired_company_id"],
        ["parent_company_id", "merged_into_parent_company"],
        reject_on=ACQUISITION_KEYS,
    )


UPSERT_SUBSIDIARIES_SQL = _file_batches_sql(
    "acquisition_records",
    "acquired_company_id",
    "parent_company_id, merged_into_parent_company",
    "parent_company_id IS NULL OR acquired_company_id IS NULL",
)


def upsert_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every acquisition pair ever recorded with its latest merged flag; resales keep their history."""
    t = load_tables(spark, data_dir)
    return apply_file_batches(t.acquisitions, ACQUISITION_KEYS, ["merged_into_parent_company"])


UPSERT_ACQUISITIONS_SQL = _file_batches_sql(
    "acquisition_records",
    "parent_company_id, acquired_company_id",
    "merged_into_parent_company",
    "parent_company_id IS NULL OR acquired_company_id IS NULL",
)


def upsert_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person node per person_id holding that person's last job record, dates as text."""
    t = load_tables(spark, data_dir)
    return apply_file_batches(
        t.employments,
        ["person_id"],
        ["company_id", "employment_title", "start_date", "end_date"],
        reject_on=EMPLOYMENT_KEYS,
    )


UPSERT_PERSONS_SQL = _file_batches_sql(
    "employment_records",
    "person_id",
    "company_id, employment_title, start_date, end_date",
    "person_id IS NULL OR company_id IS NULL",
)


def stint_batches(employments: DataFrame) -> DataFrame:
    """Stints after applying every accepted employment file, dates parsed."""
    rows = employments.withColumn("_start", parse_job_date("start_date"))
    applied = apply_file_batches(
        rows, ["person_id", "company_id", "_start"], ["employment_title", "end_date"], reject_on=EMPLOYMENT_KEYS
    )
    return applied.select(
        "person_id",
        "company_id",
        F.col("_start").alias("start_date"),
        "employment_title",
        parse_job_date("end_date").alias("end_date"),
        "created",
        "updated",
    )


def upsert_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job keyed by person, employer and parsed start date; a re-sent stint closes or retitles the stored one."""
    return stint_batches(load_tables(spark, data_dir).employments)


UPSERT_STINTS_SQL = f"""
WITH ok AS (
  SELECT *, {parse_date_sql('start_date')} AS sd, {parse_date_sql('end_date')} AS ed FROM employment_records
  WHERE source_file NOT IN (SELECT source_file FROM employment_records WHERE person_id IS NULL OR company_id IS NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, company_id, sd ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn_last,
         first_value(loaded_at) OVER (PARTITION BY person_id, company_id, sd ORDER BY loaded_at, source_file) AS first_at,
         first_value(source_file) OVER (PARTITION BY person_id, company_id, sd ORDER BY loaded_at, source_file) AS first_file
  FROM ok)
SELECT person_id, company_id, sd AS start_date, employment_title, ed AS end_date, first_at AS created,
       CASE WHEN source_file <> first_file OR loaded_at <> first_at THEN loaded_at END AS updated
FROM ranked WHERE rn_last = 1
"""


def written_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accepted company file, the company keys it wrote and whether each was an insert or an update."""
    t = load_tables(spark, data_dir)
    applied = accepted_records(t.companies, COMPANY_KEYS)
    per_file = applied.groupBy("company_id", "source_file", "loaded_at").agg(F.lit(1).alias("_one"))
    first = applied.groupBy("company_id").agg(F.min(file_order()).alias("_first"))
    return per_file.join(first, "company_id").select(
        "source_file",
        "company_id",
        F.when(
            (F.col("_first.source_file") == F.col("source_file")) & (F.col("_first.loaded_at") == F.col("loaded_at")),
            F.lit("insert"),
        )
        .otherwise(F.lit("update"))
        .alias("action"),
    )


WRITTEN_KEYS_SQL = """
WITH ok AS (
  SELECT * FROM company_records
  WHERE source_file NOT IN (SELECT source_file FROM company_records WHERE company_id IS NULL)),
f AS (SELECT DISTINCT source_file, loaded_at, company_id FROM ok),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY loaded_at, source_file) AS rn FROM f)
SELECT source_file, company_id, CASE WHEN rn = 1 THEN 'insert' ELSE 'update' END AS action FROM r
"""


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file of the three record tables: rows, null keys and whether the batch is accepted."""
    t = load_tables(spark, data_dir)
    parts = []
    for name, df, keys in (
        ("company_records", t.companies, COMPANY_KEYS),
        ("acquisition_records", t.acquisitions, ACQUISITION_KEYS),
        ("employment_records", t.employments, EMPLOYMENT_KEYS),
    ):
        parts.append(
            df.groupBy("source_file")
            .agg(
                F.max("loaded_at").alias("loaded_at"),
                F.count_distinct("pos").alias("rows"),
                F.count_distinct(F.when(any_null(keys), F.col("pos"))).alias("null_keys"),
            )
            .select(F.lit(name).alias("record_table"), "source_file", "loaded_at", "rows", "null_keys")
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("accepted", (F.col("rows") > 0) & (F.col("null_keys") == 0))


VALIDATE_BATCH_SQL = """
SELECT 'company_records' AS record_table, source_file, max(loaded_at) AS loaded_at, count(DISTINCT pos) AS rows,
       count(DISTINCT CASE WHEN company_id IS NULL THEN pos END) AS null_keys,
       count(DISTINCT pos) > 0 AND count(DISTINCT CASE WHEN company_id IS NULL THEN pos END) = 0 AS accepted
FROM company_records GROUP BY source_file
UNION ALL
SELECT 'acquisition_records', source_file, max(loaded_at), count(DISTINCT pos),
       count(DISTINCT CASE WHEN parent_company_id IS NULL OR acquired_company_id IS NULL THEN pos END),
       count(DISTINCT pos) > 0 AND count(DISTINCT CASE WHEN parent_company_id IS NULL OR acquired_company_id IS NULL THEN pos END) = 0
FROM acquisition_records GROUP BY source_file
UNION ALL
SELECT 'employment_records', source_file, max(loaded_at), count(DISTINCT pos),
       count(DISTINCT CASE WHEN person_id IS NULL OR company_id IS NULL THEN pos END),
       count(DISTINCT pos) > 0 AND count(DISTINCT CASE WHEN person_id IS NULL OR company_id IS NULL THEN pos END) = 0
FROM employment_records GROUP BY source_file
"""

DEFAULT_WINDOW_MINUTES = 15


def latest_load_time(spark: SparkSession, data_dir: str) -> dt.datetime:
    """The latest load time over the three record tables (a single scalar)."""
    t = load_tables(spark, data_dir)
    stamps = (
        t.companies.select("loaded_at")
        .unionByName(t.acquisitions.select("loaded_at"))
        .unionByName(t.employments.select("loaded_at"))
    )
    return stamps.agg(F.max("loaded_at")).first()[0]


def recently_changed(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None, n: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Nodes created or updated at most ``n`` whole minutes before ``now``.

    ``changed_at`` is ``updated`` when set, else ``created``, so freshly seeded
    nodes count; a stamp after ``now`` qualifies too.  ``now`` defaults to the
    latest load time, which asks what the most recent load touched.
    """
    if now is None:
        now = latest_load_time(spark, data_dir)
    orgs = organization_nodes(load_tables(spark, data_dir).companies).select(F.lit("Organization").alias("label"), F.col("company_id").alias("id"), "created", "updated")
    subs = upsert_subsidiaries(spark, data_dir).select(F.lit("Subsidiary").alias("label"), F.col("acquired_company_id").alias("id"), "created", "updated")
    people = upsert_persons(spark, data_dir).select(F.lit("Person").alias("label"), F.col("person_id").alias("id"), "created", "updated")
    return changed_within(orgs.unionByName(subs).unionByName(people), now, n)


def changed_within(nodes: DataFrame, now: dt.datetime, n: int) -> DataFrame:
    """label, id, changed_at of nodes whose last change is at most ``n`` whole minutes before ``now``.

    Minutes are truncated toward zero, so 15:59 old counts as 15; a change
    after ``now`` always qualifies.
    """
    changed_at = F.coalesce("updated", "created")
    minutes = F.timestamp_diff("MINUTE", changed_at, F.lit(now).cast("timestamp"))
    return nodes.where(minutes <= n).select("label", "id", changed_at.alias("changed_at"))


RECENTLY_CHANGED_SQL = f"""
WITH o AS ({UPSERT_ORGANIZATIONS_SQL}), s AS ({UPSERT_SUBSIDIARIES_SQL}), p AS ({UPSERT_PERSONS_SQL}),
nodes AS (
  SELECT 'Organization' AS label, company_id AS id, coalesce(updated, created) AS changed_at FROM o
  UNION ALL SELECT 'Subsidiary', acquired_company_id, coalesce(updated, created) FROM s
  UNION ALL SELECT 'Person', person_id, coalesce(updated, created) FROM p),
clock AS (
  SELECT max(loaded_at) AS now FROM (
    SELECT loaded_at FROM company_records UNION ALL SELECT loaded_at FROM acquisition_records
    UNION ALL SELECT loaded_at FROM employment_records))
SELECT label, id, changed_at FROM nodes, clock
WHERE trunc((epoch_us(clock.now) - epoch_us(changed_at)) / 60000000.0) <= {DEFAULT_WINDOW_MINUTES}
"""


def _ended_text(column: str, as_of: dt.date) -> F.Column:
    """Whether a job whose end date is held as text has ended at ``as_of``."""
    return F.coalesce(parse_job_date(column) < as_date_literal(as_of), F.lit(False))


def person_edges_latest(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Person edges as a loader that keeps only each person's last record per file would leave them.

    Files apply in (loaded_at, source_file) order.  Per file and person, the
    last record by position either adds WORKS_AT to its known company (job
    open) or adds EX_EMPLOYEE_OF and removes every WORKS_AT edge of the person
    (job ended).  A WORKS_AT edge survives when it was added by a later file
    than the person's last closing file.
    """
    t = load_tables(spark, data_dir)
    known = known_companies(t.companies)
    rows = valid_employments(t.employments)
    per_file = latest_by(rows, ["person_id", "loaded_at", "source_file"], ["company_id", "end_date"], order=F.col("pos"))
    per_file = per_file.withColumn("_ended", _ended_text("end_date", as_of))
    per_file = per_file.withColumn("_file", file_order())
    closes = per_file.where("_ended").groupBy("person_id").agg(F.max("_file").alias("_closed"))
    opened = per_file.where(~F.col("_ended")).groupBy("person_id", "company_id").agg(F.max("_file").alias("_opened"))
    opened = restrict_to_known(opened, known)
    works = (
        opened.join(closes, "person_id", "left")
        .where(F.col("_closed").isNull() | (F.col("_opened") > F.col("_closed")))
        .select(F.lit("WORKS_AT").alias("type"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"))
    )
    left = restrict_to_known(per_file.where("_ended").select("person_id", "company_id").distinct(), known)
    former = left.select(F.lit("EX_EMPLOYEE_OF").alias("type"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"))
    return works.unionByName(former)


PERSON_EDGES_LATEST_SQL = f"""
WITH {KNOWN_CTE},
pf AS (
  SELECT person_id, company_id, loaded_at, source_file,
         coalesce({parse_date_sql('end_date')} < DATE '{AS_OF_SQL}', false) AS is_ended FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, loaded_at, source_file ORDER BY pos DESC) AS rn
    FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL) t
  WHERE rn = 1),
closes AS (SELECT person_id, loaded_at, source_file FROM pf WHERE is_ended),
opened AS (SELECT * FROM pf WHERE NOT is_ended AND company_id IN (SELECT company_id FROM known))
SELECT DISTINCT 'WORKS_AT' AS type, o.person_id AS src, o.company_id AS dst FROM opened o
WHERE NOT EXISTS (SELECT 1 FROM closes c WHERE c.person_id = o.person_id
                  AND (c.loaded_at > o.loaded_at OR (c.loaded_at = o.loaded_at AND c.source_file > o.source_file)))
UNION ALL
SELECT DISTINCT 'EX_EMPLOYEE_OF', person_id, company_id FROM pf
WHERE is_ended AND company_id IN (SELECT company_id FROM known)
"""


def retire_works_at_edges(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """WORKS_AT edges that loading the employment files in order creates and later withdraws, and when.

    A person-employer pair is open after a file if one of its stints, as known
    after that file, has not ended.  Each file changes a stint's openness by
    +1/-1; a running sum per pair over the files gives the number of open
    stints after each file.  Pairs open at some point but not at the end are
    retired at the last file that closed them.  All windows are per person and
    employer, over data partitioned by person.
    """
    t = load_tables(spark, data_dir)
    rows = (
        valid_employments(t.employments)
        .repartition("person_id")
        .withColumn("_start", parse_job_date("start_date"))
    )
    per_file = latest_by(
        rows,
        ["person_id", "company_id", "_start", "loaded_at", "source_file"],
        ["end_date"],
        order=F.col("pos"),
    ).withColumn("_open", (~_ended_text("end_date", as_of)).cast("int"))
    by_stint = Window.partitionBy("person_id", "company_id", "_start").orderBy("loaded_at", "source_file")
    deltas = per_file.withColumn("_delta", F.col("_open") - F.coalesce(F.lag("_open").over(by_stint), F.lit(0)))
    per_pair_file = deltas.groupBy("person_id", "company_id", "loaded_at", "source_file").agg(
        F.sum("_delta").alias("_delta")
    )
    by_pair = Window.partitionBy("person_id", "company_id").orderBy("loaded_at", "source_file")
    states = per_pair_file.withColumn(
        "_open_after", F.sum("_delta").over(by_pair.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_open_before", F.coalesce(F.lag("_open_after").over(by_pair), F.lit(0)))
    summary = states.groupBy("person_id", "company_id").agg(
        F.max("_open_after").alias("_peak"),
        F.max_by("_open_after", file_order()).alias("_final"),
        F.max(F.when((F.col("_open_before") > 0) & (F.col("_open_after") == 0), file_order())).alias("_closed"),
    )
    retired = summary.where((F.col("_peak") > 0) & (F.col("_final") == 0))
    return restrict_to_known(retired, known_companies(t.companies)).select(
        "person_id", "company_id", F.col("_closed.loaded_at").alias("retired_at")
    )


RETIRE_WORKS_AT_EDGES_SQL = f"""
WITH {KNOWN_CTE},
pf AS (
  SELECT person_id, company_id, sd, loaded_at, source_file,
         CASE WHEN coalesce({parse_date_sql('end_date')} < DATE '{AS_OF_SQL}', false) THEN 0 ELSE 1 END AS is_open FROM (
    SELECT *, {parse_date_sql('start_date')} AS sd,
           row_number() OVER (PARTITION BY person_id, company_id, {parse_date_sql('start_date')}, loaded_at, source_file
                              ORDER BY pos DESC) AS rn
    FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL) t
  WHERE rn = 1),
files AS (SELECT DISTINCT person_id, company_id, loaded_at, source_file FROM pf),
state AS (
  SELECT f.person_id, f.company_id, f.loaded_at, f.source_file,
         (SELECT count(*) FROM (
            SELECT s.sd, arg_max(s.is_open, (s.loaded_at, s.source_file)) AS o FROM pf s
            WHERE s.person_id = f.person_id AND s.company_id = f.company_id
              AND (s.loaded_at < f.loaded_at OR (s.loaded_at = f.loaded_at AND s.source_file <= f.source_file))
            GROUP BY s.sd) x WHERE x.o = 1) AS open_count
  FROM files f),
seq AS (
  SELECT *, lag(open_count, 1, 0) OVER (PARTITION BY person_id, company_id ORDER BY loaded_at, source_file) AS prev,
         row_number() OVER (PARTITION BY person_id, company_id ORDER BY loaded_at DESC, source_file DESC) AS rn_last
  FROM state)
SELECT person_id, company_id, max(CASE WHEN prev > 0 AND open_count = 0 THEN loaded_at END) AS retired_at
FROM seq WHERE company_id IN (SELECT company_id FROM known)
GROUP BY person_id, company_id
HAVING max(open_count) > 0 AND max(CASE WHEN rn_last = 1 THEN open_count END) = 0
"""


def relink_orphans(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Edges whose first supporting row loaded before their company arrived, linked when it did.

    A company arrives with its first company record.  Rows naming a company
    that has not arrived are kept; the edge is created at the arrival time.
    """
    t = load_tables(spark, data_dir)
    arrival = t.companies.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.min("loaded_at").alias("linked_at")
    )
    acq_first = (
        t.acquisitions.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull())
        .groupBy("parent_company_id", "acquired_company_id")
        .agg(F.min("loaded_at").alias("_first"))
    )
    acquired = (
        acq_first.join(arrival.withColumnRenamed("company_id", "parent_company_id"), "parent_company_id")
        .where(F.col("_first") < F.col("linked_at"))
        .select(
            F.lit("ACQUIRED").alias("type"),
            F.col("parent_company_id").alias("src"),
            F.col("acquired_company_id").alias("dst"),
            "linked_at",
        )
    )
    job_first = valid_employments(t.employments).groupBy("person_id", "company_id").agg(
        F.min("loaded_at").alias("_first")
    )
    status = person_company_status(stints(t.employments, STATUS_FIELDS), as_of)
    late = status.join(job_first, ["person_id", "company_id"]).join(arrival, "company_id").where(
        F.col("_first") < F.col("linked_at")
    )
    works = late.where("has_open").select(
        F.lit("WORKS_AT").alias("type"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"), "linked_at"
    )
    former = late.where("has_ended").select(
        F.lit("EX_EMPLOYEE_OF").alias("type"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"), "linked_at"
    )
    return acquired.unionByName(works).unionByName(former)


RELINK_ORPHANS_SQL = f"""
WITH {KNOWN_CTE}, {PAIRS_CTE}, {STINTS_CTE}, {status_cte(AS_OF_SQL)},
arrival AS (SELECT company_id, min(loaded_at) AS linked_at FROM company_records WHERE company_id IS NOT NULL GROUP BY 1),
af AS (SELECT parent_company_id, acquired_company_id, min(loaded_at) AS first_at FROM acquisition_records
       WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL GROUP BY 1, 2),
jf AS (SELECT person_id, company_id, min(loaded_at) AS first_at FROM employment_records
       WHERE person_id IS NOT NULL AND company_id IS NOT NULL GROUP BY 1, 2)
SELECT 'ACQUIRED' AS type, af.parent_company_id AS src, af.acquired_company_id AS dst, a.linked_at
FROM af JOIN arrival a ON a.company_id = af.parent_company_id WHERE af.first_at < a.linked_at
UNION ALL
SELECT 'WORKS_AT', s.person_id, s.company_id, a.linked_at
FROM status s JOIN jf USING (person_id, company_id) JOIN arrival a ON a.company_id = s.company_id
WHERE s.has_open AND jf.first_at < a.linked_at
UNION ALL
SELECT 'EX_EMPLOYEE_OF', s.person_id, s.company_id, a.linked_at
FROM status s JOIN jf USING (person_id, company_id) JOIN arrival a ON a.company_id = s.company_id
WHERE s.has_ended AND jf.first_at < a.linked_at
"""
