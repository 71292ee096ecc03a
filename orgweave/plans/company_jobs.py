"""Jobs over company, acquisition and person nodes: lookups, listings and
integrity reports.  Each reads the landing record tables of ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.functions.labels import company_label, normalised_name, person_label
from orgweave.functions.order import arrival_order, latest_by
from orgweave.operators.records import (
    DEFAULT_AS_OF,
    STATUS_FIELDS,
    acquisition_pairs,
    company_latest,
    dealt_by_person,
    ended,
    known_companies,
    person_company_status,
    record_tasks,
    stints,
    valid_employments,
)
from orgweave.plans.sql_parts import KNOWN_CTE, NAMES_CTE, PAIRS_CTE, STINTS_CTE, status_cte
from orgweave.sources.tables import load_tables

AS_OF_SQL = DEFAULT_AS_OF.isoformat()


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's last landing record in arrival order, every column from that one record."""
    t = load_tables(spark, data_dir)
    return company_latest(t.companies).select("company_id", "company_name", "headcount", "source_file", "pos")


LATEST_BY_KEY_SQL = """
SELECT company_id, company_name, headcount, source_file, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
  FROM company_records WHERE company_id IS NOT NULL) t
WHERE rn = 1
"""


def duplicate_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known companies whose latest names match after trimming, case folding and
    collapsing white space: candidates for one real company."""
    t = load_tables(spark, data_dir)
    names = company_latest(t.companies).where(F.col("company_name").isNotNull())
    return (
        names.groupBy(normalised_name(F.col("company_name")).alias("norm_name"))
        .agg(F.array_sort(F.collect_list("company_id")).alias("company_ids"), F.count("*").alias("n"))
        .where(F.col("n") >= 2)
    )


# DuckDB lower-cases U+0130 to a plain "i"; full Unicode case mapping, as Spark
# does, gives "i" followed by U+0307, so the expected-result statements map it first.
DUPLICATE_COMPANY_NAMES_SQL = f"""
WITH {NAMES_CTE}
SELECT lower(replace(regexp_replace(regexp_replace(company_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '\u0130', 'i\u0307')) AS norm_name,
       list_sort(list(company_id)) AS company_ids, count(*) AS n
FROM names WHERE company_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

# Search term of the registered name lookup.
DEFAULT_TERM = "Zen"


def find_companies(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Resolve a name to company ids: exact match ignoring case and surrounding
    white space, else every name starting with the term."""
    t = load_tables(spark, data_dir)
    needle = term.strip().lower()
    names = company_latest(t.companies).select("company_id", "company_name")
    if not needle:
        return names.where(F.lit(False)).withColumn("match", F.lit(None).cast("string"))
    folded = F.lower(F.regexp_replace(F.col("company_name"), r"^\s+|\s+$", ""))
    candidates = names.where(folded.startswith(F.lit(needle))).withColumn("exact", folded == F.lit(needle))
    any_exact = candidates.where("exact").select(F.lit(1)).exists()
    return candidates.where(F.col("exact") | ~any_exact).select(
        "company_id",
        "company_name",
        F.when(F.col("exact"), F.lit("exact")).otherwise(F.lit("prefix")).alias("match"),
    )


FIND_COMPANIES_SQL = f"""
WITH {NAMES_CTE},
c AS (SELECT company_id, company_name,
             lower(replace(regexp_replace(company_name, '^\\s+|\\s+$', '', 'g'), '\u0130', 'i\u0307')) AS f
      FROM names WHERE company_name IS NOT NULL),
e AS (SELECT * FROM c WHERE f = lower('{DEFAULT_TERM}'))
SELECT company_id, company_name, 'exact' AS match FROM e
UNION ALL
SELECT company_id, company_name, 'prefix' FROM c
WHERE starts_with(f, lower('{DEFAULT_TERM}')) AND NOT EXISTS (SELECT 1 FROM e)
"""


def nodes_by_property(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Nodes of any label whose company_id property equals ``k``: the company
    itself and every person whose last record names it.  Subsidiaries carry the
    id under another name and never match.  With ``k`` None, every node that
    carries a company_id property is returned (the answer for all values at once).
    """
    t = load_tables(spark, data_dir)
    orgs = known_companies(t.companies)
    people = latest_by(valid_employments(t.employments), ["person_id"], ["company_id"])
    if k is not None:
        orgs = orgs.where(F.col("company_id") == F.lit(k))
        people = people.where(F.col("company_id") == F.lit(k))
    return orgs.select(F.lit("Organization").alias("label"), F.col("company_id").alias("id")).unionByName(
        people.select(F.lit("Person").alias("label"), F.col("person_id").alias("id"))
    )


NODES_BY_PROPERTY_SQL = """
SELECT DISTINCT 'Organization' AS label, company_id AS id FROM company_records WHERE company_id IS NOT NULL
UNION ALL
SELECT 'Person', person_id FROM (
  SELECT person_id, company_id,
         row_number() OVER (PARTITION BY person_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
  FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL) t
WHERE rn = 1
"""


def _node_properties(*pairs: tuple[str, str]) -> F.Column:
    entries = []
    for name, column in pairs:
        entries += [F.lit(name), F.col(column).cast("string")]
    return F.map_filter(F.create_map(*entries), lambda _k, v: v.isNotNull())


def node_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, id, properties for every node: the last record of each key."""
    t = load_tables(spark, data_dir)
    orgs = company_latest(t.companies).select(
        F.lit("Organization").alias("label"),
        F.col("company_id").alias("id"),
        _node_properties(("company_name", "company_name"), ("headcount", "headcount")).alias("properties"),
    )
    subs = latest_by(
        t.acquisitions.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull()),
        ["acquired_company_id"],
        ["parent_company_id", "merged_into_parent_company"],
    ).select(
        F.lit("Subsidiary").alias("label"),
        F.col("acquired_company_id").alias("id"),
        _node_properties(
            ("parent_company_id", "parent_company_id"),
            ("merged_into_parent_company", "merged_into_parent_company"),
        ).alias("properties"),
    )
    people = latest_by(
        dealt_by_person(t.employments),
        ["person_id"],
        ["company_id", "employment_title", "start_date", "end_date"],
    ).select(
        F.lit("Person").alias("label"),
        F.col("person_id").alias("id"),
        _node_properties(
            ("company_id", "company_id"),
            ("employment_title", "employment_title"),
            ("start_date", "start_date"),
            ("end_date", "end_date"),
        ).alias("properties"),
    )
    return orgs.unionByName(subs).unionByName(people)


def all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of every label as one relation, with its non-null properties as text."""
    return node_tables(spark, data_dir)


ALL_NODES_SQL = """
WITH o AS (
  SELECT company_id, company_name, headcount,
         row_number() OVER (PARTITION BY company_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
  FROM company_records WHERE company_id IS NOT NULL),
s AS (
  SELECT acquired_company_id, parent_company_id, merged_into_parent_company,
         row_number() OVER (PARTITION BY acquired_company_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
  FROM acquisition_records WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL),
p AS (
  SELECT person_id, company_id, employment_title, start_date, end_date,
         row_number() OVER (PARTITION BY person_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
  FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL)
SELECT 'Organization' AS label, company_id AS id,
       map_from_entries(list_filter([{'k': 'company_name', 'v': company_name},
                                     {'k': 'headcount', 'v': CAST(headcount AS VARCHAR)}], lambda x: x.v IS NOT NULL)) AS properties
FROM o WHERE rn = 1
UNION ALL
SELECT 'Subsidiary', acquired_company_id,
       map_from_entries(list_filter([{'k': 'parent_company_id', 'v': CAST(parent_company_id AS VARCHAR)},
                                     {'k': 'merged_into_parent_company', 'v': CAST(merged_into_parent_company AS VARCHAR)}],
                                    lambda x: x.v IS NOT NULL))
FROM s WHERE rn = 1
UNION ALL
SELECT 'Person', person_id,
       map_from_entries(list_filter([{'k': 'company_id', 'v': CAST(company_id AS VARCHAR)},
                                     {'k': 'employment_title', 'v': employment_title},
                                     {'k': 'start_date', 'v': start_date},
                                     {'k': 'end_date', 'v': end_date}], lambda x: x.v IS NOT NULL))
FROM p WHERE rn = 1
"""


def _company_labels(t) -> DataFrame:
    """company_id and label of each known company."""
    return company_latest(t.companies).select("company_id", company_label(F.col("company_name")).alias("label"))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A display label per company and person node, made by one label function for both ends."""
    t = load_tables(spark, data_dir)
    people = latest_by(dealt_by_person(t.employments), ["person_id"], ["employment_title"]).select(
        "person_id", person_label(F.col("person_id"), F.col("employment_title")).alias("label")
    )
    return _company_labels(t).select(F.lit("company").alias("kind"), F.col("company_id").alias("id"), "label").unionByName(
        people.select(F.lit("person").alias("kind"), F.col("person_id").alias("id"), "label")
    )


_PERSON_LABELS_CTE = """plabels AS (
  SELECT person_id, CAST(person_id AS VARCHAR) || ':' || replace(coalesce(employment_title, ''), ' ', '_') AS label FROM (
    SELECT person_id, employment_title,
           row_number() OVER (PARTITION BY person_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
    FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL) t
  WHERE rn = 1)"""

DISPLAY_LABELS_SQL = f"""
WITH {NAMES_CTE}, {_PERSON_LABELS_CTE}
SELECT 'company' AS kind, company_id AS id, replace(company_name, ' ', '_') AS label FROM names
UNION ALL
SELECT 'person', person_id, label FROM plabels
"""


def _name_links(t) -> tuple[DataFrame, DataFrame]:
    """Linked labels (x, y), some more than once or both ways round, and the labels of lone companies."""
    companies = _company_labels(t)
    parent = companies.select(F.col("company_id").alias("parent_company_id"), F.col("label").alias("pl"))
    acquired = companies.select(F.col("company_id").alias("acquired_company_id"), F.col("label").alias("al"))
    linked = F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != F.col("y"))
    acq = (
        t.acquisitions.select("parent_company_id", "acquired_company_id")
        .join(parent, "parent_company_id")
        .join(acquired, "acquired_company_id")
        .select(F.col("pl").alias("x"), F.col("al").alias("y"))
        .where(linked)
    )
    # A person's label is found where their jobs are, so that labels travel once, to the employers.
    newest_first = Window.partitionBy("person_id").orderBy(arrival_order().desc())
    people = (
        dealt_by_person(t.employments)
        .select("person_id", "company_id", F.first("employment_title").over(newest_first).alias("title"))
        .distinct()
        .select("person_id", "company_id", person_label(F.col("person_id"), F.col("title")).alias("x"))
    )

    def jobs(people: DataFrame) -> DataFrame:
        return people.join(companies.select("company_id", F.col("label").alias("y")), "company_id").select("x", "y").where(linked)

    # Of people's labels, which begin with the person's id, only those that a company may share count here.
    alike = companies.select(F.regexp_extract("label", r"^(-?[0-9]+):", 1).try_cast("long").alias("person_id")).where("person_id IS NOT NULL")
    ends = acq.select(F.explode(F.array("x", "y")).alias("label")).unionByName(jobs(people).select(F.col("y").alias("label")))
    ends = ends.unionByName(jobs(people.join(alike, "person_id", "left_semi")).select(F.col("x").alias("label"))).distinct()
    lone = (
        companies.where(F.col("label").isNotNull())
        .select("label")
        .distinct()
        .join(ends, "label", "left_anti")
    )
    return acq.unionByName(jobs(people)), lone


def undirected_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The undirected name graph: company-company edges from acquisitions,
    person-company edges from jobs, and lone companies as (label, null).

    Each edge is stored once as (a, b) with a < b in binary string order; a
    vertex is a label, so companies sharing a label are one vertex.
    """
    links, lone = _name_links(load_tables(spark, data_dir))
    edges = links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    return edges.unionByName(lone.select(F.col("label").alias("a"), F.lit(None).cast("string").alias("b")))


UNDIRECTED_GRAPH_SQL = f"""
WITH {NAMES_CTE}, {_PERSON_LABELS_CTE},
clabels AS (SELECT company_id, replace(company_name, ' ', '_') AS label FROM names),
raw AS (
  SELECT p.label AS x, c.label AS y FROM acquisition_records r
  JOIN clabels p ON p.company_id = r.parent_company_id
  JOIN clabels c ON c.company_id = r.acquired_company_id
  UNION ALL
  SELECT pl.label, c.label FROM employment_records e
  JOIN clabels c ON c.company_id = e.company_id
  JOIN plabels pl ON pl.person_id = e.person_id),
edges AS (
  SELECT DISTINCT least(x, y) AS a, greatest(x, y) AS b FROM raw
  WHERE x IS NOT NULL AND y IS NOT NULL AND x <> y)
SELECT a, b FROM edges
UNION ALL
SELECT DISTINCT label, NULL FROM clabels
WHERE label IS NOT NULL AND label NOT IN (SELECT a FROM edges UNION SELECT b FROM edges)
"""


def adjacency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the undirected name graph with its sorted neighbours.

    Links go straight to both their ends, and repeated ones are dropped from the
    lists there; a lone company gets an empty list.
    """
    links, lone = _name_links(load_tables(spark, data_dir))
    ends = F.array(F.struct(F.col("x").alias("vertex"), F.col("y").alias("n")), F.struct(F.col("y").alias("vertex"), F.col("x").alias("n")))
    linked = links.select(F.inline(ends)).groupBy("vertex").agg(F.sort_array(F.array_distinct(F.collect_list("n"))).alias("neighbours"))
    return linked.unionByName(lone.select(F.col("label").alias("vertex"), F.array().cast("array<string>").alias("neighbours")))


ADJACENCY_LIST_SQL = f"""
WITH g AS ({UNDIRECTED_GRAPH_SQL}),
both_dirs AS (SELECT a AS vertex, b AS n FROM g WHERE b IS NOT NULL
              UNION ALL SELECT b, a FROM g WHERE b IS NOT NULL)
SELECT vertex, list_sort(list(n)) AS neighbours FROM both_dirs GROUP BY vertex
UNION ALL
SELECT a, CAST([] AS VARCHAR[]) FROM g WHERE b IS NULL
"""


def acquisitions_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parent's acquisitions, sorted by acquired id, with each pair's latest merged flag."""
    t = load_tables(spark, data_dir)
    pairs = latest_by(
        t.acquisitions.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull()),
        ["parent_company_id", "acquired_company_id"],
        ["merged_into_parent_company"],
    )
    return pairs.groupBy("parent_company_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("acquired_company_id"), F.col("merged_into_parent_company").alias("merged")
                )
            )
        ).alias("acquisitions"),
        F.count("*").alias("n"),
    )


ACQUISITIONS_BY_PARENT_SQL = """
WITH p AS (
  SELECT parent_company_id, acquired_company_id, merged_into_parent_company AS merged FROM (
    SELECT *, row_number() OVER (PARTITION BY parent_company_id, acquired_company_id
                                 ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
    FROM acquisition_records WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL) t
  WHERE rn = 1)
SELECT parent_company_id,
       list({'acquired_company_id': acquired_company_id, 'merged': merged} ORDER BY acquired_company_id) AS acquisitions,
       count(*) AS n
FROM p GROUP BY parent_company_id
"""


# In so many parts an employer's people are listed at first.
PEOPLE_PARTS = 64


def employees_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employer, known or not, with its number of stints and its people, past and present.

    Both steps are dealt over as many tasks as there are job records for, and a hub's people are listed in parts first, so that
    its task joins and sorts a few long lists of numbers.
    """
    t = load_tables(spark, data_dir)
    tasks = record_tasks(t.employments)
    per_person = stints(t.employments, ()).groupBy("company_id", "person_id").agg(F.count("*").alias("k"))
    dealt = per_person.withColumn("part", F.pmod(F.xxhash64("person_id"), F.lit(PEOPLE_PARTS))).repartition(tasks, "company_id", "part")
    parts = dealt.groupBy("company_id", "part").agg(F.sum("k").alias("k"), F.collect_list("person_id").alias("people"))
    return parts.repartition(tasks, "company_id").groupBy("company_id").agg(
        F.sum("k").alias("stints"), F.sort_array(F.flatten(F.collect_list("people"))).alias("people")
    )


EMPLOYEES_BY_COMPANY_SQL = f"""
WITH {STINTS_CTE}
SELECT company_id, count(*) AS stints, list_sort(list(DISTINCT person_id)) AS people
FROM stints GROUP BY company_id
"""


def approx_staff_counts(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Approximate distinct people per employer with a theta sketch.

    A sketch keeps up to 2^log_size hashes: employers with fewer people than that
    are counted exactly, larger ones with a relative error of about
    2^(-log_size / 2).  It aggregates before the shuffle, so that a hub employer
    costs one sketch per partition.
    """
    rows = valid_employments(load_tables(spark, data_dir).employments)
    people = F.theta_sketch_estimate(F.theta_sketch_agg("person_id", log_size))
    return rows.groupBy("company_id").agg(people.cast("double").alias("approx_people"))


EXACT_STAFF_COUNTS_SQL = """
SELECT company_id, CAST(count(DISTINCT person_id) AS DOUBLE) AS approx_people
FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL
GROUP BY company_id
"""


def resolve_acquisition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded acquisition between two known companies, with both names."""
    t = load_tables(spark, data_dir)
    names = company_latest(t.companies).select("company_id", "company_name")
    parent = names.select(F.col("company_id").alias("parent_company_id"), F.col("company_name").alias("parent_name"))
    acquired = names.select(
        F.col("company_id").alias("acquired_company_id"), F.col("company_name").alias("acquired_name")
    )
    return (
        acquisition_pairs(t.acquisitions)
        .join(parent, "parent_company_id")
        .join(acquired, "acquired_company_id")
        .select("parent_company_id", "parent_name", "acquired_company_id", "acquired_name")
    )


RESOLVE_ACQUISITION_NAMES_SQL = f"""
WITH {NAMES_CTE}, {PAIRS_CTE}
SELECT p.parent_company_id, a.company_name AS parent_name, p.acquired_company_id, b.company_name AS acquired_name
FROM pairs p JOIN names a ON a.company_id = p.parent_company_id JOIN names b ON b.company_id = p.acquired_company_id
"""


def companies_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known companies that acquired nothing and never employed anyone, and whether they were acquired."""
    t = load_tables(spark, data_dir)
    names = company_latest(t.companies).select("company_id", "company_name")
    parents = t.acquisitions.where(F.col("parent_company_id").isNotNull()).select(
        F.col("parent_company_id").alias("company_id")
    ).distinct()
    employers = t.employments.where(F.col("person_id").isNotNull() & F.col("company_id").isNotNull()).select(
        "company_id"
    ).distinct()
    acquired = t.acquisitions.where(
        F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull()
    ).select(F.col("acquired_company_id").alias("company_id"), F.lit(True).alias("was_acquired")).distinct()
    return (
        names.join(parents, "company_id", "left_anti")
        .join(employers, "company_id", "left_anti")
        .join(acquired, "company_id", "left")
        .select("company_id", "company_name", F.coalesce(F.col("was_acquired"), F.lit(False)).alias("was_acquired"))
    )


COMPANIES_WITHOUT_LINKS_SQL = f"""
WITH {NAMES_CTE}
SELECT company_id, company_name,
       company_id IN (SELECT acquired_company_id FROM acquisition_records
                      WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL) AS was_acquired
FROM names
WHERE company_id NOT IN (SELECT parent_company_id FROM acquisition_records WHERE parent_company_id IS NOT NULL)
  AND company_id NOT IN (SELECT company_id FROM employment_records
                         WHERE person_id IS NOT NULL AND company_id IS NOT NULL)
"""


def orphan_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded acquisitions whose parent or acquired company is not a known company."""
    t = load_tables(spark, data_dir)
    known = known_companies(t.companies)
    pairs = (
        t.acquisitions.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull())
        .groupBy("parent_company_id", "acquired_company_id")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    pk = known.select(F.col("company_id").alias("parent_company_id"), F.lit(True).alias("parent_known"))
    ak = known.select(F.col("company_id").alias("acquired_company_id"), F.lit(True).alias("acquired_known"))
    return (
        pairs.join(pk, "parent_company_id", "left")
        .join(ak, "acquired_company_id", "left")
        .select(
            "parent_company_id",
            "acquired_company_id",
            F.coalesce("parent_known", F.lit(False)).alias("parent_known"),
            F.coalesce("acquired_known", F.lit(False)).alias("acquired_known"),
            "first_loaded_at",
        )
        .where(~F.col("parent_known") | ~F.col("acquired_known"))
    )


ORPHAN_ACQUISITIONS_SQL = f"""
WITH {KNOWN_CTE}
SELECT parent_company_id, acquired_company_id,
       parent_company_id IN (SELECT company_id FROM known) AS parent_known,
       acquired_company_id IN (SELECT company_id FROM known) AS acquired_known,
       min(loaded_at) AS first_loaded_at
FROM acquisition_records
WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL
GROUP BY parent_company_id, acquired_company_id
HAVING NOT (parent_company_id IN (SELECT company_id FROM known) AND acquired_company_id IN (SELECT company_id FROM known))
"""


def orphan_employments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose employer is not a known company, counted in stints per person and employer."""
    t = load_tables(spark, data_dir)
    known = known_companies(t.companies)
    return (
        stints(t.employments, ())
        .groupBy("person_id", "company_id")
        .agg(F.count("*").alias("stints"))
        .join(known, "company_id", "left_anti")
        .select("person_id", "company_id", "stints")
    )


ORPHAN_EMPLOYMENTS_SQL = f"""
WITH {KNOWN_CTE}, {STINTS_CTE}
SELECT person_id, company_id, count(*) AS stints FROM stints
WHERE company_id NOT IN (SELECT company_id FROM known)
GROUP BY person_id, company_id
"""


def _as_metrics(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into (metric, value) rows."""
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def graph_counts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Record and graph element counts per dataset, zeros included, to check a load at a glance.

    One aggregation per source: each record table once, the acquisition pairs
    once and the stints once (with per person-and-employer flags), each a
    single row turned into metric rows.
    """
    t = load_tables(spark, data_dir)
    known = known_companies(t.companies)
    delivery = F.struct("source_file", "pos")
    companies = t.companies.agg(
        F.count_distinct(delivery).alias("company_deliveries"), F.count_distinct("company_id").alias("organizations")
    )
    acquisitions = t.acquisitions.agg(
        F.count_distinct(delivery).alias("acquisition_deliveries"),
        F.count_distinct("acquired_company_id").alias("subsidiaries"),
    )
    employments = t.employments.agg(
        F.count_distinct(delivery).alias("employment_deliveries"), F.count_distinct("person_id").alias("persons")
    )
    pk = known.select(F.col("company_id").alias("parent_company_id"), F.lit(True).alias("_known"))
    pairs = acquisition_pairs(t.acquisitions).join(pk, "parent_company_id", "left").agg(
        F.count("*").alias("acquisition_pairs"), F.count("_known").alias("acquired_edges")
    )
    is_ended = ended(as_of)
    per_pair = (
        stints(t.employments, STATUS_FIELDS)
        .groupBy("person_id", "company_id")
        .agg(F.count("*").alias("_n"), F.bool_or(~is_ended).alias("_open"), F.bool_or(is_ended).alias("_ended"))
        .join(known.withColumn("_known", F.lit(True)), "company_id", "left")
    )
    jobs = per_pair.agg(
        F.sum("_n").alias("stints"),
        F.count_if(F.col("_known").isNotNull() & F.col("_open")).alias("works_at_edges"),
        F.count_if(F.col("_known").isNotNull() & F.col("_ended")).alias("ex_employee_edges"),
    )
    parts = [
        _as_metrics(companies, ["company_deliveries", "organizations"]),
        _as_metrics(acquisitions, ["acquisition_deliveries", "subsidiaries"]),
        _as_metrics(employments, ["employment_deliveries", "persons"]),
        _as_metrics(pairs, ["acquisition_pairs", "acquired_edges"]),
        _as_metrics(jobs, ["stints", "works_at_edges", "ex_employee_edges"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))


GRAPH_COUNTS_SQL = f"""
WITH {KNOWN_CTE}, {PAIRS_CTE}, {STINTS_CTE}, {status_cte(AS_OF_SQL)}
SELECT 'company_deliveries' AS metric, (SELECT count(*) FROM (SELECT DISTINCT source_file, pos FROM company_records)) AS value
UNION ALL SELECT 'acquisition_deliveries', (SELECT count(*) FROM (SELECT DISTINCT source_file, pos FROM acquisition_records))
UNION ALL SELECT 'employment_deliveries', (SELECT count(*) FROM (SELECT DISTINCT source_file, pos FROM employment_records))
UNION ALL SELECT 'organizations', (SELECT count(DISTINCT company_id) FROM company_records)
UNION ALL SELECT 'subsidiaries', (SELECT count(DISTINCT acquired_company_id) FROM acquisition_records)
UNION ALL SELECT 'persons', (SELECT count(DISTINCT person_id) FROM employment_records)
UNION ALL SELECT 'stints', (SELECT count(*) FROM stints)
UNION ALL SELECT 'acquisition_pairs', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'acquired_edges', (SELECT count(*) FROM pairs WHERE parent_company_id IN (SELECT company_id FROM known))
UNION ALL SELECT 'works_at_edges', (SELECT count(*) FROM status WHERE has_open)
UNION ALL SELECT 'ex_employee_edges', (SELECT count(*) FROM status WHERE has_ended)
"""


def company_profile(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each known company with its number of acquisitions and of staff, current and former; zeros included."""
    t = load_tables(spark, data_dir)
    names = company_latest(t.companies).select("company_id", "company_name")
    acq = (
        acquisition_pairs(t.acquisitions)
        .groupBy(F.col("parent_company_id").alias("company_id"))
        .agg(F.count("*").alias("acquisitions"))
    )
    staff = (
        person_company_status(stints(t.employments, STATUS_FIELDS), as_of)
        .groupBy("company_id")
        .agg(
            F.count("*").alias("staff"),
            F.count_if(F.col("has_open")).alias("current_staff"),
            F.count_if(F.col("has_ended")).alias("former_staff"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        names.join(acq, "company_id", "left")
        .join(staff, "company_id", "left")
        .select(
            "company_id",
            "company_name",
            F.coalesce("acquisitions", zero).alias("acquisitions"),
            F.coalesce("staff", zero).alias("staff"),
            F.coalesce("current_staff", zero).alias("current_staff"),
            F.coalesce("former_staff", zero).alias("former_staff"),
        )
    )


COMPANY_PROFILE_SQL = f"""
WITH {NAMES_CTE}, {PAIRS_CTE}, {STINTS_CTE},
st AS (
  SELECT company_id, count(DISTINCT person_id) AS staff,
         count(DISTINCT CASE WHEN NOT coalesce(end_date < DATE '{AS_OF_SQL}', false) THEN person_id END) AS current_staff,
         count(DISTINCT CASE WHEN coalesce(end_date < DATE '{AS_OF_SQL}', false) THEN person_id END) AS former_staff
  FROM stints GROUP BY company_id),
ac AS (SELECT parent_company_id AS company_id, count(*) AS acquisitions FROM pairs GROUP BY 1)
SELECT n.company_id, n.company_name, coalesce(ac.acquisitions, 0) AS acquisitions,
       coalesce(st.staff, 0) AS staff, coalesce(st.current_staff, 0) AS current_staff,
       coalesce(st.former_staff, 0) AS former_staff
FROM names n LEFT JOIN ac USING (company_id) LEFT JOIN st USING (company_id)
"""
