"""Building, checking, exporting and publishing the whole graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.functions.dates import is_bad_date, parse_job_date
from orgweave.operators.edges import ACQUIRED, EX_EMPLOYEE_OF, WORKS_AT
from orgweave.functions.order import latest_by
from orgweave.operators.records import DEFAULT_AS_OF, company_latest, dealt_by_person, ended
from orgweave.operators.sequence import with_row_number
from orgweave.operators.upsert import any_null, apply_file_batches, rejected_files
from orgweave.plans.edge_jobs import edge_view
from orgweave.plans.load_jobs import ACQUISITION_KEYS, COMPANY_KEYS, EMPLOYMENT_KEYS, stint_batches
from orgweave.plans.store import GraphStore
from orgweave.session import run_dir
from orgweave.sources.entities import COMPANIES, EntitySpec
from orgweave.sources.tables import load_tables, read_table

AS_OF_SQL = DEFAULT_AS_OF.isoformat()

# ---------------------------------------------------------------- quality


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_table, source_file, pos, reasons (array) for every delivery breaking a basic check."""
    t = load_tables(spark, data_dir)
    parts = []
    checks = {
        "company_records": (t.companies, [("null_key", any_null(COMPANY_KEYS))]),
        "acquisition_records": (
            t.acquisitions,
            [
                ("null_key", any_null(ACQUISITION_KEYS)),
                ("self_acquisition", F.col("parent_company_id") == F.col("acquired_company_id")),
            ],
        ),
        "employment_records": (
            t.employments,
            [
                ("null_key", any_null(EMPLOYMENT_KEYS)),
                ("bad_date", is_bad_date("start_date") | is_bad_date("end_date")),
                ("end_before_start", parse_job_date("end_date") < parse_job_date("start_date")),
            ],
        ),
    }
    for table, (df, rules) in checks.items():
        reasons = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
            lambda r: r.isNotNull(),
        )
        # Copies of a delivery are identical, so rows are flagged first and only
        # the flagged ones, narrowed to their key, are deduplicated.
        parts.append(
            df.select(F.lit(table).alias("record_table"), "source_file", "pos", reasons.alias("reasons"))
            .where(F.size("reasons") > 0)
            .dropDuplicates(["source_file", "pos"])
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


QUALITY_RULES = (
    ("company_records", "null_key"),
    ("acquisition_records", "null_key"),
    ("acquisition_records", "self_acquisition"),
    ("employment_records", "null_key"),
    ("employment_records", "bad_date"),
    ("employment_records", "end_before_start"),
)


def quality_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Deliveries breaking basic logic checks, counted per table and reason (zeros included).

    Every bad delivery is first written with its reasons to a quarantine table
    under ``quarantine_dir`` (a fresh folder under the shared folder by default).
    """
    quarantine_dir = quarantine_dir or run_dir(spark, "quality")
    quality_flags(spark, data_dir).write.mode("errorifexists").parquet(quarantine_dir)
    flags = spark.read.parquet(quarantine_dir)
    counts = flags.select("record_table", F.explode("reasons").alias("reason")).groupBy("record_table", "reason").agg(
        F.count("*").alias("bad_rows")
    )
    rules = spark.createDataFrame(list(QUALITY_RULES), "record_table string, reason string")
    return F.broadcast(rules).join(counts, ["record_table", "reason"], "left").select(
        "record_table", "reason", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")
    )


_DATE_RE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\s*$"


def _pd(c: str) -> str:
    return f"try_cast(regexp_extract({c}, '{_DATE_RE}', 1) AS DATE)"


QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT ON (source_file, pos) * FROM company_records),
a AS (SELECT DISTINCT ON (source_file, pos) * FROM acquisition_records),
e AS (SELECT DISTINCT ON (source_file, pos) * FROM employment_records)
SELECT 'company_records' AS record_table, 'null_key' AS reason, count(*) FILTER (WHERE company_id IS NULL) AS bad_rows FROM c
UNION ALL SELECT 'acquisition_records', 'null_key', count(*) FILTER (WHERE parent_company_id IS NULL OR acquired_company_id IS NULL) FROM a
UNION ALL SELECT 'acquisition_records', 'self_acquisition', count(*) FILTER (WHERE parent_company_id = acquired_company_id) FROM a
UNION ALL SELECT 'employment_records', 'null_key', count(*) FILTER (WHERE person_id IS NULL OR company_id IS NULL) FROM e
UNION ALL SELECT 'employment_records', 'bad_date', count(*) FILTER (
  WHERE (start_date IS NOT NULL AND {_pd('start_date')} IS NULL) OR (end_date IS NOT NULL AND {_pd('end_date')} IS NULL)) FROM e
UNION ALL SELECT 'employment_records', 'end_before_start', count(*) FILTER (WHERE {_pd('end_date')} < {_pd('start_date')}) FROM e
"""

# ---------------------------------------------------------------- publishing

MESSAGE_SIZE = 100


def company_change_messages(records: DataFrame, message_size: int = MESSAGE_SIZE) -> DataFrame:
    """seq, records, value: company records packed, in arrival order, into messages
    of at most ``message_size`` records; message k holds records k*size to
    k*size+size-1.

    Records are numbered with a distributed contiguous row number, then grouped
    by message; each group holds at most ``message_size`` rows.  Nulls are
    written as null so decoding gives back every record exactly.
    """
    deliveries = records.dropDuplicates(["source_file", "pos"])
    numbered = with_row_number(deliveries, ["loaded_at", "source_file", "pos"], "n")
    text = F.to_json(F.struct("company_id", "company_name", "headcount"), {"ignoreNullFields": "false"})
    grouped = numbered.groupBy(F.floor(F.col("n") / message_size).alias("seq")).agg(
        F.array_sort(F.collect_list(F.struct("n", text.alias("t")))).alias("_parts")
    )
    value = F.concat(F.lit("["), F.array_join(F.transform("_parts", lambda p: p["t"]), ","), F.lit("]"))
    return grouped.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.size("_parts").cast("int").alias("records"),
        F.encode(value, "UTF-8").alias("value"),
    )


def publish_company_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, message_size: int = MESSAGE_SIZE
) -> DataFrame:
    """Pack the landing company records into change messages for the companies
    topic and write them in the broker's shape to files under ``out_dir`` (a
    fresh folder under the shared folder by default); return seq, records and
    value as written."""
    out_dir = out_dir or run_dir(spark, "publish-companies")
    messages = company_change_messages(read_table(spark, data_dir, "company_records"), message_size)
    write_company_messages(messages, out_dir)
    return spark.read.parquet(out_dir).select(F.col("offset").alias("seq"), "records", "value")


def write_company_messages(messages: DataFrame, out_dir: str) -> None:
    """Write messages for the companies topic in the broker's shape, offsets following ``seq``."""
    messages.select(
        F.lit(COMPANIES.topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "value",
        "records",
    ).write.mode("errorifexists").parquet(out_dir)


# ---------------------------------------------------------------- export


def _node_id(label: F.Column, key: F.Column) -> F.Column:
    return F.concat(label, F.lit(":"), key.cast("string"))


def _node_line(label: str, key: str, props: list[str]) -> F.Column:
    """A node as JSON: its id, label and non-null properties (the key included) in their own JSON types."""
    return F.to_json(
        F.struct(
            F.lit("node").alias("type"),
            _node_id(F.lit(label), F.col(key)).alias("id"),
            F.array(F.lit(label)).alias("labels"),
            F.struct(key, *props).alias("properties"),
        )
    ).alias("line")


def graph_json_lines(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """line: one JSON object per node and per edge of the graph."""
    t = load_tables(spark, data_dir)
    orgs = company_latest(t.companies).select(_node_line("Organization", "company_id", ["company_name", "headcount"]))
    subs = latest_by(
        t.acquisitions.where(~any_null(ACQUISITION_KEYS)),
        ["acquired_company_id"],
        ["parent_company_id", "merged_into_parent_company"],
    ).select(_node_line("Subsidiary", "acquired_company_id", ["parent_company_id", "merged_into_parent_company"]))
    person_props = ["company_id", "employment_title", "start_date", "end_date"]
    people = latest_by(dealt_by_person(t.employments), ["person_id"], person_props).select(
        _node_line("Person", "person_id", person_props)
    )

    def endpoint(label: str, key: str) -> F.Column:
        return F.struct(_node_id(F.col(label), F.col(key)).alias("id"), F.array(F.col(label)).alias("labels"))

    edge_lines = edge_view(spark, data_dir, as_of).select(
        F.to_json(
            F.struct(
                F.lit("relationship").alias("type"),
                F.col("type").alias("label"),
                endpoint("src_label", "src").alias("start"),
                endpoint("dst_label", "dst").alias("end"),
                F.create_map().cast("map<string,string>").alias("properties"),
            )
        ).alias("line")
    )
    return orgs.unionByName(subs).unionByName(people).unionByName(edge_lines)


def export_graph_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Dump every node and edge as one JSON object per line, written as text files packed with gzip.

    Returns the lines read back from ``out_dir`` (a fresh folder under the
    shared folder by default).
    """
    out_dir = out_dir or run_dir(spark, "export")
    graph_json_lines(spark, data_dir, as_of).write.mode("errorifexists").text(out_dir, compression="gzip")
    return spark.read.text(out_dir).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- seed build


def build_graph_tables(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All graph tables after applying every accepted landing file, companies first."""
    t = load_tables(spark, data_dir)
    organizations = apply_file_batches(t.companies, COMPANY_KEYS, ["company_name", "headcount"])
    subsidiaries = apply_file_batches(
        t.acquisitions, ["acquired_company_id"], ["parent_company_id", "merged_into_parent_company"], ACQUISITION_KEYS
    )
    acquisitions = apply_file_batches(t.acquisitions, ACQUISITION_KEYS, ["merged_into_parent_company"])
    persons = apply_file_batches(
        t.employments, ["person_id"], ["company_id", "employment_title", "start_date", "end_date"], EMPLOYMENT_KEYS
    )
    stints = stint_batches(t.employments)
    known = organizations.select("company_id")
    acquired = acquisitions.join(known.withColumnRenamed("company_id", "parent_company_id"), "parent_company_id", "left_semi").select(
        F.lit(ACQUIRED).alias("type"),
        F.col("parent_company_id").alias("src"),
        F.col("acquired_company_id").alias("dst"),
        "created",
        "updated",
    )
    is_ended = ended(as_of)
    last_touch = F.coalesce("updated", "created")
    person_edges = (
        stints.groupBy("person_id", "company_id")
        .agg(
            F.bool_or(~is_ended).alias("has_open"),
            F.bool_or(is_ended).alias("has_ended"),
            F.min("created").alias("created"),
            F.max(last_touch).alias("_touched"),
        )
        .withColumn("updated", F.when(F.col("_touched") > F.col("created"), F.col("_touched")))
        .join(known, "company_id", "left_semi")
    )
    works = person_edges.where("has_open").select(
        F.lit(WORKS_AT).alias("type"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"), "created", "updated"
    )
    former = person_edges.where("has_ended").select(
        F.lit(EX_EMPLOYEE_OF).alias("type"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"), "created", "updated"
    )
    rejected = (
        rejected_files(t.companies, COMPANY_KEYS).withColumn("record_table", F.lit("company_records"))
        .unionByName(rejected_files(t.acquisitions, ACQUISITION_KEYS).withColumn("record_table", F.lit("acquisition_records")))
        .unionByName(rejected_files(t.employments, EMPLOYMENT_KEYS).withColumn("record_table", F.lit("employment_records")))
    )
    return {
        "organizations": organizations,
        "subsidiaries": subsidiaries,
        "acquisitions": acquisitions,
        "persons": persons,
        "stints": stints,
        "edges": acquired.unionByName(works).unionByName(former),
        "rejected_files": rejected,
    }


TABLE_KEYS = {
    "organizations": ["company_id"],
    "subsidiaries": ["acquired_company_id"],
    "acquisitions": ["parent_company_id", "acquired_company_id"],
    "persons": ["person_id"],
    "stints": ["person_id", "company_id", "start_date"],
    "edges": ["type", "src", "dst"],
}


def _carry_stamps(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Keep ``created`` of keys already stored; a re-applied key gets ``updated``."""
    cond = None
    for k in keys:
        part = new[k].eqNullSafe(old[k])
        cond = part if cond is None else cond & part
    prev = old.select(*[F.col(k) for k in keys], F.col("created").alias("_prev_created"))
    joined = new.alias("n").join(prev.alias("p"), [F.col(f"n.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys], "left")
    was = F.col("_prev_created").isNotNull()
    stamp = F.greatest(F.col("n.created"), F.coalesce(F.col("n.updated"), F.col("n.created")))
    return joined.select(
        *[F.col(f"n.{c}") for c in new.columns if c not in ("created", "updated")],
        F.when(was, F.col("_prev_created")).otherwise(F.col("n.created")).alias("created"),
        F.when(was, stamp).otherwise(F.col("n.updated")).alias("updated"),
    )


def seed_graph_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the graph from the landing record tables and return its edge set.

    Files apply all-or-nothing in (loaded_at, source_file) order, companies
    first, then acquisitions, then employments; files with a null key are
    rejected and recorded in ``rejected_files``.  Every table is written as a
    new complete version of the store at ``store_dir`` (a fresh folder under the
    shared folder by default).  Building again into the same store keeps each
    key's ``created`` and moves only ``updated``.
    """
    store = GraphStore(spark, store_dir or run_dir(spark, "graph"))
    tables = build_graph_tables(spark, data_dir, as_of)
    previous = store.latest()
    if previous is not None:
        for name, keys in TABLE_KEYS.items():
            tables[name] = _carry_stamps(tables[name], store.read(name, previous), keys)
    version = store.write(tables)
    return store.read("edges", version)


# ---------------------------------------------------------------- custom entity

# An entity defined by specification: each company's staff size as its own node
# label, keyed by company id, loaded by the generic batch upsert.
COMPANY_SIZE = EntitySpec(
    name="company_sizes",
    folder="company_sizes",
    topic="company_sizes",
    label="CompanySize",
    keys=("company_id",),
    required=("company_id",),
    fields=(("company_id", "integer"), ("headcount", "integer")),
)


def load_entity(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Nodes of ``spec`` from landing records holding its fields: the generic per-file upsert."""
    values = [f for f in spec.field_names if f not in spec.keys]
    nodes = apply_file_batches(records, list(spec.keys), values, reject_on=list(spec.required))
    return nodes.select(F.lit(spec.label).alias("label"), *nodes.columns)


def custom_entity(spark: SparkSession, data_dir: str, spec: EntitySpec = COMPANY_SIZE) -> DataFrame:
    """Load an entity type given only by its specification, here a size node per company."""
    return load_entity(read_table(spark, data_dir, "company_records"), spec)
