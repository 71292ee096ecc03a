"""Streaming jobs over the change feed, each seeded from the landing tables.

Every job reads ``feed_messages`` of ``data_dir`` as a file stream, processes
what is available and stops by itself; state lives in a versioned store under
the shared folder (a fresh one per run unless ``store_dir`` is given), so a
restarted run resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.records import DEFAULT_AS_OF
from orgweave.plans.feed_jobs import FEED_SQL
from orgweave.plans.sql_parts import parse_date_sql
from orgweave.plans.store import GraphStore
from orgweave.session import run_dir
from orgweave.sources.entities import COMPANIES
from orgweave.sources.feed import decode_messages
from orgweave.sources.tables import load_tables
from orgweave.streaming.graph import StoredGraph, graph_batch_handler
from orgweave.streaming.handlers import (
    company_batch,
    seed_organizations,
    stats_batch,
)
from orgweave.streaming.runner import read_feed_stream, run_stream


def _store(spark: SparkSession, store_dir: str | None, purpose: str) -> GraphStore:
    return GraphStore(spark, store_dir or run_dir(spark, purpose))


def _seed(store: GraphStore, tables: dict[str, DataFrame]) -> None:
    if store.latest() is None:
        store.write(tables, 0)


def run_company_stream(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    store_dir: str | None = None,
    file_glob: str = "feed_messages.parquet",
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> GraphStore:
    """Seed organizations from the landing records of ``data_dir`` (once per store) and
    apply the companies topic read as a stream from ``feed_dir`` (default ``data_dir``).

    Running it again with the same ``store_dir`` resumes from the checkpoint.
    """
    store = _store(spark, store_dir, "company-stream")
    t = load_tables(spark, data_dir)
    _seed(store, {"organizations": seed_organizations(t.companies)})
    stream = read_feed_stream(spark, feed_dir or data_dir, file_glob, max_files_per_trigger).where(
        F.col("topic") == COMPANIES.topic
    )
    return run_stream(spark, stream, store, company_batch, stop_after_batches=stop_after_batches)


def company_change_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Organizations kept current from the companies topic on top of the seeded ones.

    Each micro-batch keeps the last applicable record per company in feed order,
    replaces name and headcount whole (a null clears), stamps the batch's
    processing time, sets bad messages and records aside and publishes a new
    organizations version.
    """
    store = run_company_stream(spark, data_dir, store_dir=store_dir)
    return store.read("organizations").select("company_id", "company_name", "headcount", "created", "updated")


def stream_drain_available(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Process every feed message available at start, then stop, reporting per topic
    what was read, decoded and set aside; organizations are updated as by
    :func:`company_change_stream`."""
    store = _store(spark, store_dir, "drain")
    t = load_tables(spark, data_dir)
    _seed(
        store,
        {
            "organizations": seed_organizations(t.companies),
            "counted": spark.createDataFrame([], "topic string, partition int, offset bigint"),
            "feed_stats": spark.createDataFrame([], "topic string, messages bigint, valid_messages bigint, records bigint"),
        },
    )
    run_stream(spark, read_feed_stream(spark, data_dir), store, stats_batch)
    stats = store.read("feed_stats")
    return stats.select(
        "topic", "messages", "valid_messages", "records", (F.col("messages") - F.col("valid_messages")).alias("set_aside")
    )


def graph_change_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    feed_dir: str | None = None,
    file_glob: str = "feed_messages.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply all three topics, routed by topic, to the seeded graph and return the final edge set.

    Per micro-batch: upsert organizations, subsidiaries, persons, stints and
    acquisitions; add ACQUIRED edges for new pairs and for pairs whose parent
    just arrived; recompute person edges for every person-employer pair the
    batch touched or whose company just arrived (adding and retiring edges);
    set bad messages and records aside.  Only what changes is written.
    """
    graph = StoredGraph(_store(spark, store_dir, "graph-stream"))
    graph.seed(load_tables(spark, data_dir), as_of)
    stream = read_feed_stream(spark, feed_dir or data_dir, file_glob, max_files_per_trigger)
    run_stream(spark, stream, graph.store, graph_batch_handler(graph, as_of))
    return graph.edges()


def feed_hourly_volume(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Deliveries, valid messages and records per topic per hour of message time, over the feed as a stream.

    Spark keeps the per-window counts (and the delivery keys used to drop
    re-delivered messages) in its state store; no watermark is set, so a
    message counts in its own hour however late it arrives.  Each micro-batch's
    updated windows replace theirs in the stored result.
    """
    store = _store(spark, store_dir, "hourly")
    _seed(store, {"hourly": spark.createDataFrame([], "topic string, window_start timestamp, messages bigint, valid bigint, records bigint")})
    decoded = decode_messages(read_feed_stream(spark, data_dir).dropDuplicates(["topic", "partition", "offset"]))
    hourly = decoded.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("messages"),
        F.count_if("valid").alias("valid"),
        F.sum(F.when(F.col("valid"), F.size("elements")).otherwise(0)).cast("bigint").alias("records"),
    ).select("topic", F.col("w.start").alias("window_start"), "messages", "valid", "records")

    def replace_windows(batch: DataFrame, version: int) -> None:
        if store.has(version + 1) or batch.isEmpty():
            return
        previous = store.read("hourly", store.latest())
        merged = previous.join(batch.select("topic", "window_start"), ["topic", "window_start"], "left_anti").unionByName(batch)
        store.write({"hourly": merged}, version + 1)

    query = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(replace_windows)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read("hourly")



# ---------------------------------------------------------------- expected-result statements
# Each stream must end where the equivalent batch computation over the landing
# rows followed by the feed ends.

_INT = "('BIGINT','UBIGINT')"
_APPLICABLE_CTES = f"""{FEED_SQL},
cf AS (
  SELECT "offset", "partition", pos, "timestamp", CAST(json_extract(rec, '$.company_id') AS BIGINT) AS company_id,
         json_extract_string(rec, '$.company_name') AS company_name, CAST(json_extract(rec, '$.headcount') AS BIGINT) AS headcount
  FROM r WHERE topic = 'companies' AND coalesce(json_type(rec, '$.company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.company_name') IN ('VARCHAR','NULL'), true)
    AND coalesce(json_type(rec, '$.headcount') IN ('BIGINT','UBIGINT','NULL'), true)),
af AS (
  SELECT "offset", "partition", pos, "timestamp", CAST(json_extract(rec, '$.parent_company_id') AS BIGINT) AS parent_company_id,
         CAST(json_extract(rec, '$.acquired_company_id') AS BIGINT) AS acquired_company_id
  FROM r WHERE topic = 'acq_companies' AND coalesce(json_type(rec, '$.parent_company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.acquired_company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.merged_into_parent_company') IN ('BOOLEAN','NULL'), true)),
pf AS (
  SELECT "offset", "partition", pos, "timestamp", CAST(json_extract(rec, '$.company_id') AS BIGINT) AS company_id,
         CAST(json_extract(rec, '$.person_id') AS BIGINT) AS person_id,
         json_extract_string(rec, '$.start_date') AS start_date, json_extract_string(rec, '$.end_date') AS end_date
  FROM r WHERE topic = 'persons' AND coalesce(json_type(rec, '$.company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.person_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.employment_title') IN ('VARCHAR','NULL'), true)
    AND coalesce(json_type(rec, '$.start_date') IN ('VARCHAR','NULL'), true)
    AND coalesce(json_type(rec, '$.end_date') IN ('VARCHAR','NULL'), true))"""

COMPANY_CHANGE_STREAM_SQL = f"""{_APPLICABLE_CTES},
allrows AS (
  SELECT company_id, company_name, headcount, 0 AS src, loaded_at AS t, source_file AS f, CAST(pos AS BIGINT) AS p, 0 AS q
  FROM company_records WHERE company_id IS NOT NULL
  UNION ALL
  SELECT company_id, company_name, headcount, 1, NULL, NULL, "offset", pos FROM cf)
SELECT company_id, company_name, headcount FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY src DESC, t DESC NULLS LAST, f DESC NULLS LAST, p DESC, q DESC) AS rn
  FROM allrows) x WHERE rn = 1
"""

GRAPH_CHANGE_STREAM_SQL = f"""{_APPLICABLE_CTES},
known AS (SELECT company_id FROM company_records WHERE company_id IS NOT NULL UNION SELECT company_id FROM cf),
pairs AS (
  SELECT parent_company_id, acquired_company_id FROM acquisition_records
  WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL
  UNION SELECT parent_company_id, acquired_company_id FROM af),
jobs AS (
  SELECT person_id, company_id, {parse_date_sql('start_date')} AS sd, {parse_date_sql('end_date')} AS ed,
         0 AS src, loaded_at AS t, source_file AS f, CAST(pos AS BIGINT) AS p, 0 AS q
  FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL
  UNION ALL
  SELECT person_id, company_id, {parse_date_sql('start_date')}, {parse_date_sql('end_date')}, 1, NULL, NULL, "offset", pos FROM pf),
stints AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, company_id, sd
                                 ORDER BY src DESC, t DESC NULLS LAST, f DESC NULLS LAST, p DESC, q DESC) AS rn
    FROM jobs) x WHERE rn = 1 AND company_id IN (SELECT company_id FROM known)),
status AS (
  SELECT person_id, company_id, bool_or(NOT coalesce(ed < DATE '{DEFAULT_AS_OF.isoformat()}', false)) AS has_open,
         bool_or(coalesce(ed < DATE '{DEFAULT_AS_OF.isoformat()}', false)) AS has_ended
  FROM stints GROUP BY person_id, company_id)
SELECT 'ACQUIRED' AS type, parent_company_id AS src, acquired_company_id AS dst FROM pairs
WHERE parent_company_id IN (SELECT company_id FROM known)
UNION ALL SELECT 'WORKS_AT', person_id, company_id FROM status WHERE has_open
UNION ALL SELECT 'EX_EMPLOYEE_OF', person_id, company_id FROM status WHERE has_ended
"""

STREAM_ORPHAN_RELINK_SQL = f"""{_APPLICABLE_CTES},
landing AS (SELECT DISTINCT company_id FROM company_records WHERE company_id IS NOT NULL),
ordered AS (
  SELECT 'company' AS kind, company_id AS src, company_id AS dst, company_id, "timestamp", topic, "offset", pos
  FROM (SELECT *, 'companies' AS topic FROM cf)
  UNION ALL SELECT 'acquisition', parent_company_id, acquired_company_id, parent_company_id, "timestamp", 'acq_companies', "offset", pos FROM af
  UNION ALL SELECT 'employment', person_id, company_id, company_id, "timestamp", 'persons', "offset", pos FROM pf),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", topic, "offset", pos) AS rk FROM ordered),
arrival AS (
  SELECT company_id, min(rk) AS rk, arg_min("timestamp", rk) AS linked_at FROM ranked
  WHERE kind = 'company' AND company_id NOT IN (SELECT company_id FROM landing) GROUP BY company_id)
SELECT o.kind, o.src, o.dst, min(o."timestamp") AS first_at, any_value(a.linked_at) AS linked_at
FROM ranked o JOIN arrival a ON a.company_id = o.company_id
WHERE o.kind <> 'company' AND o.rk < a.rk
GROUP BY o.kind, o.src, o.dst
"""

STREAM_DRAIN_AVAILABLE_SQL = f"""{FEED_SQL}
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE valid AND topic IN ('companies', 'acq_companies', 'persons')) AS valid_messages,
       CAST(coalesce(sum(len(elems)) FILTER (WHERE valid AND topic IN ('companies', 'acq_companies', 'persons')), 0) AS BIGINT) AS records,
       count(*) - count(*) FILTER (WHERE valid AND topic IN ('companies', 'acq_companies', 'persons')) AS set_aside
FROM v GROUP BY topic
"""

FEED_HOURLY_VOLUME_SQL = f"""{FEED_SQL}
SELECT topic, date_trunc('hour', "timestamp") AS window_start, count(*) AS messages, count(*) FILTER (WHERE valid) AS valid,
       CAST(coalesce(sum(len(elems)) FILTER (WHERE valid), 0) AS BIGINT) AS records
FROM v GROUP BY topic, date_trunc('hour', "timestamp")
"""
