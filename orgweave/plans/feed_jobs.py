"""Batch jobs over the change feed: decoding, routing, set-aside messages, lateness,
and applying changes on top of the landing state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.functions.order import latest_by
from orgweave.session import run_dir
from orgweave.sources.entities import ACQUISITIONS, BY_TOPIC, COMPANIES
from orgweave.sources.feed import decode_messages, deliveries, message_records, typed_changes
from orgweave.sources.tables import read_table


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(deliveries(read_table(spark, data_dir, "feed_messages")))


def explode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each valid message, any topic, with its text and array position.

    The array is parsed as JSON, so a pipe or tab inside a value never splits a
    record and an empty array gives no row.
    """
    records = message_records(_decoded(spark, data_dir))
    return records.select("topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "record")


# DuckDB's JSON reader accepts trailing commas and rejects raw tabs inside
# strings; the expected-result statements rule out the first and escape the second.
FEED_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_messages),
m AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         replace(decode(value), chr(9), '\\t') AS txt FROM d),
c AS (
  SELECT *,
    CASE WHEN txt IS NOT NULL AND trim(txt) <> '' AND json_valid(txt)
              AND NOT regexp_matches(txt, ',\\s*[\\]}]') THEN true ELSE false END AS is_json,
    CASE WHEN txt IS NOT NULL AND json_valid(txt) AND NOT regexp_matches(txt, ',\\s*[\\]}]')
              AND json_type(txt) = 'ARRAY' THEN json_extract(txt, '$[*]') END AS elems
  FROM m),
v AS (
  SELECT *, elems IS NOT NULL AND len(list_filter(elems, lambda e: json_type(e) <> 'OBJECT')) = 0 AS valid,
    CASE WHEN topic IS NULL OR topic NOT IN ('companies', 'acq_companies', 'persons') THEN 'unknown_topic'
         WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_json THEN 'not_json'
         WHEN NOT (elems IS NOT NULL AND len(list_filter(elems, lambda e: json_type(e) <> 'OBJECT')) = 0) THEN 'not_array'
    END AS reason
  FROM c),
r AS (
  SELECT topic, "partition", "offset", "timestamp", unnest(elems) AS rec, generate_subscripts(elems, 1) - 1 AS pos
  FROM v WHERE valid)"""

EXPLODE_MESSAGES_SQL = f"""{FEED_SQL}
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, CAST(rec AS VARCHAR) AS record FROM r
"""

DEFAULT_TOPIC = "companies"


def change_feed_read(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decode one topic from the earliest offset as a plain read; no consumer position moves."""
    records = message_records(_decoded(spark, data_dir)).where(F.col("topic") == topic)
    return records.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "timestamp", "record")


CHANGE_FEED_READ_SQL = f"""{FEED_SQL}
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, "timestamp", CAST(rec AS VARCHAR) AS record
FROM r WHERE topic = '{DEFAULT_TOPIC}'
"""


def parse_company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company change records with typed columns and whether each can be applied."""
    changes = typed_changes(message_records(_decoded(spark, data_dir)), COMPANIES)
    return changes.select("offset", "pos", *COMPANIES.field_names, "applicable")


_INT = "('BIGINT','UBIGINT')"
PARSE_COMPANY_CHANGES_SQL = f"""{FEED_SQL},
t AS (
  SELECT "offset", pos, rec,
    coalesce(json_type(rec, '$.company_id') IN {_INT}, false) AS id_ok,
    coalesce(json_type(rec, '$.company_name') IN ('VARCHAR','NULL'), true) AS name_ok,
    coalesce(json_type(rec, '$.headcount') IN ('BIGINT','UBIGINT','NULL'), true) AS hc_ok
  FROM r WHERE topic = 'companies')
SELECT "offset", CAST(pos AS INTEGER) AS pos,
  CASE WHEN id_ok THEN CAST(json_extract(rec, '$.company_id') AS BIGINT) END AS company_id,
  CASE WHEN name_ok THEN json_extract_string(rec, '$.company_name') END AS company_name,
  CASE WHEN hc_ok THEN CAST(json_extract(rec, '$.headcount') AS BIGINT) END AS headcount,
  id_ok AND name_ok AND hc_ok AS applicable
FROM t
"""


def quarantine_messages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Deliveries that must be set aside, with the first reason that applies.

    They are written, bytes included, to a quarantine table under
    ``quarantine_dir`` (a fresh folder under the shared folder by default) and
    returned as written.
    """
    quarantine_dir = quarantine_dir or run_dir(spark, "quarantine")
    write_quarantine(_decoded(spark, data_dir), quarantine_dir)
    return spark.read.parquet(quarantine_dir).select("topic", "partition", "offset", "timestamp", "reason")


def write_quarantine(decoded: DataFrame, out_dir: str) -> None:
    """Write set-aside messages, bytes included, with their reason."""
    decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    ).write.mode("append").parquet(out_dir)


QUARANTINE_MESSAGES_SQL = f"""{FEED_SQL}
SELECT topic, "partition", "offset", "timestamp", reason FROM v WHERE reason IS NOT NULL
"""


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic present with its node label and key columns, and its number of deliveries."""
    counts = (
        read_table(spark, data_dir, "feed_messages")
        .select("topic", "partition", "offset")
        .distinct()
        .groupBy("topic")
        .agg(F.count("*").alias("messages"))
    )
    routes = counts.sparkSession.createDataFrame(
        [(t, spec.label, list(spec.keys)) for t, spec in BY_TOPIC.items()],
        "topic string, label string, key_columns array<string>",
    )
    return counts.join(F.broadcast(routes), "topic", "left").select(
        "topic", "label", "key_columns", F.col("label").isNotNull().alias("known"), "messages"
    )


ROUTE_TOPICS_SQL = """
WITH c AS (SELECT topic, count(*) AS messages FROM (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages) GROUP BY topic)
SELECT topic,
  CASE topic WHEN 'companies' THEN 'Organization' WHEN 'acq_companies' THEN 'Subsidiary' WHEN 'persons' THEN 'Person' END AS label,
  CASE topic WHEN 'companies' THEN ['company_id'] WHEN 'acq_companies' THEN ['parent_company_id', 'acquired_company_id']
             WHEN 'persons' THEN ['person_id'] END AS key_columns,
  topic IN ('companies', 'acq_companies', 'persons') AS known, messages
FROM c
"""

# Offsets per bucket when finding late messages; each bucket is one bounded window.
LATE_BUCKET = 100_000


def _with_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, offset, timestamp of every delivery, and lag_seconds of the late ones.

    The running maximum of earlier timestamps is computed in two levels so no
    window spans a whole topic partition: offsets are cut into buckets, each
    bucket's maximum is carried forward over the (few) buckets, and a window
    inside each bucket finishes the job.
    """
    msgs = deliveries(read_table(spark, data_dir, "feed_messages")).select(
        "topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / LATE_BUCKET).alias("bucket")
    )
    part = ["topic", "partition"]
    bucket_max = msgs.groupBy(*part, "bucket").agg(F.max("timestamp").alias("bmax"))
    before = Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(*part, "bucket", F.max("bmax").over(before).alias("carry"))
    inside = Window.partitionBy(*part, "bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = msgs.join(carried, [*part, "bucket"]).select(
        *part,
        "offset",
        "timestamp",
        F.greatest(F.max("timestamp").over(inside), F.col("carry")).alias("prev_max"),
    )
    lag = F.floor((F.unix_micros("prev_max") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return with_prev.select(*part, "offset", "timestamp", F.when(F.col("timestamp") < F.col("prev_max"), lag).alias("lag_seconds"))


def feed_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose producer time is earlier than that of some lower offset, and by how many whole seconds."""
    return _with_lag(spark, data_dir).where("lag_seconds IS NOT NULL")


FEED_LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_messages),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(prev_max) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE "timestamp" < prev_max
"""


def feed_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day of message time: deliveries, late ones, and how late those were at most and in 95% of cases."""
    return _with_lag(spark, data_dir).groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count("lag_seconds").alias("late"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.expr("CAST(percentile_disc(0.95) WITHIN GROUP (ORDER BY lag_seconds) AS BIGINT)").alias("p95_lag_seconds"),
    )


FEED_LAG_BY_TOPIC_SQL = f"""
WITH lags AS (SELECT topic, "partition", "offset", lag_seconds FROM ({FEED_LATE_MESSAGES_SQL})),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_messages),
rows AS (
  SELECT d.topic, CAST(d."timestamp" AS DATE) AS day, l.lag_seconds,
         row_number() OVER (PARTITION BY d.topic, CAST(d."timestamp" AS DATE) ORDER BY l.lag_seconds NULLS LAST) AS nth,
         count(l.lag_seconds) OVER (PARTITION BY d.topic, CAST(d."timestamp" AS DATE)) AS late
  FROM d LEFT JOIN lags l USING (topic, "partition", "offset"))
SELECT topic, day, count(*) AS messages, count(lag_seconds) AS late, max(lag_seconds) AS max_lag_seconds,
       min(lag_seconds) FILTER (WHERE nth * 100 >= late * 95) AS p95_lag_seconds
FROM rows GROUP BY topic, day
"""


def patch_acquisitions_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition pairs from the landing records, patched on their composite key by the acq_companies topic.

    A change inserts the pair or sets its merged flag; the last change by
    (offset, array position) wins.  One aggregation over landing and feed rows
    together, ordered landing first.
    """
    landing = read_table(spark, data_dir, "acquisition_records")
    keys = ["parent_company_id", "acquired_company_id"]
    start = landing.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull()).select(
        *keys,
        "merged_into_parent_company",
        F.struct(
            F.lit(0).alias("src"),
            F.col("loaded_at").alias("t"),
            F.col("source_file").alias("f"),
            F.col("pos").cast("long").alias("p"),
            F.lit(0).cast("long").alias("q"),
        ).alias("_order"),
    )
    changes = typed_changes(message_records(_decoded(spark, data_dir)), ACQUISITIONS).where("applicable")
    patched = changes.select(
        *keys,
        "merged_into_parent_company",
        F.struct(
            F.lit(1).alias("src"),
            F.lit(None).cast("timestamp").alias("t"),
            F.lit(None).cast("string").alias("f"),
            F.col("offset").alias("p"),
            F.col("pos").cast("long").alias("q"),
        ).alias("_order"),
    )
    return latest_by(start.unionByName(patched), keys, ["merged_into_parent_company"], order=F.col("_order"))


PATCH_ACQUISITIONS_FROM_FEED_SQL = f"""{FEED_SQL},
ch AS (
  SELECT "offset", pos, rec FROM r WHERE topic = 'acq_companies'
    AND coalesce(json_type(rec, '$.parent_company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.acquired_company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.merged_into_parent_company') IN ('BOOLEAN','NULL'), true)),
allrows AS (
  SELECT parent_company_id, acquired_company_id, merged_into_parent_company,
         0 AS src, loaded_at AS t, source_file AS f, CAST(pos AS BIGINT) AS p, 0 AS q
  FROM acquisition_records WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL
  UNION ALL
  SELECT CAST(json_extract(rec, '$.parent_company_id') AS BIGINT), CAST(json_extract(rec, '$.acquired_company_id') AS BIGINT),
         CAST(json_extract(rec, '$.merged_into_parent_company') AS BOOLEAN), 1, NULL, NULL, "offset", pos
  FROM ch)
SELECT parent_company_id, acquired_company_id, merged_into_parent_company FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_company_id, acquired_company_id
                               ORDER BY src DESC, t DESC NULLS LAST, f DESC NULLS LAST, p DESC, q DESC) AS rn
  FROM allrows) x WHERE rn = 1
"""


# Records per chunk of a company's history: a landing file is cut into chunks of
# this many positions, the feed into chunks of this many offsets.
HISTORY_CHUNK = 100_000


def organization_history(spark: SparkSession, data_dir: str, chunk_size: int = HISTORY_CHUNK) -> DataFrame:
    """Each company's versions over the landing files and then the change feed, with validity periods.

    A record opens a new version when its (company_name, headcount) differs,
    nulls equal, from the company's current one.

    A company re-sent throughout the data is never sorted in one task: its
    records are cut into chunks (a landing file's positions, or a range of feed
    offsets), windows run per company and chunk, and chunk boundaries are
    stitched with a per-chunk table that is far smaller than the records.
    """
    landing = read_table(spark, data_dir, "company_records").where(F.col("company_id").isNotNull())
    start = landing.select(
        "company_id",
        "company_name",
        "headcount",
        F.col("loaded_at").alias("valid_from"),
        F.struct(
            F.lit(0).alias("src"), F.col("loaded_at").alias("t"), F.col("source_file").alias("f"),
            F.col("pos").cast("long").alias("p"), F.lit(0).cast("long").alias("q"),
        ).alias("_order"),
        F.struct(
            F.lit(0).alias("src"), F.col("loaded_at").alias("t"), F.col("source_file").alias("f"),
            F.floor(F.col("pos") / chunk_size).alias("b"),
        ).alias("_chunk"),
    )
    changes = typed_changes(message_records(_decoded(spark, data_dir)), COMPANIES).where("applicable")
    feed = changes.select(
        "company_id",
        "company_name",
        "headcount",
        F.col("timestamp").alias("valid_from"),
        F.struct(
            F.lit(1).alias("src"), F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("string").alias("f"),
            F.col("offset").alias("p"), F.col("pos").cast("long").alias("q"),
        ).alias("_order"),
        F.struct(
            F.lit(1).alias("src"), F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("string").alias("f"),
            F.floor(F.col("offset") / chunk_size).alias("b"),
        ).alias("_chunk"),
    )
    rows = start.unionByName(feed)
    value = F.struct("company_name", "headcount")
    in_chunk = Window.partitionBy("company_id", "_chunk").orderBy("_order")
    by_chunk = Window.partitionBy("company_id").orderBy("_chunk")

    # The last value of each chunk, handed to the first record of the next chunk.
    chunk_last = rows.groupBy("company_id", "_chunk").agg(F.max_by(value, "_order").alias("_last"))
    chunk_prev = chunk_last.select("company_id", "_chunk", F.lag("_last").over(by_chunk).alias("_prev_chunk"))
    marked = rows.select(
        "*",
        F.lag(value).over(in_chunk).alias("_prev_in_chunk"),
        (F.row_number().over(in_chunk) == 1).alias("_first_in_chunk"),
    ).join(chunk_prev, ["company_id", "_chunk"])
    previous = F.when(F.col("_first_in_chunk"), F.col("_prev_chunk")).otherwise(F.col("_prev_in_chunk"))
    opened = marked.where(previous.isNull() | ~value.eqNullSafe(previous)).select(
        "company_id", "company_name", "headcount", "valid_from", "_order", "_chunk"
    )

    # Version numbers and validity ends: within a chunk by window, across chunks
    # by the chunk's count of versions and its first version's start.
    per_chunk = opened.groupBy("company_id", "_chunk").agg(
        F.count("*").alias("_n"), F.min_by("valid_from", "_order").alias("_first_from")
    )
    carried = per_chunk.select(
        "company_id",
        "_chunk",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first_from").over(by_chunk).alias("_next_from"),
        F.lead("_n").over(by_chunk).isNotNull().alias("_has_next"),
    )
    numbered = opened.select(
        "*",
        F.row_number().over(in_chunk).alias("_k"),
        F.lead("valid_from").over(in_chunk).alias("_lead_from"),
        F.lead("valid_from").over(in_chunk).isNull().alias("_last_in_chunk"),
    ).join(carried, ["company_id", "_chunk"])
    return numbered.select(
        "company_id",
        (F.col("_before") + F.col("_k")).cast("int").alias("version"),
        "company_name",
        "headcount",
        "valid_from",
        F.when(F.col("_last_in_chunk"), F.col("_next_from")).otherwise(F.col("_lead_from")).alias("valid_to"),
        (F.col("_last_in_chunk") & ~F.col("_has_next")).alias("is_current"),
    )


ORGANIZATION_HISTORY_SQL = f"""{FEED_SQL},
ch AS (
  SELECT "offset", pos, "timestamp", rec FROM r WHERE topic = 'companies'
    AND coalesce(json_type(rec, '$.company_id') IN {_INT}, false)
    AND coalesce(json_type(rec, '$.company_name') IN ('VARCHAR','NULL'), true)
    AND coalesce(json_type(rec, '$.headcount') IN ('BIGINT','UBIGINT','NULL'), true)),
allrows AS (
  SELECT company_id, company_name, headcount, loaded_at AS valid_from,
         0 AS src, loaded_at AS t, source_file AS f, CAST(pos AS BIGINT) AS p, 0 AS q
  FROM company_records WHERE company_id IS NOT NULL
  UNION ALL
  SELECT CAST(json_extract(rec, '$.company_id') AS BIGINT), json_extract_string(rec, '$.company_name'),
         CAST(json_extract(rec, '$.headcount') AS BIGINT), "timestamp", 1, NULL, NULL, "offset", pos
  FROM ch),
seq AS (
  SELECT *, lag(company_name) OVER o AS pn, lag(headcount) OVER o AS ph, row_number() OVER o AS k
  FROM allrows WINDOW o AS (PARTITION BY company_id ORDER BY src, t NULLS LAST, f NULLS LAST, p, q)),
opened AS (
  SELECT * FROM seq WHERE k = 1 OR company_name IS DISTINCT FROM pn OR headcount IS DISTINCT FROM ph)
SELECT company_id,
       CAST(row_number() OVER v AS INTEGER) AS version, company_name, headcount, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM opened WINDOW v AS (PARTITION BY company_id ORDER BY src, t NULLS LAST, f NULLS LAST, p, q)
"""
