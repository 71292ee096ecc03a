"""Jobs over raw landing files: checking, decoding, loading and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.functions.dates import is_bad_date, parse_job_date
from orgweave.operators.sequence import with_row_number
from orgweave.session import run_dir
from orgweave.sources.entities import ACQUISITIONS, BY_FOLDER, COMPANIES, ENTITIES, PERSONS
from orgweave.sources.landing import classified_files, file_elements, landing_report, ok_elements, typed_records
from orgweave.sources.tables import read_table

# Records per published message.
CHUNK_SIZE = 100


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def ingest_landing_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Check every file, write the typed records of ok files to ``out_dir/<folder>``
    and the outcome of every file to ``out_dir/report``; return the report as written.

    Files are parsed once: the parsed elements and the report are held in
    memory for the four writes and released afterwards.  Records carry path,
    position and the file's load time, so later loads can apply files in order.
    """
    classified = classified_files(files).persist()
    elements = file_elements(classified).persist()
    try:
        report = landing_report(files, classified, elements)
        report.write.mode("errorifexists").parquet(f"{out_dir}/report")
        written = spark.read.parquet(f"{out_dir}/report")
        good = elements.join(written.where(F.col("status") == "ok").select("path"), "path", "left_semi")
        for spec in ENTITIES:
            typed_records(good, spec).write.mode("errorifexists").parquet(f"{out_dir}/{spec.folder}")
    finally:
        elements.unpersist()
        classified.unpersist()
    return written


def landing_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every raw landing file, load the records of good ones, and report each file's outcome.

    The typed tables of ok files and the report are written under ``out_dir``
    (a fresh folder under the shared checkpoint folder by default).
    """
    report = ingest_landing_files(spark, _files(spark, data_dir), out_dir or run_dir(spark, "landing"))
    return report.select("path", "kind", "status", "records")


# DuckDB's JSON reader accepts trailing commas, which strict JSON rejects, so the
# expected-result statement rules them out explicitly.
_FILE_CHECK_SQL = """
WITH f AS (
  SELECT path, content, modified, regexp_extract(path, 'landing/raw/([^/]+)/', 1) AS kind,
         content IS NULL OR regexp_matches(content, '^\\s*$') AS blank,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
                   AND NOT regexp_matches(content, ',\\s*[\\]}]') THEN json_extract(content, '$[*]') END AS elems
  FROM landing_files),
e AS (SELECT path, kind, unnest(elems) AS el, generate_subscripts(elems, 1) - 1 AS pos FROM f WHERE elems IS NOT NULL),
typed AS (
  SELECT path, kind, pos, el, json_type(el) = 'OBJECT' AS is_obj,
    CASE kind
      WHEN 'companies' THEN coalesce(json_type(el, '$.company_id') IN ('BIGINT','UBIGINT','NULL'), true)
                        AND coalesce(json_type(el, '$.company_name') IN ('VARCHAR','NULL'), true)
                        AND coalesce(json_type(el, '$.headcount') IN ('BIGINT','UBIGINT','NULL'), true)
      WHEN 'acquisitions' THEN coalesce(json_type(el, '$.parent_company_id') IN ('BIGINT','UBIGINT','NULL'), true)
                        AND coalesce(json_type(el, '$.acquired_company_id') IN ('BIGINT','UBIGINT','NULL'), true)
                        AND coalesce(json_type(el, '$.merged_into_parent_company') IN ('BOOLEAN','NULL'), true)
      WHEN 'persons' THEN coalesce(json_type(el, '$.company_id') IN ('BIGINT','UBIGINT','NULL'), true)
                        AND coalesce(json_type(el, '$.person_id') IN ('BIGINT','UBIGINT','NULL'), true)
                        AND coalesce(json_type(el, '$.employment_title') IN ('VARCHAR','NULL'), true)
                        AND coalesce(json_type(el, '$.start_date') IN ('VARCHAR','NULL'), true)
                        AND coalesce(json_type(el, '$.end_date') IN ('VARCHAR','NULL'), true)
      ELSE true END AS types_ok,
    CASE kind
      WHEN 'companies' THEN coalesce(json_type(el, '$.company_id') <> 'NULL', false)
      WHEN 'acquisitions' THEN coalesce(json_type(el, '$.parent_company_id') <> 'NULL', false)
                           AND coalesce(json_type(el, '$.acquired_company_id') <> 'NULL', false)
      WHEN 'persons' THEN coalesce(json_type(el, '$.person_id') <> 'NULL', false)
                      AND coalesce(json_type(el, '$.company_id') <> 'NULL', false)
      ELSE true END AS keys_ok
  FROM e),
flags AS (SELECT path, bool_or(NOT is_obj) AS not_obj, bool_or(NOT types_ok) AS bad_type, bool_or(NOT keys_ok) AS null_key
          FROM typed GROUP BY path),
report AS (
  SELECT f.path, f.kind, f.modified,
    CASE WHEN f.blank OR (f.elems IS NOT NULL AND len(f.elems) = 0) THEN 'empty'
         WHEN f.elems IS NULL OR coalesce(flags.not_obj, false) THEN 'malformed'
         WHEN coalesce(flags.bad_type, false) THEN 'bad_type'
         WHEN coalesce(flags.null_key, false) THEN 'null_key'
         ELSE 'ok' END AS status,
    len(f.elems) AS n
  FROM f LEFT JOIN flags USING (path))"""

LANDING_FILE_INGEST_SQL = f"""{_FILE_CHECK_SQL}
SELECT path, kind, status, CASE WHEN status = 'ok' THEN CAST(n AS BIGINT) END AS records FROM report
"""


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per array element of every good landing file, as JSON text, with file and position."""
    return ok_elements(_files(spark, data_dir)).select("path", F.col("pos").cast("int").alias("pos"), "element")


JSON_ARRAY_SCAN_SQL = f"""{_FILE_CHECK_SQL}
SELECT t.path, CAST(t.pos AS INTEGER) AS pos, CAST(t.el AS VARCHAR) AS element
FROM typed t JOIN report r ON r.path = t.path AND r.status = 'ok'
"""


def _source(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    spec = BY_FOLDER[folder]
    return typed_records(ok_elements(_files(spark, data_dir)), spec).select("path", "pos", *spec.field_names)


def company_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company records of the good company files, typed, with file and position; strings kept exactly."""
    return _source(spark, data_dir, COMPANIES.folder)


def acquisition_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition records of the good acquisition files, typed, with file and position."""
    return _source(spark, data_dir, ACQUISITIONS.folder)


def employment_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job records of the good person files with dates parsed to calendar dates and a bad-date flag."""
    raw = _source(spark, data_dir, PERSONS.folder)
    return raw.select(
        "path",
        "pos",
        "company_id",
        "person_id",
        "employment_title",
        parse_job_date("start_date").alias("start_date"),
        parse_job_date("end_date").alias("end_date"),
        (is_bad_date("start_date") | is_bad_date("end_date")).alias("bad_date"),
    )


def _source_sql(kind: str, columns: str) -> str:
    return f"""{_FILE_CHECK_SQL}
SELECT t.path, CAST(t.pos AS INTEGER) AS pos, {columns}
FROM typed t JOIN report r ON r.path = t.path AND r.status = 'ok' WHERE t.kind = '{kind}'
"""


COMPANY_SOURCE_SQL = _source_sql(
    "companies",
    "CAST(json_extract(t.el, '$.company_id') AS BIGINT) AS company_id, "
    "json_extract_string(t.el, '$.company_name') AS company_name, "
    "CAST(json_extract(t.el, '$.headcount') AS BIGINT) AS headcount",
)
ACQUISITION_SOURCE_SQL = _source_sql(
    "acquisitions",
    "CAST(json_extract(t.el, '$.parent_company_id') AS BIGINT) AS parent_company_id, "
    "CAST(json_extract(t.el, '$.acquired_company_id') AS BIGINT) AS acquired_company_id, "
    "CAST(json_extract(t.el, '$.merged_into_parent_company') AS BOOLEAN) AS merged_into_parent_company",
)

_DATE_RE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\s*$"
EMPLOYMENT_SOURCE_SQL = f"""
WITH src AS ({_source_sql(
    "persons",
    "CAST(json_extract(t.el, '$.company_id') AS BIGINT) AS company_id, "
    "CAST(json_extract(t.el, '$.person_id') AS BIGINT) AS person_id, "
    "json_extract_string(t.el, '$.employment_title') AS employment_title, "
    "json_extract_string(t.el, '$.start_date') AS s, json_extract_string(t.el, '$.end_date') AS e",
)})
SELECT path, pos, company_id, person_id, employment_title,
       try_cast(regexp_extract(s, '{_DATE_RE}', 1) AS DATE) AS start_date,
       try_cast(regexp_extract(e, '{_DATE_RE}', 1) AS DATE) AS end_date,
       (s IS NOT NULL AND try_cast(regexp_extract(s, '{_DATE_RE}', 1) AS DATE) IS NULL)
       OR (e IS NOT NULL AND try_cast(regexp_extract(e, '{_DATE_RE}', 1) AS DATE) IS NULL) AS bad_date
FROM src
"""


def landing_file_messages(files: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """path, chunk, topic, value, modified: each good file's array cut in order into
    chunks of ``chunk_size`` elements, each chunk a UTF-8 JSON array for the
    file's topic.  A chunk holds a bounded number of elements, so building a
    message never gathers more than ``chunk_size`` rows."""
    elements = ok_elements(files)
    topic = None
    for spec in ENTITIES:
        topic = (F.when if topic is None else topic.when)(F.col("kind") == spec.folder, F.lit(spec.topic))
    chunks = elements.groupBy("path", "kind", "modified", (F.col("pos") / chunk_size).cast("int").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "element"))).alias("_parts")
    )
    text = F.concat(F.lit("["), F.array_join(F.transform("_parts", lambda p: p["element"]), ","), F.lit("]"))
    return chunks.select("path", "chunk", topic.alias("topic"), F.encode(text, "UTF-8").alias("value"), "modified")


def publish_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Turn good landing files into change messages and write them, in the
    broker's shape, to files under ``out_dir`` (a fresh folder under the shared
    folder by default); return path, chunk, topic and value as written.

    Messages are numbered and written in the order of (modified, path, chunk), in which the files landed.
    The number is the message's ``offset``: it rises within each topic, with gaps where other topics' messages come between.
    """
    out_dir = out_dir or run_dir(spark, "publish-files")
    messages = landing_file_messages(_files(spark, data_dir), chunk_size).withColumnRenamed("modified", "timestamp")
    numbered = with_row_number(messages, ["timestamp", "path", "chunk"], "offset").withColumn("partition", F.lit(0))
    write_messages(numbered.select("path", "chunk", "topic", "partition", "offset", "timestamp", "value").orderBy("offset"), out_dir)
    return spark.read.parquet(out_dir).select("path", "chunk", "topic", "value")


def write_messages(messages: DataFrame, out_dir: str) -> None:
    """Write messages in the broker's shape (topic, partition, offset, timestamp, value) plus their ordering columns to Parquet."""
    messages.write.mode("errorifexists").parquet(out_dir)
