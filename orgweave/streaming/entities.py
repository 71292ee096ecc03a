"""Streams of changes for any entity, given its specification, its messages and a writer.

Nothing here knows an entity, a source or a store: ``run_entity_stream`` reads the messages it is handed, brings
them into the shape that the specification names, and hands each batch to the writer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.records import stints
from orgweave.plans.change_table import ChangeTable
from orgweave.plans.feed_jobs import FEED_SQL
from orgweave.plans.sql_parts import parse_date_sql
from orgweave.session import run_dir
from orgweave.sources.entities import EntitySpec
from orgweave.sources.feed import decode_messages, deliveries, message_records, typed_changes
from orgweave.sources.tables import read_table
from orgweave.streaming.handlers import POSITION, last_change, not_from_feed, set_aside
from orgweave.streaming.runner import read_feed_stream

# Takes a batch's changes (one row per key), what was set aside with its reason, and the batch's number.  It may get a batch again after a failure.
Writer = Callable[[DataFrame, DataFrame, int], None]

JOBS = EntitySpec(
    name="jobs",
    folder="persons",
    topic="persons",
    label="Job",
    keys=("person_id", "company_id", "start_date"),
    required=("person_id", "company_id"),
    fields=(
        ("person_id", "integer"),
        ("company_id", "integer"),
        ("start_date", "date"),
        ("employment_title", "string"),
        ("end_date", "date"),
    ),
)


def entity_changes(messages: DataFrame, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """The last change per key of the entity's topic, with its feed position, and what can't be applied."""
    decoded = decode_messages(deliveries(messages.where(F.col("topic") == spec.topic)), (spec.topic,))
    changes = typed_changes(message_records(decoded), spec)
    values = [field for field in spec.field_names if field not in spec.keys]
    return last_change(changes, list(spec.keys), values), set_aside(decoded, changes)


def run_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Hands all that is there to ``apply``, batch by batch, then stops.

    Offsets are kept in ``checkpoint_dir``: another run with the same folder goes on where this one ended.
    """

    def held(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(held).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def run_entity_stream(stream: DataFrame, spec: EntitySpec, write: Writer, checkpoint_dir: str) -> None:
    """Hands the entity's changes to ``write``, batch by batch, until all messages that are there have been read.

    ``stream`` has the feed's columns, from whatever source.
    """
    run_batches(stream, lambda batch, batch_id: write(*entity_changes(batch, spec), batch_id), checkpoint_dir)


def table_writer(table: ChangeTable) -> Writer:
    """Stores each batch as one version of changes, with what was set aside beside it."""
    return lambda changes, rejected, batch_id: table.append(changes, batch_id + 1, set_aside=rejected)


def custom_entity_stream(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, table_dir: str | None = None, write: Writer | None = None
) -> DataFrame:
    """Jobs as an entity of their own, seeded from the landing records and kept current from the feed.

    The feed knows nothing of the landing file a job came from, so that column keeps its stored value, and is null for new jobs.
    ``stream`` and ``write`` replace the feed of ``data_dir`` and the writer to the table under ``table_dir``, which is returned.
    """
    root = table_dir or run_dir(spark, "jobs-stream")
    table = ChangeTable(spark, f"{root}/jobs", JOBS.keys, POSITION)
    seed = stints(read_table(spark, data_dir, "employment_records"), ("employment_title", "end_date", "source_file"))
    table.seed(seed.withColumn(POSITION, not_from_feed()))
    stream = read_feed_stream(spark, data_dir) if stream is None else stream
    run_entity_stream(stream, JOBS, write or table_writer(table), f"{root}/_checkpoint")
    return table.read().select(*JOBS.field_names, "source_file")


CUSTOM_ENTITY_STREAM_SQL = f"""{FEED_SQL},
jobs AS (
  SELECT person_id, company_id, {parse_date_sql('start_date')} AS start_date, employment_title, {parse_date_sql('end_date')} AS end_date,
         source_file, 0 AS from_feed, loaded_at, source_file AS f, CAST(pos AS BIGINT) AS p, 0 AS part, 0 AS q
  FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL
  UNION ALL
  SELECT CAST(json_extract(rec, '$.person_id') AS BIGINT), CAST(json_extract(rec, '$.company_id') AS BIGINT),
         {parse_date_sql("json_extract_string(rec, '$.start_date')")}, json_extract_string(rec, '$.employment_title'),
         {parse_date_sql("json_extract_string(rec, '$.end_date')")}, NULL, 1, NULL, NULL, "offset", "partition", pos
  FROM r WHERE topic = 'persons' AND coalesce(json_type(rec, '$.company_id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(rec, '$.person_id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(rec, '$.employment_title') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(rec, '$.start_date') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(rec, '$.end_date') IN ('VARCHAR', 'NULL'), true)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, company_id, start_date
                               ORDER BY from_feed DESC, loaded_at DESC NULLS LAST, f DESC NULLS LAST, p DESC, part DESC, q DESC) AS newest,
         row_number() OVER (PARTITION BY person_id, company_id, start_date
                            ORDER BY from_feed, loaded_at DESC NULLS LAST, f DESC NULLS LAST, p DESC, part DESC, q DESC) AS landed
  FROM jobs)
SELECT n.person_id, n.company_id, n.start_date, n.employment_title, n.end_date, l.source_file
FROM ranked n JOIN ranked l ON n.person_id = l.person_id AND n.company_id = l.company_id AND n.start_date IS NOT DISTINCT FROM l.start_date
WHERE n.newest = 1 AND l.landed = 1
"""
