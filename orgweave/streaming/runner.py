"""Running a change-feed stream into a versioned store.

Each micro-batch is handed to a handler together with the newest complete
state; the handler returns the next state's tables, which are written as the
version numbered ``batch_id + 1`` with the completion marker written last.  A
handler may return stages: later stages are functions of the tables already
written for the version, read back, so shared results are computed once.
Tables whose name starts with an underscore are intermediates: they are held
in memory for later stages and never written.

* A batch whose version is already complete is skipped, so a replay after a
  restart changes nothing.
* A batch that failed between its table writes left no marker; its replay
  overwrites the unpublished folder, never a version that readers can see.
* Empty micro-batches write nothing.
* Offsets are checkpointed by Spark under ``<store>/_checkpoint``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.plans.store import GraphStore
from orgweave.sources.tables import SCHEMAS

Stage = dict[str, DataFrame] | Callable[[dict[str, DataFrame]], dict[str, DataFrame]]
Handler = Callable[[DataFrame, dict[str, DataFrame], F.Column, int], Stage | list[Stage]]


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "feed_messages.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a stream of messages from the Parquet files of ``folder`` matching ``file_glob``.

    Where that names a folder, as tables of several part files have, all its files are read.
    A Kafka source of the same shape can be used instead:
    ``spark.readStream.format("kafka").option("subscribe", ...)``.
    """
    reader = spark.readStream.schema(SCHEMAS["feed_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = spark._jvm.org.apache.hadoop.fs.Path(folder, file_glob) if "*" not in file_glob else None
    files = table and table.getFileSystem(spark._jsc.hadoopConfiguration())
    if files and files.exists(table) and files.getFileStatus(table).isDirectory():
        return reader.parquet(table.toString())
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def table_names(store: GraphStore, version: int) -> list[str]:
    fs, path = store._fs, store._path
    base = path(store._version_dir(version))
    return [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]


class PlannedStop(RuntimeError):
    """Raised inside a micro-batch to end a run after a chosen number of batches."""


PLANNED_STOP = "planned stop after the requested micro-batches"


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    store: GraphStore,
    handler: Handler,
    trigger_once: bool = True,
    timeout_seconds: float | None = None,
    stop_after_batches: int | None = None,
) -> GraphStore:
    """Apply ``handler`` to every micro-batch of ``stream`` and publish each result in ``store``.

    With ``trigger_once`` (the default) the query processes what is available
    and stops by itself.  ``stop_after_batches`` ends the run once that many
    batches are published: the next batch stops the query before doing any
    work, so it is left uncommitted and a restart with the same store replays
    it from the checkpoint.
    """
    if store.latest() is None:
        raise ValueError("the store needs a seed version before streaming into it")
    done = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.has(version) or batch.isEmpty():
            return
        if stop_after_batches is not None and len(done) >= stop_after_batches:
            raise PlannedStop(PLANNED_STOP)
        previous = store.latest()
        state = {name: store.read(name, previous) for name in table_names(store, previous)}
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        batch = batch.persist()
        held: list[DataFrame] = []
        try:
            stages = handler(batch, state, stamp, batch_id)
            written: dict[str, DataFrame] = {}
            for stage in stages if isinstance(stages, list) else [stages]:
                tables = stage(written) if callable(stage) else stage
                for name, df in tables.items():
                    if name.startswith("_"):
                        held.append(df.persist())
                        written[name] = df
                    else:
                        written[name] = store.write_table(version, name, df)
            store.publish(version)
        finally:
            for df in held:
                df.unpersist()
            batch.unpersist()
        done.append(version)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store.root}/_checkpoint")
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        query.awaitTermination(timeout_seconds)
    except Exception as error:
        if PLANNED_STOP not in str(error):
            raise
    finally:
        if query.isActive:
            query.stop()
    failure = query.exception()
    if failure is not None and PLANNED_STOP not in str(failure):
        raise failure
    return store
