"""A waiting list for feed records whose company hasn't arrived yet.

An acquisition or a job that names an unknown company is listed.  The batch that brings
the company takes its rows off the list and links them.  Batches read the stored tables but write only rows they touch.

Messages can be late: a batch may hold a record that came before one already seen.  First places are therefore
minima, and a link is corrected, or taken back, when an earlier arrival of its company turns up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.records import known_companies
from orgweave.plans.change_table import ChangeTable
from orgweave.session import run_dir
from orgweave.sources.entities import ACQUISITIONS, COMPANIES, PERSONS
from orgweave.sources.feed import decode_messages, deliveries, message_records, typed_changes
from orgweave.sources.tables import load_tables
from orgweave.streaming.entities import run_batches
from orgweave.streaming.runner import read_feed_stream

EDGE = ["kind", "src", "dst"]
PLACE = "struct<timestamp:timestamp,topic:string,offset:bigint,pos:int>"


class WaitingList:
    """``known`` (company_id) are the companies that nobody has to wait for."""

    def __init__(self, spark: SparkSession, root: str, known: DataFrame):
        self.known = known
        self.arrivals = ChangeTable(spark, f"{root}/arrivals", ["company_id"], "batch")
        self.arrivals.seed(spark.createDataFrame([], f"company_id bigint, arrival {PLACE}, batch bigint"))
        # A row waits while ``arrival`` is null, is linked if it came before, and was no orphan otherwise.
        self.rows = ChangeTable(spark, f"{root}/rows", EDGE, "batch")
        self.rows.seed(spark.createDataFrame([], f"kind string, src bigint, dst bigint, company_id bigint, first {PLACE}, arrival {PLACE}, batch bigint"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Lists the batch's orphans and links those whose company it brings.  The same batch may come again."""
        records = message_records(decode_messages(deliveries(batch)))
        place = F.struct("timestamp", "topic", "offset", "pos")
        companies = typed_changes(records, COMPANIES).where("applicable").select("company_id", place.alias("arrival"))
        acquisitions = typed_changes(records, ACQUISITIONS).where("applicable").select(
            F.lit("acquisition").alias("kind"), F.col("parent_company_id").alias("src"), F.col("acquired_company_id").alias("dst"),
            F.col("parent_company_id").alias("company_id"), place.alias("first"),
        )
        jobs = typed_changes(records, PERSONS).where("applicable").select(
            F.lit("employment").alias("kind"), F.col("person_id").alias("src"), F.col("company_id").alias("dst"), "company_id", place.alias("first")
        )
        found = acquisitions.unionByName(jobs).groupBy(*EDGE, "company_id").agg(F.min("first").alias("first"))
        found = found.join(self.known, "company_id", "left_anti").checkpoint()
        arrived = companies.groupBy("company_id").agg(F.min("arrival").alias("arrival")).join(self.known, "company_id", "left_anti")
        before = self.arrivals.read().select("company_id", F.col("arrival").alias("before"))
        earlier = F.col("before").isNull() | (F.col("arrival") < F.col("before"))
        arrived = arrived.join(before, "company_id", "left").where(earlier).select("company_id", "arrival").checkpoint()

        stored = self.rows.read().select(*EDGE, "company_id", "first", F.lit(True).alias("stored"))
        touched = stored.join(arrived, "company_id", "left_semi").unionByName(stored.join(found, EDGE, "left_semi"))
        touched = touched.unionByName(found.withColumn("stored", F.lit(False))).groupBy(*EDGE, "company_id").agg(
            F.min("first").alias("first"), F.max("stored").alias("stored")
        )
        arrival = F.least("arrival", "before")
        rows = touched.join(before, "company_id", "left").join(arrived, "company_id", "left").withColumn("arrival", arrival)
        rows = rows.where(F.col("stored") | F.col("arrival").isNull() | (F.col("first") < F.col("arrival")))
        number = F.lit(batch_id).cast("long").alias("batch")
        self.rows.append(rows.select(*EDGE, "company_id", "first", "arrival", number), batch_id + 1)
        self.arrivals.append(arrived.select("company_id", "arrival", number), batch_id + 1)

    def waiting(self) -> DataFrame:
        """kind, src, dst, company_id and first place of rows whose company hasn't arrived."""
        return self.rows.read().where("arrival IS NULL").select(*EDGE, "company_id", "first")

    def linked(self) -> DataFrame:
        """kind, src, dst of rows that had to wait, with the times of their first record and of their company's arrival."""
        rows = self.rows.read().where("first < arrival")
        return rows.select(*EDGE, F.col("first.timestamp").alias("first_at"), F.col("arrival.timestamp").alias("linked_at"))


def stream_orphan_relink(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed_dir: str | None = None,
    file_glob: str = "feed_messages.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Acquisitions and jobs that arrived in the feed before their company, linked once it arrives."""
    root = store_dir or run_dir(spark, "orphans")
    waiting = WaitingList(spark, root, known_companies(load_tables(spark, data_dir).companies))
    run_batches(read_feed_stream(spark, feed_dir or data_dir, file_glob, max_files_per_trigger), waiting.apply, f"{root}/_checkpoint")
    return waiting.linked()
