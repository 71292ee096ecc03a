"""The whole graph, kept current from the change feed.

Version 0 of the store holds the graph of the landing records.  Each micro-batch adds a version with its changes
alone: no stored table is rewritten.  Readers merge.  A version is published whole, so a batch that
failed halfway is done again from the same state.

Every change keeps its feed position, and only a later one replaces it.  So messages may be delivered again, and files may
arrive in any order: the result is the same.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.functions.clock import epoch_millis
from orgweave.functions.dates import parse_job_date
from orgweave.functions.order import ARRIVAL_COLUMNS, arrival_order, latest_by
from orgweave.operators.edges import ACQUIRED, EX_EMPLOYEE_OF, WORKS_AT
from orgweave.operators.records import DEFAULT_AS_OF, dealt_by_person, ended, restrict_to_known
from orgweave.plans.change_table import merged
from orgweave.plans.store import GraphStore
from orgweave.sources.entities import ACQUISITIONS, COMPANIES, PERSONS
from orgweave.sources.feed import decode_messages, deliveries, message_records, typed_changes
from orgweave.sources.tables import RecordTables
from orgweave.streaming.handlers import POSITION, last_change, not_from_feed, seed_organizations, set_aside

PAIR = ["person_id", "company_id"]
STINT_KEYS = [*PAIR, "start_date"]
EDGE = ["type", "src", "dst"]
KEYS = {
    "organizations": ["company_id"],
    "acquisitions": list(ACQUISITIONS.keys),
    "subsidiaries": ["acquired_company_id"],
    "persons": ["person_id"],
    "stints": STINT_KEYS,
}


def landed_jobs(employments: DataFrame, as_of: dt.date) -> DataFrame:
    """Every stint of the landing records.  One stint of each person also holds the person's last record, and one of each pair its status.

    So job records are dealt once for stints, persons and edges.
    """
    rows = dealt_by_person(employments).withColumnsRenamed({"start_date": "start_text", "end_date": "end_text"})
    rows = rows.withColumn("start_date", parse_job_date("start_text"))
    jobs = latest_by(rows, STINT_KEYS, ["employment_title", "start_text", "end_text", *ARRIVAL_COLUMNS], extra={"created": F.min("loaded_at")})
    jobs = jobs.withColumn("end_date", parse_job_date("end_text"))
    person, pair = Window.partitionBy("person_id"), Window.partitionBy(*PAIR)
    is_last = F.row_number().over(person.orderBy(arrival_order().desc())) == 1
    node = F.struct(F.col("start_text").alias("start_date"), F.col("end_text").alias("end_date"), F.min("created").over(person).alias("created"))
    status = F.struct(F.bool_or(~ended(as_of)).over(pair).alias("has_open"), F.bool_or(ended(as_of)).over(pair).alias("has_ended"))
    is_first = F.row_number().over(pair.orderBy("start_date")) == 1
    return jobs.select(*STINT_KEYS, "employment_title", "end_date", "created", F.when(is_last, node).alias("person"), F.when(is_first, status).alias("status"))


def acquired_edges(pairs: DataFrame, known: DataFrame) -> DataFrame:
    return restrict_to_known(pairs, known, "parent_company_id").select(
        F.lit(ACQUIRED).alias("type"), F.col("parent_company_id").alias("src"), F.col("acquired_company_id").alias("dst"), F.lit(True).alias("present")
    )


def person_edges(status: DataFrame, known: DataFrame) -> DataFrame:
    """Both edges of each pair of a person and a known company, and whether they are present."""
    both = [F.struct(F.lit(type).alias("type"), F.col(flag).alias("present")) for type, flag in ((WORKS_AT, "has_open"), (EX_EMPLOYEE_OF, "has_ended"))]
    edges = restrict_to_known(status, known).select(F.col("person_id").alias("src"), F.col("company_id").alias("dst"), F.inline(F.array(*both)))
    return edges.select(*EDGE, "present")


class StoredGraph:
    def __init__(self, store: GraphStore):
        self.store = store

    def seed(self, t: RecordTables, as_of: dt.date) -> None:
        """Stores the graph of all landing rows with non-null keys (no file is rejected), unless there is one."""
        if self.store.latest() is not None:
            return
        acquisitions = t.acquisitions.where(F.col("parent_company_id").isNotNull() & F.col("acquired_company_id").isNotNull())

        def stamped(keys: list[str], columns: list[str]) -> DataFrame:
            last = latest_by(acquisitions, keys, columns, extra={"created": F.min("loaded_at")})
            return last.withColumns({"updated": F.lit(None).cast("timestamp"), POSITION: not_from_feed()})

        tables = {
            "organizations": seed_organizations(t.companies),
            "acquisitions": stamped(KEYS["acquisitions"], ["merged_into_parent_company"]),
            "subsidiaries": stamped(KEYS["subsidiaries"], ["parent_company_id", "merged_into_parent_company"]),
            "jobs": landed_jobs(t.employments, as_of),
        }
        written = {name: self.store.write_table(0, name, rows) for name, rows in tables.items()}
        known = written["organizations"].select("company_id")
        status = written["jobs"].where("status IS NOT NULL").select(*PAIR, "status.*")
        edges = acquired_edges(written["acquisitions"], known).unionByName(person_edges(status, known).where("present"))
        self.store.write_table(0, "edges", edges.select(*EDGE))
        self.store.publish(0)

    def _seeded(self, name: str) -> DataFrame:
        if name not in ("persons", "stints"):
            return self.store.read(name, 0)
        jobs = self.store.read("jobs", 0)
        if name == "persons":
            jobs = jobs.where("person IS NOT NULL").select(*PAIR, "employment_title", "person.*")
        else:
            jobs = jobs.drop("person", "status")
        return jobs.withColumns({"updated": F.lit(None).cast("timestamp"), POSITION: not_from_feed()})

    def _changes(self, name: str) -> list[DataFrame]:
        return [self.store.read(name, version).withColumn("version", F.lit(version)) for version in self.store.versions() if version]

    def rows(self, name: str, columns: list[str]) -> DataFrame:
        """Seeded rows and all their changes, unmerged."""
        return reduce(DataFrame.unionByName, [rows.select(*columns) for rows in (self._seeded(name), *self._changes(name))])

    def table(self, name: str) -> DataFrame:
        """Organizations, acquisitions, subsidiaries, persons or stints as of the latest change; ``updated`` is null for rows that never changed."""
        base, changes = self._seeded(name), self._changes(name)
        if not changes:
            return base
        rows = merged(base, reduce(DataFrame.unionByName, changes).drop("version"), KEYS[name], POSITION, ["created"])
        return rows.withColumn("updated", F.when(~F.col("updated").eqNullSafe(F.col("created")), F.col("updated")))

    def edges(self) -> DataFrame:
        """type, src, dst of every edge as of the latest change."""
        base, changes = self._seeded("edges"), self._changes("edges")
        if not changes:
            return base
        latest = latest_by(reduce(DataFrame.unionByName, changes), EDGE, ["present"], order=F.col("version"))
        return base.join(latest.select(*EDGE), EDGE, "left_anti").unionByName(latest.where("present").select(*EDGE))


def graph_batch_handler(graph: StoredGraph, as_of: dt.date = DEFAULT_AS_OF):
    """A handler applying all three topics, routed by topic.

    Three stages: the batch's typed changes; the changes of nodes, stints and
    acquisitions; then those of the edges that follow from them.
    """

    def handle(batch: DataFrame, state: dict[str, DataFrame], stamp: Column, batch_id: int) -> list:
        decoded = decode_messages(deliveries(batch))
        records = message_records(decoded)
        company = typed_changes(records, COMPANIES)
        acq = typed_changes(records, ACQUISITIONS)
        person = typed_changes(records, PERSONS)
        columns = ["topic", "partition", "offset", "pos", "applicable"]
        parsed = company.select(columns).unionByName(acq.select(columns)).unionByName(person.select(columns))
        changes = {
            "_company_changes": company.where("applicable"),
            "_acquisition_changes": acq.where("applicable"),
            "_person_changes": person.where("applicable"),
            "set_aside": set_aside(decoded, parsed)
            .withColumn("batch_id", F.lit(batch_id))
            .withColumn("batch_millis", epoch_millis(stamp)),
        }

        def upserts(w: dict[str, DataFrame]) -> dict[str, DataFrame]:
            people = w["_person_changes"]
            jobs = people.withColumns({"start_date": parse_job_date("start_date"), "end_date": parse_job_date("end_date")})
            changed = {
                "organizations": (w["_company_changes"], ["company_name", "headcount"]),
                "acquisitions": (w["_acquisition_changes"], ["merged_into_parent_company"]),
                "subsidiaries": (w["_acquisition_changes"], ["parent_company_id", "merged_into_parent_company"]),
                "persons": (people, ["company_id", "employment_title", "start_date", "end_date"]),
                "stints": (jobs, ["employment_title", "end_date"]),
            }
            return {
                name: last_change(rows, KEYS[name], values).withColumns({"created": stamp, "updated": stamp}) for name, (rows, values) in changed.items()
            }

        def edges(w: dict[str, DataFrame]) -> dict[str, DataFrame]:
            before = graph.rows("organizations", ["company_id"])
            arrived = w["organizations"].select("company_id").join(before, "company_id", "left_anti")
            known = before.unionByName(arrived)
            # ACQUIRED edges are never withdrawn: add the batch's pairs and those whose parent just arrived.
            pairs = KEYS["acquisitions"]
            waiting = restrict_to_known(graph.rows("acquisitions", pairs), arrived, "parent_company_id")
            acquired = acquired_edges(w["acquisitions"].select(*pairs).unionByName(waiting).distinct(), known)
            # Person edges are worked out anew for every pair the batch touched or whose company just arrived.
            needed = [*STINT_KEYS, "end_date", POSITION]
            stints = graph.rows("stints", needed)
            touched = stints.join(w["stints"].select(*PAIR), PAIR, "left_semi").unionByName(restrict_to_known(stints, arrived)).unionByName(w["stints"].select(*needed))
            current = latest_by(touched, STINT_KEYS, ["end_date"], order=F.struct(F.col(POSITION).isNotNull(), POSITION))
            status = current.groupBy(*PAIR).agg(F.bool_or(~ended(as_of)).alias("has_open"), F.bool_or(ended(as_of)).alias("has_ended"))
            return {"edges": acquired.unionByName(person_edges(status, known))}

        return [changes, upserts, edges]

    return handle
