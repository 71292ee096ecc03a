"""Micro-batch handlers: how one batch of feed messages changes the stored companies and statistics.

Every handler is a pure function of (batch, previous tables, stamp) returning
the next tables, built with joins and aggregations only.

Every stored row keeps the feed position of the change that wrote it, and only a
later change replaces it.  So messages may be delivered again, and files may
arrive in any order: the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.order import latest_by
from orgweave.operators.upsert import upsert
from orgweave.sources.entities import BY_TOPIC, COMPANIES
from orgweave.sources.feed import DELIVERY, decode_messages, deliveries, feed_order, message_records, typed_changes

# Where in the feed a stored row's last change stood; null for rows from landing records.
POSITION = "feed_position"
POSITION_TYPE = "struct<offset:bigint,partition:int,pos:int>"


def not_from_feed() -> Column:
    return F.lit(None).cast(POSITION_TYPE)


def set_aside(decoded: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Messages and records that are not applied, with their reason."""
    messages = decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.lit(None).cast("int").alias("pos"), "reason", "value"
    )
    if records is None:
        return messages
    bad = records.where(~F.col("applicable")).select(
        "topic", "partition", "offset", "pos", F.lit("not_applicable").alias("reason"), F.lit(None).cast("binary").alias("value")
    )
    return messages.unionByName(bad)


def last_change(changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The last applicable change per key in feed order, even within one message."""
    placed = changes.where("applicable").withColumn(POSITION, feed_order())
    return latest_by(placed, keys, [*columns, POSITION], order=feed_order())


# ---------------------------------------------------------------- companies


def seed_organizations(companies: DataFrame) -> DataFrame:
    """Organizations from the landing records: each company's last record, created at its first load."""
    rows = companies.where(F.col("company_id").isNotNull())
    last = latest_by(rows, ["company_id"], ["company_name", "headcount"], extra={"created": F.min("loaded_at")})
    return last.withColumns({"updated": F.lit(None).cast("timestamp"), POSITION: not_from_feed()})


def company_batch(batch: DataFrame, state: dict[str, DataFrame], stamp: Column, batch_id: int) -> dict[str, DataFrame]:
    """Apply the companies topic of one micro-batch to ``organizations``."""
    decoded = decode_messages(deliveries(batch.where(F.col("topic") == COMPANIES.topic)))
    changes = typed_changes(message_records(decoded), COMPANIES)
    latest = last_change(changes, ["company_id"], ["company_name", "headcount"])
    organizations = upsert(state["organizations"], latest, ["company_id"], ["company_name", "headcount"], stamp, POSITION)
    return {
        "organizations": organizations,
        "set_aside": set_aside(decoded, changes).withColumn("batch_id", F.lit(batch_id)),
    }


# ---------------------------------------------------------------- statistics


def stats_batch(batch: DataFrame, state: dict[str, DataFrame], stamp: Column, batch_id: int) -> dict[str, DataFrame]:
    """Company writes plus per-topic counts of what was read, decoded and set aside, each delivery counted once."""
    out = company_batch(batch, state, stamp, batch_id)
    fresh = deliveries(batch).join(state["counted"], list(DELIVERY), "left_anti")
    decoded = decode_messages(fresh)
    usable = F.col("valid") & F.col("topic").isin(*BY_TOPIC)
    counts = decoded.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(usable).alias("valid_messages"),
        F.sum(F.when(usable, F.size("elements")).otherwise(0)).cast("bigint").alias("records"),
    )
    if "feed_stats" in state:
        counts = state["feed_stats"].unionByName(counts).groupBy("topic").agg(
            F.sum("messages").alias("messages"), F.sum("valid_messages").alias("valid_messages"), F.sum("records").alias("records")
        )
    out["feed_stats"] = counts
    out["counted"] = state["counted"].unionByName(fresh.select(*DELIVERY))
    return out
