"""The change feed: messages in a message broker's shape.

A message is (topic, partition, offset, timestamp, value) where value is a
UTF-8 JSON array of whole records of the topic's shape.  A delivery is a
distinct (topic, partition, offset); a re-delivered message is dropped.  Raw
tabs inside strings are accepted, as a lenient decoder would.  Messages that
cannot be applied are set aside with the first reason that applies:
``unknown_topic``, ``null_value``, ``not_json`` (including trailing commas and
cut-off text) or ``not_array`` (JSON, but not an array of objects).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions import json as J
from orgweave.sources.entities import BY_TOPIC, EntitySpec

KNOWN_TOPICS = tuple(BY_TOPIC)
DELIVERY = ("topic", "partition", "offset")


def deliveries(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a delivery are identical."""
    return messages.dropDuplicates(list(DELIVERY))


def decode_messages(messages: DataFrame, topics: tuple[str, ...] = KNOWN_TOPICS) -> DataFrame:
    """Adds elements (array of JSON text), valid (one JSON array of objects) and reason (null unless set aside)."""
    text = F.col("value").cast("string")
    value = F.when(F.is_valid_utf8(text), J.single_json_value(text, allow_control_chars=True))

    def verdict(value: Column, elements: Column, objects: Column) -> Column:
        reason = (
            F.when(~F.col("topic").isin(*topics) | F.col("topic").isNull(), F.lit("unknown_topic"))
            .when(F.col("value").isNull(), F.lit("null_value"))
            .when(value.isNull(), F.lit("not_json"))
            .when(~objects, F.lit("not_array"))
        )
        return F.struct(F.when(objects, elements).alias("elements"), objects.alias("valid"), reason.alias("reason"))

    def judged(value: Column) -> Column:
        return J.bound(
            J.array_elements(value),
            lambda elements: J.bound(F.coalesce(J.all_objects(elements), F.lit(False)), lambda objects: verdict(value, elements, objects)),
        )

    # A generated row, unlike a projected one, is not worked out again for filters on it.
    return messages.select(*messages.columns, F.inline(F.array(J.bound(value, judged))))


def message_records(decoded: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp, pos, record (JSON text), v (VARIANT) per element of valid messages."""
    parsed = F.transform("elements", lambda record: F.struct(record.alias("record"), J.parsed(record).alias("v")))
    return decoded.select("topic", "partition", "offset", "timestamp", F.posexplode(parsed).alias("pos", "element")).select(
        "topic", "partition", "offset", "timestamp", "pos", "element.record", "element.v"
    )


def typed_changes(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """The records of the spec's topic with typed fields and ``applicable``.

    A record applies when its required keys are non-null integers and no field
    holds the wrong JSON type; absent fields count as null.  Fields of the wrong
    type are null in the typed columns.
    """
    v = F.col("v")
    rows = records.where(F.col("topic") == spec.topic)
    applicable = J.record_types_ok(v, spec) & J.required_present(v, spec)
    return rows.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("pos").cast("int").alias("pos"),
        *[J.typed_field(v, f, kind).alias(f) for f, kind in spec.fields],
        F.coalesce(applicable, F.lit(False)).alias("applicable"),
    )


def feed_order() -> Column:
    """Order of records within the feed: offset, then partition, then array position."""
    return F.struct("offset", "partition", "pos")
