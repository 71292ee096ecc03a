"""The change feed on a Kafka broker.

Kafka's Spark source yields the same columns the feed table has (topic,
partition, offset, timestamp, value), so every feed job and stream handler
works on either.  These helpers only pass options; they need the
spark-sql-kafka package on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


def read_kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topics as a stream of feed messages, from ``starting_offsets`` on."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*FEED_COLUMNS)


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """One topic read once from the earliest to the latest offset; no consumer group commits."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
        .select(*FEED_COLUMNS)
    )


def write_kafka_messages(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish messages (a ``value`` column, and ``topic`` unless one is given) to the broker."""
    columns = [F.col("value")] + ([] if topic else [F.col("topic")])
    writer = messages.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
