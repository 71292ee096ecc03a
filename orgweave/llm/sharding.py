"""Assigns rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so no ring or
lookup table is kept.  Going from n to n + 1 shards moves about one row in
n + 1, each of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.running import running_total
from orgweave.llm.text import documents, filled

SHARDS = 40


def jump_shard(key: Column, shards: int) -> Column:
    """The key's shard, 0 to ``shards`` - 1.  Null keys count as one key.

    The key seeds a row of random numbers r in (0, 1].  From shard b the key
    jumps to floor((b + 1) / r); its shard is the last one it lands on before
    it would jump past the end.  Every jump goes forward, so there are
    at most ``shards`` of them.
    """

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        landed = state["next"]
        return F.when(landed >= shards, state).otherwise(
            F.struct(landed.alias("shard"), F.floor((landed + 1) / draw).alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (always ``key``), shard, slot (0, 1, 2, ... within the shard, by doc_id)
    and grown_shard (the shard if there were one more).  A null text counts as
    empty.  Rows with the same doc_id, null included, share a shard and take
    separate slots.  An empty table gives an empty result.
    """
    text = filled()
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    numbered = running_total(placed, ["shard"], ["doc_id", "text_crc32"], F.lit(1).cast("long"), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards."""
    return shard_documents(documents(spark, data_dir))
