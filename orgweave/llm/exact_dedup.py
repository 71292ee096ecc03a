"""Finds texts that are equal but for white space, through cuckoo-filter indexes.

Every text is reduced to the digest of its characters other than white space.
Digests are kept in cuckoo tables: a short tag of each digest sits in one of two
slots groups, so that most lookups end at the tags; where a tag fits, the whole
digest stored beside it decides.  Entries can be deleted again, and a table
that overflows doubles its room and takes its stored entries in anew.

Each task first folds its own rows into a table, so that a text with very many
copies leaves it as one entry; the entries are then dealt out by digest and
folded again.  The result is itself an index: later batches of documents, and
digests to delete, are folded into it in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.text import WHITE_SPACE, documents, filled
from orgweave.session import shared_dir

ENTRY_SCHEMA = "digest binary, n_chars long, keep_id long, group_size long"
_ENTRY_ARROW = pa.schema(
    [("digest", pa.binary()), ("n_chars", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
)

# Entries a bucket of the index holds on average; bounds what one task keeps.
BUCKET_ENTRIES = 50_000

_SLOTS = 4
_MOST_MOVES = 64


class CuckooTable:
    """A map from digests to entries (lists that start with the digest).

    A digest's tag may sit in either of two groups of four slots.  The second
    group follows from the first and the tag alone, so an entry can be moved
    between them without reading its digest.
    """

    def __init__(self, groups: int = 64):
        self._clear(groups)

    def _clear(self, groups: int) -> None:
        self.groups = groups  # a power of two
        self.tags = [0] * (groups * _SLOTS)
        self.entries: list[list | None] = [None] * (groups * _SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "big") + 1
        group = int.from_bytes(digest[8:16], "big") & (self.groups - 1)
        return tag, group, self._other(group, tag)

    def _other(self, group: int, tag: int) -> int:
        return group ^ (tag * 0x5BD1E995 & (self.groups - 1))

    def _slot(self, digest: bytes) -> int:
        tag, *groups = self._places(digest)
        for group in groups:
            for slot in range(group * _SLOTS, group * _SLOTS + _SLOTS):
                if self.tags[slot] == tag and self.entries[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot]

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot >= 0:
            self.tags[slot], self.entries[slot] = 0, None
        return slot >= 0

    def insert(self, entry: list) -> None:
        """Adds an entry whose digest is not in the table."""
        tag, group, other = self._places(entry[0])
        for move in range(_MOST_MOVES):
            for place in (group, other):
                for slot in range(place * _SLOTS, place * _SLOTS + _SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.entries[slot] = tag, entry
                        return
            slot = other * _SLOTS + move % _SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.entries[slot] = self.entries[slot], entry
            group, other = other, self._other(other, tag)
        self._grow(entry)

    def _grow(self, homeless: list) -> None:
        stored = [homeless, *self]
        self._clear(self.groups * 2)
        for entry in stored:
            self.insert(entry)

    def __iter__(self) -> Iterator[list]:
        return (entry for entry in self.entries if entry is not None)


def _rank(n_chars: int, doc_id: int | None) -> tuple:
    """Larger for the row that should stay: most characters, then the smallest id, null ids last."""
    return n_chars, doc_id is not None, -(doc_id or 0)


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per digest.  An entry with group_size 0 deletes what was stored under its digest before."""
    table = CuckooTable()
    for batch in batches:
        for digest, n_chars, keep_id, size in zip(*(batch.column(name).to_pylist() for name in _ENTRY_ARROW.names)):
            entry = table.find(digest)
            if size == 0:
                table.delete(digest)
            elif entry is None:
                table.insert([digest, n_chars, keep_id, size])
            else:
                entry[3] += size
                if _rank(n_chars, keep_id) > _rank(entry[1], entry[2]):
                    entry[1:3] = n_chars, keep_id
    entries = list(table)
    for start in range(0, len(entries), 10_000):
        columns = zip(*entries[start : start + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ENTRY_ARROW.types)], schema=_ENTRY_ARROW)


def _fold_bucket(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches(_fold(table.sort_by("turn").to_batches()), _ENTRY_ARROW)


def fold_index(new: DataFrame, index: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The index with deletions applied and then new entries folded in.

    ``new`` and ``index`` have the columns of ENTRY_SCHEMA, ``deleted`` a column
    digest.  The result has one row per live digest: the row that stays
    (keep_id, n_chars) and how many rows share the text.
    """
    entries = new.mapInArrow(_fold, ENTRY_SCHEMA).withColumn("turn", F.lit(2))
    if index is not None:
        entries = entries.unionByName(index.withColumn("turn", F.lit(0)))
    if deleted is not None:
        none = F.lit(0).cast("long")
        entries = entries.unionByName(
            deleted.select("digest", none.alias("n_chars"), none.alias("keep_id"), none.alias("group_size"), F.lit(1).alias("turn"))
        )
    entries = entries.checkpoint()
    buckets = entries.count() // BUCKET_ENTRIES + 1
    return (
        entries.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(_fold_bucket, ENTRY_SCHEMA)
    )


def text_sha256(text: Column) -> Column:
    """SHA-256 of the text without white space, in hexadecimal digits; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the text without white space) and n_chars (of the whole text)."""
    return docs.select(
        "doc_id", F.unhex(text_sha256(F.col("text"))).alias("digest"), F.length(filled()).cast("long").alias("n_chars")
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts and the row of it that stays.

    Returns one row per document: doc_id, keep_id, group_size, kept and
    text_sha256.  Texts are equal when they are the same without white space;
    null counts as empty, and all empty texts are one group.  The row with the
    most characters stays, then the one with the smallest doc_id.  Rows that
    repeat a doc_id within a group are all marked alike; a null doc_id stays
    only where the whole group has none.
    """
    shared_dir(docs.sparkSession)
    digests = text_digests(docs).checkpoint()
    new = digests.select("digest", "n_chars", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    copied = fold_index(new).where("group_size > 1").select("digest", "keep_id", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(copied, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return find_copies(documents(spark, data_dir))
