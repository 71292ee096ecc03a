"""A keyed table that is written as changes and merged when read.

The table is a base plus the changes since.  Writing a batch costs only the batch: its rows go into a
new version of their own, and no stored row is read or rewritten.  A reader merges: per key,
the values of the latest change, and from the base whatever the changes don't supply.  ``merge`` folds
changes into a new base; run it now and then as a job of its own, so that reading stays cheap.

Base version n holds all changes up to version n.  Both are kept in versioned stores, so readers see complete versions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.plans.store import GraphStore


def merged(base: DataFrame, changes: DataFrame, keys: Sequence[str], position: str, first: Sequence[str] = ()) -> DataFrame:
    """``base`` with all ``changes``: per key, the values of the latest one by ``position``, and those of the base that no change supplies.

    Columns named in ``first`` keep the base's value; rows that the base lacks get the least that their changes supply.
    """
    replaced = [column for column in changes.columns if column not in (*keys, *first)]
    kept = [column for column in base.columns if column not in (*keys, *replaced)]
    rows = base.withColumn("_stored", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    latest = F.max_by(F.struct(*replaced), F.struct(F.col(position).isNotNull(), position))
    stored = F.max_by(F.struct(F.lit(True), *kept), "_stored")
    one = rows.groupBy(*keys).agg(latest.alias("_latest"), stored.alias("_kept"), *(F.min(column).alias(f"_first_{column}") for column in first))
    values = {column: F.col(f"_latest.{column}" if column in replaced else f"_kept.{column}") for column in [*replaced, *kept]}
    values |= {column: F.when(F.col("_kept").isNull(), F.col(f"_first_{column}")).otherwise(values[column]) for column in first}
    return one.select(*keys, *(values[column].alias(column) for column in base.columns if column not in keys))


class ChangeTable:
    """``keys`` name a row, null being a value like any other; ``position`` is the column by which changes are ordered."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], position: str):
        self.spark = spark
        self.keys, self.position = list(keys), position
        self.bases, self.changes = GraphStore(spark, f"{root}/base"), GraphStore(spark, f"{root}/changes")

    def seed(self, rows: DataFrame) -> None:
        """Stores the first base (one row per key, ``position`` null or the place of its last change), unless there is one."""
        if self.bases.latest() is None:
            self.bases.write({"rows": rows}, 0)

    def append(self, changes: DataFrame, version: int | None = None, **more: DataFrame) -> None:
        """Stores a batch of changes: keys, position and the columns they replace.  ``more`` are tables to keep beside it.

        A version that is stored already is left as it is, so a batch may be delivered again.
        """
        version = (self.changes.latest() or self.bases.latest() or 0) + 1 if version is None else version
        if not self.changes.has(version):
            self.changes.write({"rows": changes, **more}, version)

    def pending(self) -> list[int]:
        """Versions of changes that the newest base doesn't hold."""
        base = self.bases.latest()
        return [version for version in self.changes.versions() if version > base]

    def read(self) -> DataFrame:
        """The table as of the latest change."""
        base, pending = self.bases.read("rows"), self.pending()
        if not pending:
            return base
        changes = self.changes.read("rows", pending[0])
        for version in pending[1:]:
            changes = changes.unionByName(self.changes.read("rows", version))
        return merged(base, changes, self.keys, self.position)

    def merge(self) -> None:
        """Writes a new base that holds all changes so far; the old one stays for those who read it."""
        pending = self.pending()
        if pending:
            self.bases.write({"rows": self.read()}, pending[-1])
