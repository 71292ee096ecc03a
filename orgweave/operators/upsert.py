"""Keyed upserts: applying record batches to node and edge tables.

Two forms that give the same state:

* ``apply_file_batches`` applies a whole history of landing files at once.
  Files are batches in (loaded_at, source_file) order; a file holding a null key
  is rejected whole.  Per key, the last record wins; ``created`` is the first
  applied file's load time and ``updated`` the last one's when that is a later
  file.  One aggregation per table, no loop over files.
* ``upsert`` applies one batch to a stored state with a full outer join on the
  keys (null-safe), for micro-batches and incremental loads.  A supplied null
  replaces the stored value; ``created`` is kept and ``updated`` is set when the
  key was already stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.order import arrival_order

FILE_ORDER = ("loaded_at", "source_file")


def file_order() -> Column:
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def rejected_files(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """source_file, loaded_at of files holding a record with a null key."""
    return records.where(any_null(key_columns)).select("source_file", "loaded_at").distinct()


def accepted_records(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Records of the files that hold no null key."""
    return records.join(rejected_files(records, key_columns).select("source_file"), "source_file", "left_anti")


def apply_file_batches(
    records: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    reject_on: Sequence[str] | None = None,
) -> DataFrame:
    """keys + columns + created + updated after applying every accepted file in order.

    ``keys`` are the grouping keys (null start dates group together);
    ``reject_on`` names the columns whose null rejects a file (default: keys).
    """
    applied = accepted_records(records, list(reject_on or keys))
    agg = applied.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), arrival_order()).alias("_last"),
        F.min(file_order()).alias("_first_file"),
        F.max(file_order()).alias("_last_file"),
    )
    return agg.select(
        *keys,
        *[F.col(f"_last.{c}").alias(c) for c in columns],
        F.col("_first_file.loaded_at").alias("created"),
        F.when(F.col("_last_file") != F.col("_first_file"), F.col("_last_file.loaded_at")).alias("updated"),
    )


def upsert(
    state: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    stamp: Column,
    position: str | None = None,
) -> DataFrame:
    """Apply one batch (one row per key) to ``state`` (keys, columns, created, updated).

    Keys match null-safely, so two null start dates are one stint.  Batch
    columns replace stored ones whole, nulls included.  With ``position``, a
    column of both, a stored row only gives way to one of a greater position.
    """
    columns = [*columns, position] if position else columns
    old = state.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        *[F.col(c).alias(f"_o_{c}") for c in columns],
        "created",
        "updated",
        F.lit(True).alias("_in_state"),
    )
    new = batch.select(
        *[F.col(k).alias(f"_n_{k}") for k in keys],
        *[F.col(c).alias(f"_n_{c}") for c in columns],
        F.lit(True).alias("_in_batch"),
    )
    cond = None
    for k in keys:
        part = F.col(f"_o_{k}").eqNullSafe(F.col(f"_n_{k}"))
        cond = part if cond is None else cond & part
    joined = old.join(new, cond, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_state = F.coalesce(F.col("_in_state"), F.lit(False))
    if position:
        in_batch &= F.coalesce(F.col(f"_n_{position}") > F.col(f"_o_{position}"), F.lit(True))
    return joined.select(
        *[F.when(in_batch, F.col(f"_n_{k}")).otherwise(F.col(f"_o_{k}")).alias(k) for k in keys],
        *[F.when(in_batch, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in columns],
        F.when(in_state, F.col("created")).otherwise(stamp).alias("created"),
        F.when(in_state & in_batch, stamp).otherwise(F.col("updated")).alias("updated"),
    )
