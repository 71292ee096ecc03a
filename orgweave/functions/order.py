"""Arrival order and "last record wins".

Landing records carry no sequence number; they arrive in the order
``(loaded_at, source_file, pos)``.  Keeping the last record per key ranks the
key's records by that order, newest first, and keeps the first, so every column
comes from the same record.  Spark plans the rank-1 filter as a window group
limit that also runs before the shuffle, so a key holding a third of all rows
is reduced map-side.  When other aggregates are wanted in the same pass, one
``max_by`` aggregation over a struct of the columns does the job instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ("loaded_at", "source_file", "pos")


def arrival_order(columns: Sequence[str] = ARRIVAL_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Column | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key with ``columns`` taken from the key's last record.

    ``extra`` maps output names to aggregates computed in the same pass.
    """
    order = arrival_order() if order is None else order
    if not extra:
        newest_first = Window.partitionBy(*keys).orderBy(order.desc())
        ranked = df.select(*keys, *columns, F.row_number().over(newest_first).alias("_rank"))
        return ranked.where(F.col("_rank") == 1).drop("_rank")
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_last")
    return df.groupBy(*keys).agg(picked, *[agg.alias(name) for name, agg in extra.items()]).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in columns], *extra
    )
