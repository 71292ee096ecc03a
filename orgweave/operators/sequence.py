"""Contiguous row numbers over a total order without a single-partition window.

Rows are range-partitioned on the order (balanced by sampling, so one hot file
or key is split across partitions), the partitioned data is checkpointed so the
partitioning is fixed, each partition's size is counted, and a row's number is
its partition's starting offset plus its rank inside the partition.  The
offsets table has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgweave.session import shared_dir


def with_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number") -> DataFrame:
    """``df`` plus ``name``: 0-based position of each row in ``order`` (which must be unique)."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_base") + rank - 1)
        .drop("_part", "_base")
    )
