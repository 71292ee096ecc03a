"""Running totals over an order, per group, computed in parallel.

Rows are range-partitioned on the group and the order, so that one large group
spreads over many partitions.  A row's total is what earlier partitions hold
of its group plus a window inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.session import shared_dir


def running_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` over the group's rows that come earlier.

    Group columns must not hold nulls.  Rows that tie in ``order`` come in any
    one order.  Column names starting with ``_rt_`` are taken.
    """
    shared_dir(rows.sparkSession)
    ranged = (
        rows.withColumns({"_rt_value": value, "_rt_tie": F.monotonically_increasing_id()})
        .repartitionByRange(*group, *order, "_rt_tie")
        .withColumn("_rt_part", F.spark_partition_id())
        .checkpoint()
    )
    keys = ["_rt_part", *group]
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        ranged.groupBy(*keys)
        .agg(F.sum("_rt_value").alias("_rt_sum"))
        .select(*keys, F.coalesce(F.sum("_rt_sum").over(earlier), F.lit(0)).alias("_rt_base"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order, "_rt_tie").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_rt_inside", F.coalesce(F.sum("_rt_value").over(inside), F.lit(0)))
        .join(bases, keys)
        .withColumn(name, F.col("_rt_base") + F.col("_rt_inside"))
        .drop("_rt_value", "_rt_tie", "_rt_part", "_rt_base", "_rt_inside")
    )
