"""Global ranks without a single-partition window.

A window ordered over a whole table runs in one task. Here the rows are
range partitioned on the order key instead, so each partition holds a
contiguous run of keys; the per-partition row counts (one tiny row per
partition) give each partition's starting rank, and a rank inside the
partition plus that offset is the global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starframe.session import checkpoint_root


def global_row_number(df: DataFrame, order_col: str | list[str], out_col: str = "rank") -> DataFrame:
    """Add a 0-based rank by ascending ``order_col`` (one or several columns).

    Ties are broken arbitrarily; the ranked table is checkpointed, so the
    ranks stay fixed once computed.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    checkpoint_root(df.sparkSession)
    parted = (df.repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id()))
    parted = parted.checkpoint(eager=True)
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running sum is a tiny single-task window.
    offsets = counts.select("_part", F.coalesce(
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (parted.withColumn("_local", F.row_number().over(local) - 1)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))
