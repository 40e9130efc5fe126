"""A global rank without a single-partition window.

``rank() OVER (ORDER BY x)`` with no partition moves every row into one task.
Here the distinct order values (with their multiplicities) are range
partitioned so each task holds one contiguous slice; per-slice totals (one
row per shuffle partition, a bound fixed by configuration) give each slice its
offset, and a running sum inside each slice gives the rest. Folding equal
values first means a value repeated by a third of the rows is still one row
when slices are cut; the join back to the rows is the only place it is large,
and adaptive skew handling splits it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def global_rank(df: DataFrame, order: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a strictly smaller ``order``.

    Rows with equal ``order`` share a rank, as SQL ``rank()`` does.
    """
    spark = df.sparkSession
    counts = df.groupBy(order).agg(F.count("*").alias("_n"))
    # Freeze the range partitioning so slice ids are stable under recomputation.
    sliced = materialize(
        counts.repartitionByRange(order).withColumn("_slice", F.spark_partition_id()), "rank")
    totals = sliced.groupBy("_slice").agg(F.sum("_n").alias("_t")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_slice"]):
        offsets.append((row["_slice"], running))
        running += row["_t"]
    offset_df = spark.createDataFrame(offsets, "_slice int, _offset long")
    within = Window.partitionBy("_slice").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sliced.join(F.broadcast(offset_df), "_slice").select(
        order, (F.col("_offset") + F.sum("_n").over(within) - F.col("_n") + 1).alias(rank_col))
    return df.join(ranked, order, "inner")
