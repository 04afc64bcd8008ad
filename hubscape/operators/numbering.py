"""Gap-free numbering across a whole table, without a single-partition window over all rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubscape.session import checkpoint


def with_running_offset(
    df: DataFrame, order_column: str, size: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the exclusive prefix sum of ``size`` ordered by ``order_column``, which must be unique.

    Each range partition is summed independently, so only the per-partition totals go through a single task.
    """
    partitioned = checkpoint(
        df.repartitionByRange(order_column).withColumns(
            {"_range": F.spark_partition_id(), "_size": size}
        )
    )

    def sum_preceding(window) -> Column:
        return F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("_size")

    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum("_size").alias("_size"))
        .select("_range", sum_preceding(Window.orderBy("_range")).alias("_start"))
    )
    offset = F.col("_start") + sum_preceding(
        Window.partitionBy("_range").orderBy(order_column)
    )
    return partitioned.join(partition_offsets, "_range").select(
        *df.columns, offset.alias(output_column)
    )
