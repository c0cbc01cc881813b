"""Distributed row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from gaugewell.operators.joins import lookup_join
from gaugewell.operators.task_sizes import repartition_by_range
from gaugewell.sources.storage import materialize


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    row_count: int = 0,
) -> DataFrame:
    """Number the rows of each group from 0, like ``row_number`` but without shuffling a whole group to one task.

    The rows are range-partitioned, sorted and materialized with an id that is sequential within each partition. The
    cumulative sum then needs only one count per partition and group. ``keys`` must not be null. An approximate
    ``row_count`` bounds the partition size.
    """
    sorted_rows = repartition_by_range(
        rows, [*keys, *order_by], row_count
    ).sortWithinPartitions(*keys, *order_by)
    indexed_rows = materialize(
        sorted_rows.withColumns(
            {"_task": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_task"))
    id_offsets = materialize(
        indexed_rows.groupBy(*keys, "_task")
        .agg(count("*").alias("_count"), F.min("_id").alias("_first"))
        .select(
            *keys,
            "_task",
            (cumulative_count - col("_count") - col("_first")).alias("_shift")
        )
    )
    joined = lookup_join(indexed_rows, id_offsets, [*keys, "_task"])
    return joined.select(*rows.columns, (col("_id") + col("_shift")).alias(name))
