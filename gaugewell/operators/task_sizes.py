"""Repartitioning helpers that scale the number of partitions with the row count.

``spark.sql.shuffle.partitions`` is fixed, and adaptive query execution coalesces partitions by compressed size.
Neither bounds task memory when sorts and window functions need many times that size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# This many readings use a few hundred MB in the widest chain of window functions.
ROWS_PER_TASK = 250_000

# Spark tracks a shuffle block for every pair of map and reduce tasks, so cap the task count.
# Only a higher spark.sql.shuffle.partitions setting raises this cap.
_MAX_TASKS = 100_000


def _num_partitions_args(spark: SparkSession, row_count: int) -> list[int]:
    """Return ``[numPartitions]`` for a repartition call, or ``[]`` if the input is small enough for Spark's default."""
    required_partitions = math.ceil(row_count / ROWS_PER_TASK)
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(parallelism, shuffle_partitions):
        return []
    return [
        min(max(required_partitions, parallelism), max(shuffle_partitions, _MAX_TASKS))
    ]


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition. ``row_count`` may be an estimate."""
    return rows.repartition(*_num_partitions_args(rows.sparkSession, row_count), *keys)


def repartition_by_range(
    rows: DataFrame, sort_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition by ``sort_cols``, with the same partition sizing as ``repartition_by_key``."""
    return rows.repartitionByRange(
        *_num_partitions_args(rows.sparkSession, row_count), *sort_cols
    )
