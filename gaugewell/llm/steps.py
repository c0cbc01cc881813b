"""Shared self-join helpers for materializing results and splitting large groups into blocks that fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gaugewell.operators.joins import lookup_join
from gaugewell.sources.storage import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately, so later steps can reuse the disk space."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def split_groups_into_blocks(
    df: DataFrame, group_cols: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Return one row per group and ``part``, with the remaining columns collected as structs in ``members``.

    A group's block count is the sum of ``block_fraction`` over its rows, rounded up. Rows are assigned to blocks by
    hashing the first column not in ``group_cols``.
    """
    member_cols = [name for name in df.columns if name not in group_cols]
    oversized = (
        df.groupBy(*group_cols)
        .agg(ceil(F.sum(block_fraction)).alias("parts"))
        .filter(col("parts") > 1)
    )
    block_id = pmod(xxhash64(member_cols[0]), coalesce("parts", lit(1)))
    return (
        lookup_join(df, oversized, group_cols, "left")
        .groupBy(*group_cols, block_id.alias("part"))
        .agg(collect_list(struct(*member_cols)).alias("members"))
    )
