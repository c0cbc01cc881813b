"""Skew handling: process the few very large groups of a table separately from the many small ones."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, struct, when, xxhash64

from gaugewell.operators.task_sizes import repartition_by_key

# Group sizes that a single task processes in about a second and about a minute, respectively.
SMALL_GROUP_ROWS = 100_000
HUGE_GROUP_ROWS = 10_000_000

_MAX_LISTED_GROUPS = 1000

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LargeGroups:
    """Groups that are too large for a single task, identified by the ``hashes`` of their keys.

    ``names`` maps each string key column to its values in those groups. Unlike hashes, these allow predicate pushdown.
    ``overload`` is the ratio of the largest group's size to the size threshold.
    ``total_rows`` is the row count across all groups, large and small.
    """

    keys: Sequence[str]
    hashes: list[int]
    names: Mapping[str, list[str | None]]
    overload: float
    total_rows: int

    def route(
        self,
        rows: DataFrame,
        transform_small: Transformation,
        transform_large: Transformation,
    ) -> DataFrame:
        """Transform small and large groups separately and union the results.

        If there are too many large groups to list in a filter, all groups are treated as large.
        """
        if not self.hashes:
            return transform_small(rows)
        if len(self.hashes) > _MAX_LISTED_GROUPS:
            return transform_large(rows)
        is_large = xxhash64(*self.keys).isin(self.hashes)
        for key, values in self.names.items():
            if None not in values:
                is_large &= col(key).isNotNull() & col(key).isin(values)
        return transform_small(rows.filter(~is_large)).unionByName(
            transform_large(rows.filter(is_large))
        )


def find_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    small_rows: int | None = None,
    per: Column | None = None,
    weight: str | None = None,
) -> LargeGroups:
    """Find the groups that exceed a size threshold, in one scan of the key columns.

    A group is small if it has at most ``small_rows`` rows, in total or for each value of the ``per`` expression.
    The default is the average shuffle partition size, clamped between ``SMALL_GROUP_ROWS`` and ``HUGE_GROUP_ROWS``.
    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    threshold = SMALL_GROUP_ROWS if small_rows is None else small_rows
    string_keys = [
        name for name, dtype in rows.select(*keys).dtypes if dtype == "string"
    ]
    row_count = (F.sum(weight) if weight else count("*")).alias("count")
    counts = rows.groupBy(
        xxhash64(*keys).alias("_hash"), *string_keys, *([] if per is None else [per])
    ).agg(row_count)
    # Collapse all small counts into one row with a null group, so they still contribute to the total.
    sizes = counts.groupBy(
        when(col("count") > threshold, struct("_hash", *string_keys)).alias("group")
    ).agg(F.max("count").alias("size"), F.sum("count").alias("rows"))
    top_groups = sizes.orderBy(isnotnull("group"), desc("size")).take(
        _MAX_LISTED_GROUPS + 2
    )
    total_rows = (
        sum(row.rows for row in top_groups)
        if len(top_groups) < _MAX_LISTED_GROUPS + 2
        else rows.agg(row_count).first()[0]
    )
    if small_rows is None:
        rows_per_partition = total_rows / int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = max(threshold, min(rows_per_partition, HUGE_GROUP_ROWS))
    large_groups = [row for row in top_groups if row.size > threshold]
    hashes, *key_values = (
        [row.group[name] for row in large_groups] for name in ("_hash", *string_keys)
    )
    return LargeGroups(
        keys,
        hashes,
        dict(zip(string_keys, key_values)),
        large_groups[0].size / max(threshold, 1) if large_groups else 1,
        total_rows,
    )


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform_small: Transformation,
    transform_large: Transformation,
    small_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform_small`` or ``transform_large`` to each group, as classified by ``find_large_groups``.

    ``transform_small`` receives whole groups in partitions of bounded size and usually needs no further shuffle.
    ``transform_large`` must handle groups of any size by distributing them across tasks, at the cost of extra passes.
    """
    groups = find_large_groups(rows, keys, small_rows)
    return groups.route(
        rows,
        lambda df: transform_small(repartition_by_key(df, keys, groups.total_rows)),
        transform_large,
    )
