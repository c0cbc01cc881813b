"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, percentile_approx, when

from gaugewell.operators.joins import FEW_SALTS, salted_join


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute each group's ``size``, ``lower_median`` (the value at rank ceil(size/2)) and ``median``.

    Spark's ``median`` collects a group's distinct values in one task's memory. This instead uses a mergeable quantile
    sketch, with rank error at most ``1/accuracy``, to find lower and upper bounds on the median. A second
    pass counts the values below the lower bound and sorts only those within the bounds. Null values are ignored.
    """
    keys, margin = list(keys), 3 / accuracy
    values = df.select(*keys, col(value_column).alias("_value")).filter(
        col("_value").isNotNull()
    )
    bounds = values.groupBy(keys).agg(
        count("*").alias("size"),
        percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
    )
    candidate_value = when(col("_value") >= col("_bracket")[0], col("_value"))
    candidates = (
        salted_join(
            values.groupBy(*keys, "_value").count(), bounds, keys, salts=FEW_SALTS
        )
        .filter(col("_value") <= col("_bracket")[1])
        .groupBy(*keys, "size", candidate_value.alias("_value"))
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_rank",
            F.sum("count").over(
                Window.partitionBy(keys).orderBy(asc_nulls_first("_value"))
            ),
        )
    )
    lower = F.min(when(2 * col("_rank") >= col("size"), col("_value")))
    upper = F.min(when(2 * col("_rank") > col("size"), col("_value")))
    return candidates.groupBy(*keys, "size").agg(
        lower.alias("lower_median"), (lower / 2 + upper / 2).alias("median")
    )
