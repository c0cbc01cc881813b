"""Write-audit-publish: expose only cleaned readings from days that passed the audit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugewell.operators.copies import deduplicate
from gaugewell.operators.quality import Thresholds, check_null_rate
from gaugewell.operators.validation import (
    OUT_OF_RANGE,
    UNKNOWN_METRIC,
    has_known_metric,
    split_accepted_rejected,
    with_metric_specs,
)
from gaugewell.schemas import RAW_READING
from gaugewell.sources.table import Table, ensure_table, get_partition_values

DAY_AUDIT_SCHEMA = (
    "day string, row_count bigint, null_count bigint, null_rate double, passed boolean"
)


@dataclass(frozen=True)
class AuditedTables:
    """Output tables of the audit, all partitioned by day."""

    audits: Table
    published: Table
    quarantine: Table

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str) -> "AuditedTables":
        """Open the three tables in ``output_dir``, creating any that are missing."""
        return cls(
            ensure_table(spark, f"{output_dir}/audits", DAY_AUDIT_SCHEMA, "day"),
            ensure_table(spark, f"{output_dir}/published", RAW_READING, "day"),
            ensure_table(
                spark,
                f"{output_dir}/quarantine",
                f"{RAW_READING}, reason string",
                "day",
            ),
        )


def publish_audited_days(
    lake_rows: DataFrame,
    specs: DataFrame,
    tables: AuditedTables,
    max_null_rate: float = Thresholds.null_rate,
) -> None:
    """Audit complete days of raw rows and overwrite those partitions in all three tables.

    For days that pass, readings with the expected unit and an in-range value are deduplicated and published.
    Invalid rows, and all rows from days that fail, are quarantined with a rejection reason.
    """
    days = tables.audits.replace(
        check_null_rate(lake_rows, ["day"], max_null_rate), partitions=()
    )
    failed_days = get_partition_values(tables.audits.read(days).filter(~col("passed")))
    reason = (
        when(col("day").isin(failed_days), "day_failed_audit")
        .when(~has_known_metric(), UNKNOWN_METRIC)
        .when(col("unit") != col("expected_unit"), "wrong_unit")
        .when(col("value").isNull(), "null_value")
        .when(~col("in_range"), OUT_OF_RANGE)
    )
    validated = with_metric_specs(lake_rows, specs).select(
        *lake_rows.columns, reason.alias("reason")
    )
    accepted, rejected = split_accepted_rejected(validated)
    tables.quarantine.replace(rejected, days, arranged=True)
    tables.published.replace(deduplicate(accepted), days)
