"""Data-quality checks over the lake and the topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewell.functions.clock import time_literal
from gaugewell.jobs import audit
from gaugewell.jobs.reports import publish_quality_report
from gaugewell.operators import producers, quality
from gaugewell.operators.messages import decode_messages
from gaugewell.plans.workspace import LAST_LAKE_COMMIT, resolve_output_folder
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.table import save_table


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LAST_LAKE_COMMIT,
) -> DataFrame:
    """Run all five checks per metric and publish the results as JSON and HTML with an overall status."""
    data = Dataset(spark, data_dir)
    return publish_quality_report(
        data.lake, data.specs, resolve_output_folder(spark, output), as_of
    ).checks


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate per series and day."""
    return quality.check_null_rate(Dataset(spark, data_dir).lake)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of values outside the metric's range for each series."""
    data = Dataset(spark, data_dir)
    return quality.check_range(data.lake, data.specs)


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_LAKE_COMMIT
) -> DataFrame:
    """Compute the age of each series' latest reading at ``as_of``."""
    return quality.check_freshness(Dataset(spark, data_dir).lake, as_of)


def check_duplicate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return duplicate reading IDs, and write the duplicate rate and check result to a ``verdict`` table."""
    lake = Dataset(spark, data_dir).lake
    output_dir = resolve_output_folder(spark, output)
    duplicates = save_table(
        quality.check_duplicate_keys(lake), f"{output_dir}/duplicates"
    )
    save_table(quality.check_duplicate_rate(lake, duplicates), f"{output_dir}/verdict")
    return duplicates


def check_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 10 seconds in each series."""
    return quality.check_gaps(Dataset(spark, data_dir).lake)


def check_sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each series is sampled every two seconds while active, detecting loss below the gap threshold."""
    return quality.check_sampling_rate(Dataset(spark, data_dir).lake)


def check_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each device's messages are keyed by its ID and stay in a single topic partition."""
    return producers.check_message_keys(
        decode_messages(Dataset(spark, data_dir).topic_messages)
    )


def check_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric names and units that are not listed in the metric specs."""
    data = Dataset(spark, data_dir)
    return quality.check_units(data.lake, data.specs)


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the roster with the lake to find non-reporting devices and unregistered or retired senders."""
    data = Dataset(spark, data_dir)
    return quality.roster_coverage(data.lake, data.roster, data.specs)


def profile_lake_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and string lengths for each lake column, by day."""
    return quality.profile_columns(Dataset(spark, data_dir).lake)


def worst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the most faulty rows for each day."""
    data = Dataset(spark, data_dir)
    return quality.worst_devices(data.lake, data.specs)


def reconcile_stream_with_lake(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_LAKE_COMMIT
) -> DataFrame:
    """Find readings delivered before ``as_of`` that are missing from the lake or were written too many times."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_with_lake(
        data.readings.filter(col("arrival_time") < time_literal(as_of)), data.lake
    )


def publish_audited_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the clean readings for days that pass the null-rate check, and return the published table."""
    data = Dataset(spark, data_dir)
    tables = audit.AuditedTables.under(spark, resolve_output_folder(spark, output))
    audit.publish_audited_days(data.lake, data.specs, tables)
    return tables.published.read()
