"""Output locations and shared defaults for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.catalog import CATALOG, ensure_database
from gaugewell.sources.storage import create_workspace
from gaugewell.sources.table import Table, ensure_lake

# Default as-of time: the last commit to the dataset's lake table.
LAST_LAKE_COMMIT = datetime(2024, 3, 6, 12, 0, 30)
INITIAL_LOAD = BatchId("initial-load", 0)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise create a new directory on shared storage."""
    return output or create_workspace(spark, "run")


def resolve_catalog_location(
    spark: SparkSession, output_dir: str, table_name: str
) -> str:
    """Return a table's catalog location. Unqualified names resolve to the database for ``output_dir``."""
    return CATALOG + (
        table_name
        if "." in table_name
        else f"{ensure_database(spark, output_dir)}.{table_name}"
    )


def load_lake(lake_df: DataFrame, output_dir: str) -> Table:
    """Return the job's own lake table in ``output_dir``, populating it from ``lake_df`` on the first run.

    Rows read from a lake are already clustered by day, so they are copied without a shuffle.
    """
    lake = ensure_lake(lake_df.sparkSession, f"{output_dir}/lake")
    lake.append(lake_df, INITIAL_LOAD, arranged=True)
    return lake
