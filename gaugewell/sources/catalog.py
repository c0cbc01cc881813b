"""Spark catalog helpers, and support for storing the raw lake in a format with a native sink, such as Iceberg."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from gaugewell.schemas import RAW_READING
from gaugewell.sources.storage import Storage

# Prefix that marks a table location as a catalog identifier rather than a path.
CATALOG = "catalog:"

# Rows are already repartitioned across several writers per day, so Iceberg must not redistribute them by day.
_ICEBERG_TABLE_PROPERTIES = {
    "format-version": "2",
    "write.format.default": "parquet",
    "write.distribution-mode": "none",
    "write.spark.fanout.enabled": "true",
}


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_table(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return table metadata, such as ``Provider``, ``Location`` and the first ``Partition Column``, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    labels = [row.col_name for row in rows]
    details = {
        row.col_name: row.data_type
        for row in rows[labels.index("# Detailed Table Information") :]
    }
    if "# Partition Information" in labels:
        details["Partition Column"] = labels[
            labels.index("# Partition Information") + 2
        ]
    return details


def get_table_location(spark: SparkSession, table_name: str) -> str:
    """Return a table's location, or its default path under the database if the table does not exist."""
    if spark.catalog.tableExists(table_name):
        return describe_table(spark, table_name)["Location"]
    database, _, table = table_name.rpartition(".")
    database_info = dict(
        spark.sql(
            f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}"
        ).collect()
    )
    return f"{database_info['Location']}/{table.lower()}"


def ensure_database(spark: SparkSession, path: str) -> str:
    """Create a database at ``path`` if it does not exist and return its name, derived from a hash of the path."""
    path = Storage(spark, path).qualified(path)
    database = f"gaugewell_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(path)}")
    return database


def build_iceberg_catalog_config(
    catalog_name: str,
    jdbc_uri: str,
    warehouse: str,
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build the session settings for an Iceberg JDBC catalog.

    ``properties`` accepts additional catalog options, such as ``jdbc.user``, ``io-impl`` or ``s3.endpoint``.
    """
    defaults = {
        "catalog-impl": "org.apache.iceberg.jdbc.JdbcCatalog",
        "uri": jdbc_uri,
        "warehouse": warehouse,
    }
    prefix = f"spark.sql.catalog.{catalog_name}"
    settings = {
        f"{prefix}.{key}": value
        for key, value in {**defaults, **(properties or {})}.items()
    }
    return {prefix: "org.apache.iceberg.spark.SparkCatalog", **settings}


def build_raw_table_ddl(
    table_name: str, provider: str = "parquet", location: str | None = None
) -> str:
    """Build the ``CREATE TABLE IF NOT EXISTS`` statement for the day-partitioned raw table."""
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {table_name} ({RAW_READING})",
        f"USING {provider}",
        "PARTITIONED BY (day)",
    ]
    if location:
        clauses.append(f"LOCATION {sql_text(location)}")
    if provider == "iceberg":
        properties = ", ".join(
            f"{key!r} = {value!r}" for key, value in _ICEBERG_TABLE_PROPERTIES.items()
        )
        clauses.append(f"TBLPROPERTIES ({properties})")
    return " ".join(clauses)


def has_been_written(spark: SparkSession, table_name: str, provider: str) -> bool:
    """Return whether the table has rows or a Spark file sink metadata log, which may record only empty batches."""
    if not spark.table(table_name).isEmpty():
        return True
    if provider == "iceberg":
        return False
    location = describe_table(spark, table_name)["Location"]
    return Storage(spark, location).exists(f"{location}/_spark_metadata")


def repartition_by_day(df: DataFrame, writers_per_day: int) -> DataFrame:
    """Repartition by day and a salt. Live data is heavily skewed towards today, so each day needs several writers."""
    return df.repartition(
        "day", pmod(xxhash64("partition_id", "msg_offset"), lit(writers_per_day))
    )
