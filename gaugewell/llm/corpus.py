"""Read corpus input tables from a directory with one ``<name>.parquet`` file or subdirectory per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the given fold, by the CRC-32 of its string form. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
