"""A lake table that tracks the commit interval of each row, for time travel and incremental reads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, window

from gaugewell.functions.clock import (
    DAY,
    day_of,
    format_duration,
    to_micros,
    time_literal,
)
from gaugewell.operators.ordering import Order, with_running_totals, with_time
from gaugewell.operators.readings import to_raw_readings
from gaugewell.schemas import COMMIT_INTERVAL, RAW_READING
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.table import ensure_table, get_partition_values

_COMMIT_SCHEMA = (
    "commit_number bigint, commit_time timestamp_ntz, added_rows bigint, days_touched bigint, "
    "backfilled_rows bigint, total_rows bigint"
)
_COMMIT_DAY_SCHEMA = "commit_time timestamp_ntz, day string, added_rows bigint"


class CommitHistory:
    """Assigns each row to the commit at the end of the epoch-aligned ``interval`` in which it arrived.

    The commit time is stored with each row, so a backlog of thousands of commits is loaded in a single write.
    Row counts per commit and day are used to build the history and to prune day partitions on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta = COMMIT_INTERVAL
    ):
        self.lake = ensure_table(
            spark, f"{folder}/lake", f"{RAW_READING}, commit_time timestamp_ntz", "day"
        )
        self._counts = ensure_table(spark, f"{folder}/commit_days", _COMMIT_DAY_SCHEMA)
        self._commits = ensure_table(spark, f"{folder}/history", _COMMIT_SCHEMA)
        self._interval = interval

    def append(self, readings: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append readings and update the commit history without scanning the lake."""
        commit_time = window("arrival_time", format_duration(self._interval))["end"]
        rows = to_raw_readings(
            readings.withColumn("commit_time", commit_time), "commit_time"
        )
        self.lake.append(rows, batch_id)
        self._counts.append(
            rows.groupBy("commit_time", "day").agg(count("*").alias("added_rows")),
            batch_id,
        )
        self._commits.replace(self._number_commits(self._counts.read()), stamp=batch_id)

    def _number_commits(self, counts: DataFrame) -> DataFrame:
        is_backfill = col("day") < day_of(col("commit_time") - lit(self._interval))
        commits = counts.groupBy("commit_time").agg(
            F.sum("added_rows").alias("added_rows"),
            count_distinct("day").alias("days_touched"),
            F.sum(when(is_backfill, col("added_rows")).otherwise(0)).alias(
                "backfilled_rows"
            ),
        )
        totals = {
            "commit_number": (F.sum, lit(1)),
            "total_rows": (F.sum, col("added_rows")),
        }
        numbered = with_running_totals(
            with_time(commits, "commit_time"),
            Order([], slice_width=to_micros(DAY)),
            totals,
        )
        return numbered.select(*commits.columns, *totals)

    def commits(self) -> DataFrame:
        """Return one row per commit, numbered from 1, with its added and cumulative row counts."""
        return self._commits.read()

    def as_of(self, commit_number: int) -> DataFrame:
        """Return a snapshot of the table as of the given commit."""
        return self.added_between(0, commit_number)

    def added_between(self, start_commit: int, end_commit: int) -> DataFrame:
        """Return the rows added between ``start_commit`` (exclusive) and ``end_commit`` (inclusive)."""
        selected_commits = self.commits().filter(
            col("commit_number").between(start_commit + 1, end_commit)
        )
        min_time, max_time = selected_commits.agg(
            F.min("commit_time"), F.max("commit_time")
        ).first()
        in_range = (
            col("commit_time").between(time_literal(min_time), time_literal(max_time))
            if min_time
            else lit(False)
        )
        return (
            self.lake.read(get_partition_values(self._counts.read().filter(in_range)))
            .filter(in_range)
            .drop("commit_time")
        )
