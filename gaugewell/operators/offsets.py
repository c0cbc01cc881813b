"""Consumer progress, measured from the message log and the log of committed offsets.

A committed offset is the next one that the consumer group will read. Payloads are never decoded here.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    when,
)

from gaugewell.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    seconds_between,
    window_start,
)
from gaugewell.functions.values import first_by, last_by
from gaugewell.operators.joins import lookup_join
from gaugewell.operators.ordering import (
    Order,
    with_previous,
    with_running_totals,
    with_time,
)
from gaugewell.schemas import COMMIT_INTERVAL, TOPIC_PARTITION

SUBSCRIPTION = ("consumer_group", *TOPIC_PARTITION)
# Offsets are unique within a partition, so this also bounds the number of messages in a slice.
OFFSETS_PER_SLICE = 100_000


def _lag(end_offset: str, current_offset: Column) -> Column:
    return greatest(col(end_offset) - current_offset, lit(0)).alias("lag")


def _deduplicate_commits(commits: DataFrame) -> DataFrame:
    return commits.groupBy(*SUBSCRIPTION, "commit_time").agg(
        F.max("committed_offset").alias("committed_offset")
    )


def get_latest_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if an earlier one was higher."""
    latest_offset = last_by(["commit_time", "committed_offset"], [])["committed_offset"]
    return commits.groupBy(*SUBSCRIPTION).agg(latest_offset.alias("committed_offset"))


def get_partition_bounds(messages: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` and its ``end_offset``, which is one past the last message."""
    return messages.groupBy(*TOPIC_PARTITION).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def _compute_partition_lag(
    subscriptions: DataFrame, commits: DataFrame, how: str
) -> DataFrame:
    lag = _lag("end_offset", coalesce("committed_offset", "first_offset"))
    joined = subscriptions.join(get_latest_offsets(commits), list(SUBSCRIPTION), how)
    return joined.select(*SUBSCRIPTION, "end_offset", "committed_offset", lag)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag per partition, for every topic it has ever committed offsets on.

    Without a commit, lag is measured from the partition's first offset. A partition with no messages has lag 0.
    """
    group_topics = commits.select("consumer_group", "topic").distinct()
    return _compute_partition_lag(
        get_partition_bounds(messages).join(group_topics, "topic"), commits, "full"
    )


def compute_group_lag(
    bounds: DataFrame, commits: DataFrame, consumer_group: str
) -> DataFrame:
    """Compute one consumer group's lag in every partition from ``get_partition_bounds``, even if it has no commits."""
    subscriptions = bounds.withColumn("consumer_group", lit(consumer_group))
    return _compute_partition_lag(
        subscriptions, commits.filter(col("consumer_group") == consumer_group), "left"
    )


def compute_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag at every commit, using a running maximum over both logs merged by time."""
    arrivals = messages.groupBy(
        *TOPIC_PARTITION, col("arrival_time").alias("commit_time")
    ).agg((F.max("msg_offset") + 1).alias("end_offset"))
    merged = with_time(
        arrivals.unionByName(_deduplicate_commits(commits), allowMissingColumns=True),
        "commit_time",
    )
    return (
        with_running_totals(
            merged, Order(TOPIC_PARTITION), {"end_offset": (F.max, col("end_offset"))}
        )
        .filter(col("consumer_group").isNotNull())
        .select(*SUBSCRIPTION, "commit_time", "committed_offset", "end_offset")
        .select("*", _lag("end_offset", col("committed_offset")))
    )


def commit_latency(
    messages: DataFrame,
    commits: DataFrame,
    consumer_group: str,
    slow_threshold: timedelta = COMMIT_INTERVAL,
) -> DataFrame:
    """Summarize the commit latency of ``consumer_group`` per partition and arrival hour.

    Latency is the time from a message's arrival to the first commit past its offset. In descending offset order,
    that commit is a running minimum of commit times, so no range join is needed.
    """
    commits_by_offset = commits.filter(col("consumer_group") == consumer_group).groupBy(
        *TOPIC_PARTITION, "committed_offset"
    )
    merged = messages.select(
        *TOPIC_PARTITION, "msg_offset", "arrival_time"
    ).unionByName(
        commits_by_offset.agg(F.min("commit_time").alias("commit_time")),
        allowMissingColumns=True,
    )
    with_sort_key = merged.withColumn(
        "_descending", -coalesce("msg_offset", "committed_offset")
    )
    order = Order(TOPIC_PARTITION, "_descending", OFFSETS_PER_SLICE)
    latency_seconds = seconds_between("arrival_time", "committed_at")
    return (
        with_running_totals(
            with_sort_key,
            order,
            {"committed_at": (F.min, col("commit_time"))},
            strict=True,
        )
        .filter(col("arrival_time").isNotNull())
        .withColumn(
            "latency", when(latency_seconds < 0, 0.0).otherwise(latency_seconds)
        )
        .groupBy(
            *TOPIC_PARTITION, window_start("arrival_time", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("message_count"),
            count_if(col("latency").isNull()).alias("pending_count"),
            count_if(col("latency") > slow_threshold.total_seconds()).alias(
                "slow_count"
            ),
            avg("latency").alias("avg_seconds"),
            F.max("latency").alias("max_seconds"),
        )
    )


def consumer_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the commits that rewound the offset, each with the number of messages that would be replayed.

    That number is the difference between the running message counts at the old and the new offset.
    """
    by_time = Order(SUBSCRIPTION, slice_width=to_micros(DAY))
    commit_columns = ["commit_time", "committed_offset"]
    rewinds = (
        with_previous(
            with_time(_deduplicate_commits(commits), "commit_time"),
            by_time,
            commit_columns,
        )
        .select(
            *SUBSCRIPTION,
            *commit_columns,
            col("previous.commit_time").alias("previous_time"),
            col("previous.committed_offset").alias("previous_offset"),
        )
        .filter(col("committed_offset") < col("previous_offset"))
    )
    endpoints = rewinds.withColumn(
        "msg_offset", explode(array("committed_offset", "previous_offset"))
    )
    merged = endpoints.unionByName(
        messages.select(*TOPIC_PARTITION, "msg_offset"), allowMissingColumns=True
    )
    is_message = col("consumer_group").isNull()
    by_offset = Order(TOPIC_PARTITION, "msg_offset", OFFSETS_PER_SLICE)
    preceding_count = coalesce("below", lit(0))
    return (
        with_running_totals(
            merged,
            by_offset,
            {"below": (F.sum, is_message.cast("bigint"))},
            strict=True,
        )
        .filter(~is_message)
        .groupBy(rewinds.columns)
        .agg(
            (F.max(preceding_count) - F.min(preceding_count)).alias("replayed_messages")
        )
    )


def get_unconsumed_messages(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return the messages at or after one group's stored ``committed_offset``, or the whole partition if it has none."""
    start_offsets = committed_offsets.select(*TOPIC_PARTITION, "committed_offset")
    is_unconsumed = col("msg_offset") >= coalesce("committed_offset", "msg_offset")
    return (
        lookup_join(messages, start_offsets, TOPIC_PARTITION, "left")
        .filter(is_unconsumed)
        .select(messages.columns)
    )


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's volume, offset gaps and most frequent key, using per-key counts."""
    payload_size = coalesce(length("payload"), lit(0)).cast("bigint")
    key_stats = messages.groupBy(*TOPIC_PARTITION, "msg_key").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        F.sum(payload_size).alias("bytes"),
        F.max(payload_size).alias("largest"),
    )
    keyed_count = when(col("msg_key").isNotNull(), col("messages")).otherwise(0)
    top_key = first_by(["_rarity", "msg_key"], [])
    return (
        key_stats.withColumn("_rarity", -keyed_count)
        .groupBy(*TOPIC_PARTITION)
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            (F.max("last") + 1).alias("end_offset"),
            (F.max("last") + 1 - F.min("first") - F.sum("messages")).alias(
                "missing_offsets"
            ),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("max_payload_bytes"),
            F.sum(col("messages") - keyed_count).alias("null_keys"),
            count("msg_key").alias("distinct_keys"),
            top_key["msg_key"].alias("top_key"),
            (-top_key["_rarity"]).alias("top_key_count"),
        )
    )
