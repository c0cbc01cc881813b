"""Recovery jobs: process a stopped consumer's backlog and replay repairable dead letters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, when

from gaugewell.operators.messages import decode_messages, is_decoded
from gaugewell.operators.offsets import (
    get_unconsumed_messages,
    get_latest_offsets,
    get_partition_bounds,
)
from gaugewell.operators.validation import MALFORMED, RECOVERED, retry_rejected
from gaugewell.schemas import (
    ACCEPTED_READING,
    POSITION_COLUMNS,
    READING_COLUMNS,
    TOPIC_PARTITION,
)
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import materialize
from gaugewell.sources.table import Table, ensure_table

_CATCH_UP = "catch-up"


@dataclass(frozen=True)
class BacklogReader:
    """Resumes from a consumer group's committed offsets and tracks its own offsets from then on.

    ``output`` is partitioned by decoding status, so undecodable messages are quarantined with their raw payload
    in the same batch as the readings.
    """

    output: Table
    positions: Table

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "BacklogReader":
        """Open the reader's tables in ``folder``, creating those that are missing."""
        return cls(
            ensure_table(
                spark,
                f"{folder}/decoded",
                f"{ACCEPTED_READING}, payload binary, status string",
                "status",
            ),
            ensure_table(
                spark,
                f"{folder}/positions",
                "topic string, partition_id bigint, committed_offset bigint",
            ),
        )

    def take_over(self, commits: DataFrame, group: str) -> None:
        """Initialise offsets from the group's latest commits. Does nothing if they are already initialised."""
        start_offsets = get_latest_offsets(
            commits.filter(col("consumer_group") == group)
        ).drop("consumer_group")
        self.positions.replace(start_offsets, stamp=BatchId("take-over", 0))

    def catch_up(self, messages: DataFrame) -> None:
        """Decode all messages from the stored offsets onward, committing offsets only after the output is written."""
        self._advance()
        decoded = decode_messages(
            get_unconsumed_messages(messages, self.positions.read())
        )
        payload = when(~is_decoded(), col("payload")).alias("payload")
        rows = decoded.select(
            "topic", *POSITION_COLUMNS, *READING_COLUMNS, payload, "status"
        )
        batch_id = BatchId(_CATCH_UP, self.output.last_batch(_CATCH_UP) + 1)
        was_interrupted = self.output.has_begun(batch_id)
        self.output.append(rows, batch_id, arranged=True)
        self._advance()
        if was_interrupted:
            self.catch_up(messages)

    def _advance(self) -> None:
        """Advance the offsets to the end of the output, unless they already cover its last batch."""
        end_offsets = get_partition_bounds(self.output.read()).select(
            *TOPIC_PARTITION, "end_offset"
        )
        max_offset = F.max("committed_offset").alias("committed_offset")
        batch_id = BatchId(_CATCH_UP, self.output.last_batch(_CATCH_UP))
        self.positions.rewrite(
            lambda existing: existing.union(end_offsets)
            .groupBy(*TOPIC_PARTITION)
            .agg(max_offset),
            stamp=batch_id,
        )

    def readings(self) -> DataFrame:
        """Return all readings decoded so far, with their partitions and offsets."""
        return self.output.read(["ok"]).drop("payload", "status")


def replay_dead_letters(
    dead_letters: Table, accepted: Table, specs: DataFrame
) -> DataFrame:
    """Repair the dead letters, move those that now pass validation to ``accepted`` and leave the rest unchanged.

    Returns each decodable dead letter after repair, with its ``outcome``. Readings whose topic position is already
    in ``accepted`` are skipped, so it is safe to retry a run that stopped between the two writes. Recovered
    records without a position cannot be deduplicated this way, so they raise ``ValueError``.
    """
    rejected = dead_letters.read()
    join_keys = [
        name for name in ("topic", *POSITION_COLUMNS) if name in rejected.columns
    ]
    retried = materialize(
        retry_rejected(rejected.filter(col("reason") != MALFORMED), specs)
    )
    recovered = retried.filter(col("outcome") == RECOVERED)
    if not recovered.filter(greatest(*map(isnull, join_keys))).isEmpty():
        raise ValueError(f"{dead_letters.location} has dead letters without a position")
    new_readings = recovered.join(
        accepted.read().select(join_keys), join_keys, "left_anti"
    )
    accepted.append(new_readings.select(accepted.schema.names))
    dead_letters.rewrite(
        lambda existing: existing.join(
            recovered.select(join_keys), join_keys, "left_anti"
        )
    )
    return retried
