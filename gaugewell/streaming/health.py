"""Monitor a streaming job: record batch metrics in a health log and restart the job on failure."""

import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from gaugewell.sources.storage import create_small_df
from gaugewell.sources.table import Table, ensure_table
from gaugewell.streaming.runtime import Stages, running

HEALTH_EVENT_SCHEMA = (
    "branch string, attempt int, batch_id bigint, event_time timestamp_ntz, input_rows bigint, batch_millis bigint, "
    "commit_millis bigint, state_rows bigint, state_bytes bigint, dropped_rows bigint, error string"
)

# Branch name used to log startup failures.
START = "start"

_POLL_SECONDS = 0.2
# Errors a storage, broker or catalog outage can raise. Excludes checkpoint mismatches and invalid settings.
_TRANSIENT_ERRORS = (OSError, Py4JJavaError, PySparkException)


def _extract_progress_metrics(progress) -> dict:
    return {
        "batch_id": progress.batchId,
        "event_time": datetime.fromisoformat(progress.timestamp).replace(tzinfo=None),
        "input_rows": progress.numInputRows,
        "batch_millis": progress.durationMs["triggerExecution"],
        "commit_millis": progress.durationMs["addBatch"]
        + progress.durationMs.get("commitOffsets", 0),
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "state_bytes": sum(
            operator.memoryUsedBytes for operator in progress.stateOperators
        ),
        "dropped_rows": sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
    }


class _HealthRecorder:
    """Records each batch and failure once, buffering the events until the health log can be written."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._pending: list[dict] = []
        self.last_batches: dict[str, int] = {}
        self.attempt = 0
        self.failed_branch = START

    def note_failure(self, branch: str, error: Exception) -> None:
        self.failed_branch, now = branch, datetime.now(UTC).replace(tzinfo=None)
        self._pending.append(
            {
                "branch": branch,
                "attempt": self.attempt,
                "event_time": now,
                "error": str(error),
            }
        )

    def note_batches(self, queries: Mapping[str, StreamingQuery]) -> None:
        for branch, query in queries.items():
            for progress in query.recentProgress:
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId > self.last_batches.get(branch, -1)
                ):
                    self.last_batches[branch] = progress.batchId
                    self._pending.append(
                        {
                            "branch": branch,
                            "attempt": self.attempt,
                            **_extract_progress_metrics(progress),
                        }
                    )

    def write(self) -> Table:
        log_table = ensure_table(self._spark, self._location, HEALTH_EVENT_SCHEMA)
        if self._pending:
            log_table.append(
                create_small_df(
                    self._spark, self._pending, HEALTH_EVENT_SCHEMA
                ).coalesce(1)
            )
            self._pending = []
        return log_table


def _monitor_queries(
    queries: Mapping[str, StreamingQuery],
    recorder: _HealthRecorder,
    flush_interval: timedelta,
) -> None:
    next_flush_time = time.monotonic() + flush_interval.total_seconds()
    while not all(
        [query.awaitTermination(_POLL_SECONDS) for query in queries.values()]
    ):
        if time.monotonic() >= next_flush_time:
            recorder.note_batches(queries)
            recorder.write()
            next_flush_time = time.monotonic() + flush_interval.total_seconds()


def _run_attempt(
    job: Callable[[], Stages], recorder: _HealthRecorder, flush_interval: timedelta
) -> None:
    queries: Mapping[str, StreamingQuery] = {}
    try:
        for stage in job():
            with running(stage) as queries:
                _monitor_queries(queries, recorder, flush_interval)
            recorder.note_batches(queries)
    except Exception as error:
        recorder.note_batches(queries)
        recorder.note_failure(
            next((name for name, query in queries.items() if query.exception()), START),
            error,
        )
        # The outage may also affect the log's storage; if so, the failure stays buffered until a later attempt.
        with suppress(*_TRANSIENT_ERRORS):
            recorder.write()
        raise


def supervise(
    spark: SparkSession,
    job: Callable[[], Stages],
    log_location: str,
    max_restarts: int = 3,
    backoff: timedelta = timedelta(seconds=10),
    flush_interval: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Run a job's stages to completion and return the health log.

    Failures, including startup failures, are logged. Transient errors restart the job from its checkpoints with
    exponential backoff. After ``max_restarts`` consecutive restarts without progress, the error is re-raised.
    """
    recorder = _HealthRecorder(spark, log_location)
    restarts = 0
    while True:
        recorder.attempt += 1
        previous_batches = dict(recorder.last_batches)
        try:
            _run_attempt(job, recorder, flush_interval)
            return recorder.write().read()
        except _TRANSIENT_ERRORS:
            is_stalled = recorder.last_batches.get(
                recorder.failed_branch
            ) == previous_batches.get(recorder.failed_branch)
            restarts = restarts + 1 if is_stalled else 1
            if restarts > max_restarts:
                raise
        time.sleep(backoff.total_seconds() * 2 ** (restarts - 1))


def summarize_health(log_df: DataFrame) -> DataFrame:
    """Summarize batches, failures, throughput, commit durations, state size and watermark drops per job branch."""
    return log_df.groupBy("branch").agg(
        F.max("attempt").alias("attempts"),
        count("error").alias("failures"),
        count("batch_id").alias("batches"),
        coalesce(F.sum("input_rows"), lit(0)).alias("input_rows"),
        try_divide(F.sum("input_rows") * 1000, F.sum("batch_millis")).alias(
            "rows_per_second"
        ),
        (avg("commit_millis") / 1000).alias("avg_commit_seconds"),
        (F.max("commit_millis") / 1000).alias("max_commit_seconds"),
        F.max("state_rows").alias("max_state_rows"),
        F.max("state_bytes").alias("max_state_bytes"),
        coalesce(F.sum("dropped_rows"), lit(0)).alias("dropped_rows"),
    )
