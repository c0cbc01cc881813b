"""Idempotent batch writes to a directory: each batch is committed once, even if it is retried after a failure."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gaugewell.sources.storage import OwnFolder, Storage

READY_MARKER = "_READY"
# Cap rows per file: readers cannot split a Parquet row group, which would otherwise hold millions of rows.
MAX_FILE_ROWS = 500_000

_STAGING_PREFIX = "_incoming/"


class BatchId(NamedTuple):
    """Identifies a batch by writer and number. Batch numbers increase monotonically per writer."""

    writer: str
    batch: int


class BatchFolder:
    """Stages each batch in full in a hidden directory. A retry reuses the staged files and completes the commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.storage = Storage(spark, path)
        self.path = self.storage.qualified(path)

    def _batch_note(self, writer_id: str) -> str:
        return f"{self.path}/_batches/{quote(writer_id, '')}"

    def writers(self) -> list[str]:
        """List the writers that have committed a batch to this directory."""
        return [
            unquote(name)
            for name in self.storage.visible_names(f"{self.path}/_batches")
        ]

    def last_batch(self, writer_id: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        commit_path = self._batch_note(writer_id)
        return (
            int(self.storage.read_text(commit_path))
            if self.storage.exists(commit_path)
            else -1
        )

    def has(self, stamp: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return stamp is not None and self.last_batch(stamp.writer) >= stamp.batch

    def record(self, stamp: BatchId | None) -> None:
        """Mark a batch as committed."""
        if stamp:
            self.storage.publish_text(
                self._batch_note(stamp.writer), [str(stamp.batch)], replace=True
            )

    def _attempts(self, prefix: str, stamp: BatchId | None) -> tuple[str, str]:
        """Return the parent directory and name prefix for a batch's write attempts."""
        parent, _, name = f"{self.path}/{prefix}".rpartition("/")
        return parent, name + (
            f"{quote(stamp.writer, '').replace('%', '-')}-{stamp.batch}-"
            if stamp
            else ""
        )

    def _written(self, prefix: str, stamp: BatchId) -> str | None:
        parent, name_prefix = self._attempts(prefix, stamp)
        attempt_dirs = (
            f"{parent}/{name}"
            for name in self.storage.names(parent)
            if name.startswith(name_prefix)
        )
        return next(
            (
                path
                for path in attempt_dirs
                if self.storage.exists(f"{path}/{READY_MARKER}")
            ),
            None,
        )

    def has_begun(self, stamp: BatchId) -> bool:
        """Return whether the batch is committed or fully staged, so its files may have been moved into place."""
        return self.has(stamp) or self._written(_STAGING_PREFIX, stamp) is not None

    def _write_once(
        self,
        prefix: str,
        stamp: BatchId | None,
        write_fn: Callable[[str], Iterable[str] | None],
    ) -> tuple[str, OwnFolder | None]:
        """Reuse the directory from a completed write attempt, or create one and populate it with ``write_fn``.

        Return its path and, if this call created it, its ``OwnFolder`` handle.
        Any lines returned by ``write_fn`` are stored in the directory's ``READY_MARKER`` file.
        """
        if stamp and (existing_dir := self._written(prefix, stamp)):
            return existing_dir, None
        owned_dir = self.storage.new_folder(*self._attempts(prefix, stamp))
        self.storage.publish_text(
            f"{owned_dir.path}/{READY_MARKER}", write_fn(owned_dir.path) or []
        )
        return owned_dir.path, owned_dir

    @contextmanager
    def incoming(self, writer: DataFrameWriter, stamp: BatchId | None) -> Iterator[str]:
        """Yield the staging directory with the files the caller still has to move, then mark the batch committed."""
        staging_dir, owned_dir = self._write_once(_STAGING_PREFIX, stamp, writer.save)
        yield staging_dir
        self.record(stamp)
        if owned_dir:
            owned_dir.remove()

    def add(self, rows: DataFrame, stamp: BatchId | None) -> None:
        """Append a batch as Parquet files at the top level of the directory, unless it is already committed."""
        if not self.has(stamp):
            writer = rows.write.format("parquet").option(
                "maxRecordsPerFile", MAX_FILE_ROWS
            )
            with self.incoming(writer, stamp) as staging_dir:
                for name in self.storage.visible_names(staging_dir):
                    self.storage.move(f"{staging_dir}/{name}", f"{self.path}/{name}")
