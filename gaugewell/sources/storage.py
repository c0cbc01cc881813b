"""Utilities for small files and directories on Spark's configured file system."""

import posixpath
import tempfile
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugewell.session import configured

_LINES_PER_WRITE = 1000


def _make_temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")


class Storage:
    """Wrapper around the Hadoop file system for ``root``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._path(root).getFileSystem(self._configuration)
        self.is_local = self._system.getUri().getScheme() == "file"
        # Bypass Hadoop's local checksum files, since a file and its checksum cannot be replaced atomically.
        self._text_system = (
            self._system.getRawFileSystem() if self.is_local else self._system
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def visible_names(self, folder: str) -> list[str]:
        """Return ``names`` without the hidden entries that Spark's readers ignore."""
        return [name for name in self.names(folder) if not name.startswith(("_", "."))]

    def visible_sizes(self, folder: str) -> list[tuple[str, int]]:
        """Return each visible entry's name and size in bytes from a single listing. The folder must exist."""
        sizes = (
            (entry.getPath().getName(), entry.getLen())
            for entry in self._system.listStatus(self._path(folder))
        )
        return [(name, size) for name, size in sizes if not name.startswith(("_", "."))]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Set a file's modification time to now. Object stores update it on move instead."""
        self._system.setTimes(self._path(path), time.time_ns() // 1_000_000, -1)

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file via a temporary path, so readers never see a partial copy."""
        temp_path = _make_temp_path(target)
        fs = self._system
        self._hadoop.FileUtil.copy(
            fs,
            self._path(source),
            fs,
            self._path(temp_path),
            False,
            self._configuration,
        )
        self.move(temp_path, target)

    def read_text(self, path: str) -> str:
        stream = self._text_system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(
        self, path: str, lines: Iterable[str], replace: bool = False
    ) -> None:
        """Write a text file atomically.

        Raises ``FileExistsError`` if the file already exists and ``replace`` is not set.
        """
        exists = self.exists(path)
        if exists and not replace:
            raise FileExistsError(path)
        temp_path = _make_temp_path(path)
        stream = self._text_system.create(self._path(temp_path), False)
        try:
            lines = iter(lines)
            while chunk := list(islice(lines, _LINES_PER_WRITE)):
                stream.write("".join(f"{line}\n" for line in chunk).encode())
        finally:
            stream.close()
        if exists and not self.is_local:
            self._move_over(temp_path, path)
        elif not self._text_system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"cannot write {path}")

    def _move_over(self, source: str, target: str) -> None:
        # FileSystem.rename overwrites only on a local disk; FileContext supports an explicit OVERWRITE option.
        options = self._hadoop.Options.Rename.values()[:1]
        options[0] = self._hadoop.Options.Rename.valueOf("OVERWRITE")
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        context.rename(self._path(source), self._path(target), options)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        return OwnFolder(
            self._system, self._path, f"{parent}/{prefix}{uuid.uuid4().hex}"
        )


class OwnFolder:
    """A randomly named folder owned by this run. A run can only delete folders it owns."""

    def __init__(self, fs, to_path, path: str):
        self.path = path
        self._system = fs
        self._location = to_path(path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugewell-"))
    return get_shared_folder(spark)


def _create_shared_folder(spark: SparkSession, label: str) -> OwnFolder:
    parent = f"{get_shared_folder(spark)}/gaugewell"
    return Storage(spark, parent).new_folder(parent, f"{label}-")


def create_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for one run's tables and checkpoints."""
    return _create_shared_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    folder = _create_shared_folder(spark, "step")
    rows.write.parquet(folder.path)
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context for reuse across outputs. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but for data of any size: rows are stored only on executor disks, like shuffle data."""
    # Let AQE coalesce partitions, or a small result would stay spread across all shuffle partitions.
    with configured(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_partitions(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within each partition."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters. Evaluating it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
