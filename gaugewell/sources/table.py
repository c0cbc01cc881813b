"""Append to and rewrite Spark catalog tables without deleting or overwriting live data files.

These are standard external tables with one folder per partition, queryable by name in SQL. ``INSERT INTO`` would
duplicate a batch on retry, and an interrupted ``INSERT OVERWRITE`` can leave a partition incomplete. Instead, an append
moves staged files into the partitions, and a rewrite writes a new folder and then updates the partition's location.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from gaugewell.schemas import RAW_READING
from gaugewell.sources.batch_folder import READY_MARKER, BatchFolder, BatchId
from gaugewell.sources.catalog import (
    CATALOG,
    describe_table,
    get_table_location,
    sql_text,
)
from gaugewell.sources.storage import OwnFolder, Storage, cached

# Stores the CREATE TABLE clauses used to register the table in a new catalog.
_DDL_FILE = "_table.sql"
# Written to a partition's original folder to point to its current location. Readers that bypass the catalog fail
# on this file instead of returning stale rows.
_MOVED_MARKER = "MOVED-read-this-table-by-name"
_FILE_FORMATS = ("parquet", "orc", "json")
_APPEND_PREFIX = "appended-"
_REWRITES_DIR = "_rewrites"
# Retain each of this run's rewrites for this many subsequent rewrites, so in-flight reads can finish.
_REWRITES_KEPT = 20
# Spark's folder name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class RewriteConflict(RuntimeError):
    """Raised when another job concurrently rewrites the same partition."""


def _normalize_schema(schema: StructType | str) -> StructType:
    parsed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(
        [StructField(field.name, field.dataType) for field in parsed]
    ).toNullable()


def _parse_partition_value(part: str) -> str:
    value = unquote(part.partition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


class Table(BatchFolder):
    """A table identified by ``location``: either ``catalog:NAME`` or a path from which the table name is derived.

    Create one with ``ensure_table``. The partition column must be a non-null string, and partition locations must not
    be changed externally. Within this class, a *part* is a partition folder name, such as ``day=2024-03-01``; an
    unpartitioned table has a single part, the empty string.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.name = location.removeprefix(CATALOG)
        if location.startswith(CATALOG):
            super().__init__(
                spark,
                get_table_location(spark, self.name).partition(f"/{_REWRITES_DIR}/")[0],
            )
        else:
            super().__init__(spark, location)
            base_name = re.sub(r"[^a-z0-9]+", "_", self.path.rpartition("/")[2].lower())
            self.name = (
                f"{base_name}_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
            )
        self._own_rewrites: list[tuple[OwnFolder, set[str]]] = []

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name) or self.storage.exists(
            f"{self.path}/{_DDL_FILE}"
        )

    def create_if_absent(
        self, schema: StructType | str, partition_by: str | None, file_format: str
    ) -> None:
        if not self.exists():
            self._define(_normalize_schema(schema), partition_by, file_format)
        self._register()

    def _define(
        self, schema: StructType, partition_by: str | None, file_format: str
    ) -> None:
        clauses = [f"({schema.toDDL()})", f"USING {file_format}"]
        clauses += [f"PARTITIONED BY ({partition_by})"] if partition_by else []
        self.storage.publish_text(f"{self.path}/{_DDL_FILE}", clauses, replace=True)

    def _register(self) -> None:
        """Register the table if needed. Without a metastore, every session starts with an empty catalog."""
        if not self.spark.catalog.tableExists(self.name):
            if not self.exists():
                raise FileNotFoundError(f"there is no table at {self.location}")
            ddl = self.storage.read_text(f"{self.path}/{_DDL_FILE}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} {ddl} LOCATION {sql_text(self.path)}"
            )
            self.refresh()

    @cached_property
    def _details(self) -> dict[str, str]:
        self._register()
        return describe_table(self.spark, self.name)

    @property
    def partition_by(self) -> str | None:
        return self._details.get("Partition Column")

    @property
    def schema(self) -> StructType:
        self._register()
        return self.spark.table(self.name).schema

    def _parts(self, partitions: Collection[str] | None = None) -> list[str]:
        if not self.partition_by:
            return [""]
        parts = (
            name
            for name in self.storage.names(self.path)
            if name.startswith(f"{self.partition_by}=")
        )
        return [
            part
            for part in parts
            if partitions is None or _parse_partition_value(part) in partitions
        ]

    def _folder(self, part: str) -> str:
        original = f"{self.path}/{part}".rstrip("/")
        marker = f"{original}/{_MOVED_MARKER}"
        return (
            f"{self.path}/{self.storage.read_text(marker)[:-1]}"
            if self.storage.exists(marker)
            else original
        )

    def _files(self, folder: str) -> list[str]:
        return [
            name for name in self.storage.visible_names(folder) if name != _MOVED_MARKER
        ]

    def _set_locations(self, folders: dict[str, str]) -> None:
        clauses = {
            part: (
                f"PARTITION ({self.partition_by} = {sql_text(unquote(part.partition('=')[2]))})"
                if part
                else ""
            )
            for part in folders
        }
        if any(clauses.values()):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses.values())}"
            )
        if self.was_rewritten():
            for part, folder in folders.items():
                self.spark.sql(
                    f"ALTER TABLE {self.name} {clauses[part]} SET LOCATION {sql_text(folder)}"
                )
        self.spark.catalog.refreshTable(self.name)

    def refresh(self, partitions: Collection[str] | None = None) -> None:
        """Register partitions that a process using a separate catalog may have added or moved."""
        self._set_locations(
            {part: self._folder(part) for part in self._parts(partitions)}
        )

    def was_rewritten(self) -> bool:
        """Return whether the table has ever been modified by anything other than appends."""
        return self.storage.exists(f"{self.path}/{_REWRITES_DIR}")

    def locations(self) -> dict[str, str]:
        """Map each partition value to its current location, skipping partitions with no files."""
        folders = {
            _parse_partition_value(part): self._folder(part) for part in self._parts()
        }
        return {
            value: folder for value, folder in folders.items() if self._files(folder)
        }

    def file_sizes(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, tuple[int, int]]:
        """Return the file count and total bytes of each selected partition that has files, without opening them."""
        totals = {}
        for part in self._parts(partitions):
            if sizes := [
                size
                for name, size in self.storage.visible_sizes(self._folder(part))
                if name != _MOVED_MARKER
            ]:
                totals[_parse_partition_value(part)] = len(sizes), sum(sizes)
        return totals

    def changed_since(self, label: str) -> set[str]:
        """Return the partitions whose latest change was not a rewrite with the given ``label``."""

        def is_unchanged(folder: str) -> bool:
            has_label = folder.startswith(f"{self.path}/{_REWRITES_DIR}/{label}")
            return has_label and not any(
                name.startswith(_APPEND_PREFIX) for name in self._files(folder)
            )

        return {
            value
            for value, folder in self.locations().items()
            if not is_unchanged(folder)
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table by name. If ``partitions`` is given, all others are pruned before file listing."""
        partition_col = self.partition_by
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partition_col and self.storage.exists(
            f"{self.path}/{partition_col}={_HIVE_DEFAULT_PARTITION}"
        ):
            df = df.fillna("", [partition_col])
        return (
            df.filter(col(partition_col).isin(list(partitions)))
            if partition_col and partitions is not None
            else df
        )

    def _in_files(self, files: Collection[str]) -> Column:
        """Build a predicate matching rows from ``files``, each given as ``<part>/<file name>``."""
        file_keys = (
            f"{_parse_partition_value(part)}/{name}"
            for part, name in (file.split("/") for file in files)
        )
        file_key_expr = f"concat(coalesce({self.partition_by or 'NULL'}, ''), '/', _metadata.file_name)"
        return (
            expr(f"{file_key_expr} IN ({', '.join(map(sql_text, file_keys))})")
            if files
            else lit(False)
        )

    def _require_plain_files(self) -> None:
        has_sink_log = self.storage.exists(f"{self.path}/_spark_metadata")
        if has_sink_log or self._details["Provider"].lower() not in _FILE_FORMATS:
            raise ValueError(
                f"{self.location} keeps its own list of files, so only its format's writer can change it"
            )

    def _writer(self, df: DataFrame, arranged: bool) -> DataFrameWriter:
        """Build a writer. Unless ``arranged``, rebalance so small partitions get one file and large ones several."""
        schema = self.schema
        partition_col = self.partition_by
        if unknown_cols := set(df.columns) - set(schema.names):
            raise ValueError(
                f"{self.location} has no columns named {sorted(unknown_cols)}"
            )
        df = (
            df.to(schema).hint("rebalance", partition_col)
            if partition_col and not arranged
            else df.to(schema)
        )
        return df.write.format(self._details["Provider"]).partitionBy(
            [partition_col] if partition_col else []
        )

    def _parts_in(self, folder: str) -> list[str]:
        return self.storage.visible_names(folder) if self.partition_by else [""]

    def append(
        self, df: DataFrame, stamp: BatchId | None = None, arranged: bool = False
    ) -> None:
        """Append ``df`` unless the batch ID ``stamp`` is already committed. Missing columns are filled with null."""
        if self.has(stamp):
            return
        self._require_plain_files()
        with self.incoming(self._writer(df, arranged), stamp) as staging_folder:
            sources = {
                part: f"{staging_folder}/{part}"
                for part in self._parts_in(staging_folder)
            }
            file_names = {part: self._files(folder) for part, folder in sources.items()}
            # If a concurrent rewrite relocates a partition, move the files again to its new location.
            while (
                targets := {part: self._folder(part) for part in sources}
            ) != sources:
                for part, target in targets.items():
                    file_names[part] = self._hand_over(
                        file_names[part], sources[part], target, self.storage.move
                    )
                self._set_locations(targets)
                sources = targets

    def _hand_over(
        self, file_names: Sequence[str], source: str, target: str, transfer: Callable
    ) -> list[str]:
        self.storage.make_folder(target)
        new_names = [
            _APPEND_PREFIX + name.removeprefix(_APPEND_PREFIX) for name in file_names
        ]
        for name, new_name in zip(file_names, new_names):
            if not self.storage.exists(f"{target}/{new_name}"):
                transfer(f"{source}/{name}", f"{target}/{new_name}")
        return new_names

    def rewrite(
        self,
        transform: Transform,
        partitions: Collection[str] | None = None,
        stamp: BatchId | None = None,
        arranged: bool = False,
        label: str = "",
    ) -> set[str]:
        """Rewrite ``partitions`` (all by default) by applying ``transform``, and return the partitions replaced.

        Any other partition in the output is replaced too. Each swap is atomic and preserves concurrent appends,
        so maintenance can run alongside a stream. Passing a batch ID as ``stamp`` makes the rewrite idempotent.
        """
        if self.has(stamp):
            return set()
        self._require_plain_files()

        def list_files(parts: Collection[str]) -> list[str]:
            return [
                f"{part}/{name}"
                for part in parts
                for name in self._files(self._folder(part))
            ]

        def write(folder: str) -> list[str]:
            parts = self._parts(partitions)
            self.refresh(partitions)
            input_files = list_files(parts)
            self._writer(
                transform(self.read(partitions).filter(self._in_files(input_files))),
                arranged,
            ).save(folder)
            for part in parts:
                self.storage.make_folder(f"{folder}/{part}")
            return input_files + list_files(
                set(self._parts_in(folder)).difference(parts)
            )

        folder, owned_folder = self._write_once(
            f"{_REWRITES_DIR}/{label}", stamp, write
        )
        replaced_files = {part: set() for part in self._parts_in(folder)}
        for line in self.storage.read_text(f"{folder}/{READY_MARKER}").splitlines():
            part, _, name = line.partition("/")
            replaced_files[part].add(name)
        for part, file_names in replaced_files.items():
            self._switch(part, f"{folder}/{part}".rstrip("/"), file_names)
        self.record(stamp)
        self._release_own_rewrites(owned_folder, set(replaced_files))
        return set(map(_parse_partition_value, replaced_files))

    def _switch(self, part: str, target: str, replaced_files: set[str]) -> None:
        source = self._folder(part)
        if source == target:
            return
        existing_files = set(self._files(source))
        if not replaced_files <= existing_files:
            raise RewriteConflict(
                f"another job rewrote {part or 'the rows'} of {self.location}"
            )
        self._hand_over(
            sorted(existing_files - replaced_files), source, target, self.storage.copy
        )
        self._set_locations({part: target})
        self.storage.publish_text(
            f"{self.path}/{part}/{_MOVED_MARKER}",
            [target.removeprefix(f"{self.path}/")],
            replace=True,
        )
        self._hand_over(
            sorted(set(self._files(source)) - existing_files),
            source,
            target,
            self.storage.move,
        )

    def _release_own_rewrites(
        self, latest_folder: OwnFolder | None, parts: set[str]
    ) -> None:
        """Delete this instance's expired, unused rewrite folders, since a stream creates one on every commit."""
        for _, active_parts in self._own_rewrites:
            active_parts -= parts
        for folder, active_parts in self._own_rewrites[:-_REWRITES_KEPT]:
            if not active_parts:
                folder.remove()
                self._own_rewrites.remove((folder, active_parts))
        if latest_folder:
            self._own_rewrites.append((latest_folder, parts))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        stamp: BatchId | None = None,
        arranged: bool = False,
    ) -> set[str]:
        """Overwrite partitions with ``df`` via ``rewrite``, ignoring their existing rows."""
        return self.rewrite(lambda _: df, partitions, stamp, arranged)

    def merge(
        self,
        updates: DataFrame,
        key_cols: Sequence[str],
        stamp: BatchId | None = None,
        combine: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda matched, updates: updates,
    ) -> None:
        """Upsert ``combine(matched, updates)``, where ``matched`` holds the existing rows for the updated keys.

        ``updates`` must have one row per key. Keys must be non-null and always map to the same partition. Only
        affected partitions are rewritten.
        """

        def upsert(df: DataFrame) -> DataFrame:
            matched, unmatched = (
                df.join(updates.select(*key_cols), list(key_cols), how)
                for how in ("left_semi", "left_anti")
            )
            return unmatched.unionByName(
                combine(matched, updates), allowMissingColumns=True
            )

        if self.has(stamp):
            return
        if not any(self._files(self._folder(part)) for part in self._parts()):
            self.rewrite(lambda df: combine(df.limit(0), updates), (), stamp)
            return
        with cached(updates):
            affected_partitions = (
                get_partition_values(updates, self.partition_by)
                if self.partition_by
                else None
            )
            if affected_partitions is None or affected_partitions:
                self.rewrite(upsert, affected_partitions, stamp)

    def add_columns(self, columns: StructType | str) -> None:
        """Add missing columns without rewriting data files; existing rows read as null in the new columns."""
        existing_cols = self.schema.names
        if new_fields := [
            field
            for field in _normalize_schema(columns)
            if field.name not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
            self._define(self.schema, self.partition_by, self._details["Provider"])


def ensure_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> Table:
    """Open the table at ``location``, creating it if it does not exist. Existing rows are preserved."""
    table = Table(spark, location)
    table.create_if_absent(schema, partition_by, file_format)
    return table


def ensure_lake(spark: SparkSession, location: str) -> Table:
    """Open the day-partitioned raw lake table at ``location``, creating it if it does not exist."""
    return ensure_table(spark, location, RAW_READING, "day")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Save a one-off result as plain Parquet and read it back. An existing path is replaced via a table rewrite."""
    spark = df.sparkSession
    if not Storage(spark, path).exists(path):
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = ensure_table(spark, path, df.schema)
    table.replace(df)
    return table.read()


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` for an unpartitioned table to avoid writing one small file per task."""
    return df.hint("rebalance")


def get_partition_values(df: DataFrame, partition_col: str = "day") -> set[str]:
    """Collect the distinct partition values in ``df``. The result size is bounded by the partition count."""
    return {row[partition_col] for row in df.select(partition_col).distinct().collect()}


def list_days_between(
    table: Table, first_day: str | None, last_day: str | None
) -> set[str]:
    """Return the table's day partitions within the inclusive range; ``None`` means unbounded."""
    return {
        day
        for day in table.locations()
        if (first_day or day) <= day <= (last_day or day)
    }


def filter_by_day_range(
    df: DataFrame, first_day: str | None, last_day: str | None
) -> DataFrame:
    """Return the rows whose ``day`` is within the inclusive range; ``None`` means unbounded."""
    df = df.filter(col("day") >= first_day) if first_day else df
    return df.filter(col("day") <= last_day) if last_day else df


def scan_lake(
    lake: Table, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Read an inclusive range of days, pruning all other partitions."""
    return filter_by_day_range(lake.read(), first_day, last_day)
