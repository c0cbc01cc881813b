"""Tests for catalog tables and shared storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.catalog import CATALOG, ensure_database
from gaugewell.sources.storage import (
    Storage,
    materialize,
    get_shared_folder,
    create_small_df,
)
from gaugewell.sources.table import (
    RewriteConflict,
    Table,
    ensure_table,
    save_table,
    scan_lake,
)
from tests.builders import SimulatedCrash, inject_crash

TABLE_SCHEMA = "n bigint, day string"


def make_df(spark, *pairs):
    return create_small_df(
        spark, [{"n": n, "day": day} for n, day in pairs], TABLE_SCHEMA
    )


def collect_sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows.collect()))


def read_numbers_with_sql(table: Table) -> list[int]:
    """Return the sorted `n` values from a new session, as a SQL-only user would see them."""
    return [
        row.n
        for row in table.spark.newSession()
        .sql(f"SELECT n FROM {table.name} ORDER BY n")
        .collect()
    ]


def times_ten(rows):
    return rows.withColumn("n", col("n") * 10)


@pytest.fixture
def table(spark, tmp_path):
    table = ensure_table(spark, f"{tmp_path}/a table", TABLE_SCHEMA, "day")
    table.append(make_df(spark, (1, "2024-03-01"), (2, "2024-03-02")))
    return table


def test_ensure_table_preserves_existing_rows_and_string_partition_type(spark, table):
    assert collect_sorted_rows(
        ensure_table(spark, table.path, TABLE_SCHEMA, "day").read()
    ) == [(1, "2024-03-01"), (2, "2024-03-02")]


def test_append_with_batch_id_is_idempotent(spark, table):
    for batch_number in (0, 0, 1, 0):
        table.append(make_df(spark, (9, "2024-03-09")), BatchId("writer", batch_number))
    assert table.read(["2024-03-09"]).count() == 2


def test_retry_completes_append_interrupted_between_partitions(spark, table):
    batch_df = make_df(spark, (3, "2024-03-02"), (4, "2024-03-03"))
    with inject_crash(Storage, "move", after=1), pytest.raises(SimulatedCrash):
        table.append(batch_df, BatchId("writer", 0))
    Table(spark, table.location).append(batch_df, BatchId("writer", 0))
    assert read_numbers_with_sql(table) == [1, 2, 3, 4]


def test_interrupted_rewrite_is_atomic_per_partition_and_idempotent_on_retry(
    spark, table
):
    with inject_crash(Table, "_switch", after=1), pytest.raises(SimulatedCrash):
        table.rewrite(times_ten, stamp=BatchId("writer", 0))
    table.append(make_df(spark, (3, "2024-03-01"), (4, "2024-03-02")))
    assert read_numbers_with_sql(table) == [2, 3, 4, 10]
    for _ in range(2):
        Table(spark, table.location).rewrite(times_ten, stamp=BatchId("writer", 0))
    assert read_numbers_with_sql(table) == [3, 4, 10, 20]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("boom")).alias("n")
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df.withColumn("day", lit("2024-03-01")))
    assert read_numbers_with_sql(table) == [1, 2]


def test_rewrite_preserves_concurrent_append_but_conflicts_with_concurrent_rewrite(
    spark, table
):
    def with_concurrent_write(write_fn):
        def transform(rows):
            write_fn(Table(spark, table.location), make_df(spark, (3, "2024-03-01")))
            return times_ten(rows)

        return transform

    table.rewrite(with_concurrent_write(Table.append), ["2024-03-01"])
    assert read_numbers_with_sql(table) == [2, 3, 10]
    with pytest.raises(RewriteConflict):
        table.rewrite(with_concurrent_write(Table.replace), ["2024-03-01"])
    assert read_numbers_with_sql(table) == [3]


def test_concurrent_appends_are_all_committed(spark, table):
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda n: Table(spark, table.path).append(
                    make_df(spark, (n, "2024-03-03"))
                ),
                range(16),
            )
        )
    assert [n for n, _ in collect_sorted_rows(table.read(["2024-03-03"]))] == list(
        range(16)
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_named_table_is_reregistered_when_missing_from_catalog(
    spark, tmp_path, partition_by
):
    location = f"{CATALOG}{ensure_database(spark, str(tmp_path))}.numbers"
    table = ensure_table(spark, location, TABLE_SCHEMA, partition_by)
    table.append(make_df(spark, (1, "a"), (2, "b")))
    table.rewrite(lambda rows: times_ten(rows).filter("day = 'a'"))
    spark.sql(f"INSERT INTO {table.name} VALUES (3, 'a'), (4, 'c')")
    Table(spark, location).add_columns("note string")
    spark.sql(f"DROP TABLE {table.name}")
    assert "note" in Table(spark, location).schema.names and read_numbers_with_sql(
        table
    ) == [3, 4, 10]


def test_table_folder_is_readable_as_plain_parquet_until_rewritten(spark, table):
    assert spark.read.parquet(table.path).count() == 2
    table.rewrite(times_ten)
    with pytest.raises(Exception, match="read-this-table-by-name"):
        spark.read.parquet(table.path).collect()


def test_scan_lake_prunes_partitions_outside_date_range(table):
    files = scan_lake(table, "2024-03-02", "2024-03-04").inputFiles()
    assert [path.split("/")[-2] for path in files] == ["day=2024-03-02"]
    assert scan_lake(table, "2025-01-01").collect() == []


def test_add_columns_preserves_existing_files_and_append_rejects_unknown_columns(
    spark, table
):
    old_files = set(table.read().inputFiles())
    extra_column_df = make_df(spark, (3, "2024-03-01")).withColumn("note", lit("new"))
    with pytest.raises(ValueError, match="note"):
        table.append(extra_column_df)
    table.add_columns("note string")
    table.append(extra_column_df)
    assert old_files < set(table.read().inputFiles())
    assert [note for _, note, _ in collect_sorted_rows(table.read())] == [
        None,
        None,
        "new",
    ]


def test_special_partition_values_round_trip(spark, table):
    values = ["a/b", "50% *", "x=[y]", "07", "", "it's"]
    table.replace(make_df(spark, *enumerate(values)))
    table.rewrite(lambda rows: rows)
    assert [collect_sorted_rows(table.read([value])) for value in values] == [
        [pair] for pair in enumerate(values)
    ]


def test_merge_upserts_by_key_and_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_updates_df(value: int, *keys: tuple):
        return make_df(spark, *keys).withColumn("value", lit(value))

    table = ensure_table(spark, str(tmp_path), make_updates_df(0).schema, "day")
    table.merge(make_updates_df(9, (1, "a"), (2, "a"), (3, "b")), ["n"])
    unaffected_files = table.read(["b"]).inputFiles()
    table.merge(make_updates_df(8, (1, "a"), (4, "c")), ["n"])
    assert collect_sorted_rows(table.read()) == [
        (1, 8, "a"),
        (2, 9, "a"),
        (3, 9, "b"),
        (4, 8, "c"),
    ]
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_cleanup_removes_only_superseded_rewrites_from_same_run(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("gaugewell.sources.table._REWRITES_KEPT", 1)
    Table(spark, table.location).rewrite(times_ten, ["2024-03-01"])
    table.rewrite(times_ten)
    for _ in range(4):
        table.rewrite(lambda rows: rows, ["2024-03-01"])
    assert len(
        list((tmp_path / "a table/_rewrites").iterdir())
    ) == 4 and read_numbers_with_sql(table) == [20, 100]


def test_save_table_writes_plain_parquet_and_supports_overwrite(spark, tmp_path):
    path = f"{tmp_path}/result"
    save_table(make_df(spark, (1, "a")), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1, "a")]
    assert (
        collect_sorted_rows(save_table(make_df(spark, (2, "b")), path))
        == collect_sorted_rows(Table(spark, path).read())
        == [(2, "b")]
    )


def test_publish_text_overwrites_only_when_replace_is_set(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    path = f"{tmp_path}/note.txt"
    storage.publish_text(path, ["first"])
    with pytest.raises(FileExistsError):
        storage.publish_text(path, ["second"])
    storage.publish_text(path, ["thïrd"], replace=True)
    assert storage.read_text(path) == "thïrd\n"
    assert storage.names(str(tmp_path)) == ["note.txt"]


def test_intermediate_results_are_written_to_configured_shared_folder(spark, tmp_path):
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert get_shared_folder(session) == "hdfs://cluster/shared"
    assert (
        Path(get_shared_folder(spark)).name
        in materialize(spark.range(3)).inputFiles()[0]
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
