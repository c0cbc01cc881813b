"""Tests that task count scales with row count, keeping task size bounded and results unchanged."""

import pyarrow.parquet as pq
import pytest

from gaugewell.jobs import drill
from gaugewell.operators import numbering, task_sizes
from gaugewell.plans.registry import discover_queries
from gaugewell.sources import batch_folder
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import materialize
from gaugewell.sources.topics import FolderTopic, write_messages
from tests.builders import make_messages_df
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
NUM_TASKS = 40


@pytest.fixture(autouse=True)
def small_tasks(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        task_sizes, "ROWS_PER_TASK", Dataset(spark, awkward).lake.count() // NUM_TASKS
    )


def assert_distributed_and_correct(spark, dataset_dir: str, query_name: str) -> None:
    result_df = QUERIES[query_name](spark, dataset_dir)
    assert_matches_sql(QUERIES[query_name], dataset_dir, result_df.toArrow())
    assert result_df.rdd.getNumPartitions() > NUM_TASKS / 2


@pytest.mark.parametrize(
    "name", ["rolling_zscore_anomalies", "fill_missing_values", "resample_to_grid"]
)
def test_window_queries_scale_task_count_with_row_count(spark, awkward, name):
    assert_distributed_and_correct(spark, awkward, name)


@pytest.mark.parametrize("name", ["robust_outliers", "cusum_level_shifts"])
def test_grouped_queries_scale_task_count_with_row_count(spark, awkward, name):
    assert_distributed_and_correct(spark, awkward, name)


def test_topic_files_respect_max_file_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_folder, "MAX_FILE_ROWS", 10)
    write_messages(
        make_messages_df(spark, [None] * 25).coalesce(1), FolderTopic(str(tmp_path))
    )
    assert sorted(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("*.parquet")
    ) == [5, 10, 10]


def test_large_fault_drill_publishes_in_parallel_and_ingests_in_multiple_batches(
    spark, awkward, tmp_path, monkeypatch
):
    stored_bytes = 30 * Dataset(spark, awkward).lake.count()
    monkeypatch.setattr(
        drill,
        "_PORTION_BYTES_PER_CORE",
        stored_bytes // spark.sparkContext.defaultParallelism,
    )
    query = QUERIES["run_fault_drill"]
    materialized_dfs = []
    monkeypatch.setattr(
        numbering,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert_matches_sql(query, awkward, query(spark, awkward, str(tmp_path)).toArrow())
    assert len(materialized_dfs[0].inputFiles()) >= NUM_TASKS
    assert (tmp_path / "checkpoint/landing/commits/1").exists()
