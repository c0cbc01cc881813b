"""Tests for physical plan properties that do not affect results but determine the cost on a large lake."""

import re

import pytest

from gaugewell.operators.messages import get_first_messages
from gaugewell.plans.registry import discover_queries
from gaugewell.sources.datasets import Dataset

QUERIES = discover_queries()


@pytest.fixture
def executed_plan(spark, data_root, capsys):
    def get_plan(name: str) -> str:
        result_df = QUERIES[name](spark, f"{data_root}/sf0.001")
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("with_metric_specs", 0),
        ("inject_duplicates", 0),
        ("check_range", 1),
        ("resample_to_grid", 1),
        ("fill_missing_values", 1),
        ("align_metrics", 1),
        ("rolling_zscore_anomalies", 1),
        ("robust_outliers", 1),
    ],
)
def test_rows_are_shuffled_at_most_once(executed_plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", executed_plan(name))) == shuffles


def test_both_smoothing_passes_share_one_lake_scan(executed_plan):
    assert executed_plan("smooth_series").count("FileScan parquet [reading_id") == 1


def test_filtering_decoded_messages_evaluates_decode_udf_once(executed_plan):
    assert executed_plan("dead_letter_causes").count("EvalPython") == 1


def test_consumer_lag_prunes_payload_column(executed_plan):
    assert "payload" not in executed_plan("consumer_lag")


def test_as_of_filter_is_pushed_down_to_scan(executed_plan):
    assert "LessThanOrEqual(event_time" in executed_plan("check_freshness")


def test_message_preview_pushes_down_offset_filter(spark, data_root, capsys):
    preview_df = get_first_messages(
        Dataset(spark, f"{data_root}/sf0.001").topic_messages, 80
    )
    preview_df.explain("formatted")
    assert (
        re.search(
            r"PushedFilters: .*LessThanOrEqual\(msg_offset", capsys.readouterr().out
        )
        and preview_df.count() == 80
    )
