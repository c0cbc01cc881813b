"""Check every built-in query against its reference SQL."""

import pytest

from gaugewell.plans.registry import discover_queries
from gaugewell.plans.sql import expected_result_sql
from tests.builders import SPECS, write_dataset
from tests.compare import assert_matches_sql, run_concurrently

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, data_root, awkward, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"), {"metric_specs": SPECS})
    data_dir = {
        "sample": f"{data_root}/sf0.01",
        "awkward": awkward,
        "empty": empty_dir,
    }[request.param]
    return (
        data_dir,
        data_dir == empty_dir,
        run_concurrently(
            lambda name: QUERIES[name](spark, data_dir).toArrow(), QUERIES
        ),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    data_dir, is_empty, futures = results
    table = futures[name].result()
    assert is_empty or table.num_rows > 0
    if expected_result_sql(QUERIES[name]):
        assert_matches_sql(QUERIES[name], data_dir, table)
