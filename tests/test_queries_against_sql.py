"""Compare each registered query that has reference SQL against DuckDB's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesmart.queries import QUERIES
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    overridden,
    find_reference_sql_file,
)

SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark):
    """Run the selected queries on one dataset concurrently, since each uses only one core."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    data_dir = request.getfixturevalue(request.param)
    with overridden(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            case["name"]: pool.submit(
                assert_matches_sql, spark, QUERIES[case["name"]], data_dir
            )
            for case in selected_cases
            if case["comparisons"] == request.param
        }


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if find_reference_sql_file(QUERIES[name]).exists()],
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
