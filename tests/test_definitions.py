"""Compare each query with its reference SQL on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skirmish.catalog import get_all_queries, get_reference_sql
from skirmish.streaming.replay import BATCH_COUNT_CONFIG_KEY
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
STREAMING_QUERIES = [
    name
    for name in QUERIES_WITH_REFERENCE_SQL
    if QUERIES[name].__module__ == "skirmish.streaming.queries"
]


@pytest.fixture(scope="module")
def outcomes(request, spark, snapshots) -> Iterator[dict[str, Future]]:
    """Yield a future of (columns, rows) per selected test. The queries are small, so several run concurrently."""

    def run_query(
        name: str, snapshot: str, deliveries: int = 1
    ) -> tuple[list[str], list[tuple]]:
        session = spark.newSession()
        session.conf.set(BATCH_COUNT_CONFIG_KEY, deliveries)
        result_df = QUERIES[name](session, snapshots[snapshot])
        return result_df.columns, collect_rows(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(run_query, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, outcomes) -> tuple[list[str], list[tuple]]:
    return outcomes[request.node.name].result()


def assert_matches_reference_sql(
    actual: tuple[list[str], list[tuple]], query_name: str, data_dir: str
) -> None:
    expected_columns, expected_rows = run_sql(
        data_dir, get_reference_sql(QUERIES[query_name])
    )
    assert actual[0] == expected_columns
    assert_same_rows(actual[1], expected_rows)


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(outcome, snapshots, name, snapshot):
    assert_matches_reference_sql(outcome, name, snapshots[snapshot])
    assert (
        outcome[1] or snapshot == "empty"
    ), "the data gives this query nothing to find"


@pytest.mark.parametrize(("snapshot", "deliveries"), [("awkward", 4)])
@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_reference_sql_across_restarts(
    outcome, snapshots, name, snapshot, deliveries
):
    assert_matches_reference_sql(outcome, name, snapshots[snapshot])


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    outcome, name, snapshot
):
    assert outcome[1] == []
