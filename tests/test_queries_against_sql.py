"""Compare every SQL-expressible query with its reference SQL on realistic and edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from vitalpanel.cli import discover_queries
from vitalpanel.epidemic import sql as epidemic
from vitalpanel.longevity import sql as longevity
from vitalpanel.places import sql as places
from vitalpanel.plans import sql as plans
from vitalpanel.streaming import sql as streaming

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (epidemic, longevity, places, plans, streaming)
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run the selected comparisons concurrently, as a query on tiny inputs uses only one core."""
    data_dirs = {"small": small_dir, "awkward": awkward_dir}

    def compare(name, inputs):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[inputs]), STATEMENTS[name], data_dirs[inputs]
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("inputs", ["small", "awkward"])
def test_query_matches_reference_sql(request, comparisons, name, inputs):
    comparisons[request.node].result()
