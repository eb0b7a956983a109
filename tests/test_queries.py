"""Compare every catalog query that has a SQL equivalent with its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from crowdtape.plans import catalog
from tests.support import assert_matches_sql

QUERIES = catalog.queries()
STATEMENTS = catalog.get_sql_statements()


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons in a thread pool, since a query on small tables uses only one core."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
