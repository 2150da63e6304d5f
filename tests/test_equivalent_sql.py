"""Check each query's output schema and, where equivalent SQL exists, its rows against DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from commonpot import schemas
from commonpot.queries import catalog, equivalent_sql
from tests.helpers import assert_expected_schema, assert_same_rows

SQL = equivalent_sql()


def compare(spark, name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in schemas.TABLE_SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*" if os.path.isdir(path) else path
            ).create_view(table)
        expected = connection.sql(SQL[name])
        result = catalog()[name](spark, data_dir)
        assert result.columns == expected.columns
        assert_expected_schema(name, result)
        assert_same_rows(result, expected.fetchall())


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each uses only one core on tables this small."""
    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_queries_without_sql_have_expected_schema(spark, empty):
    def check_schema(name: str) -> None:
        assert_expected_schema(name, catalog()[name](spark, empty))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_schema, catalog().keys() - SQL.keys()))
