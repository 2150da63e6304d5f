"""Helpers for building test tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from commonpot import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.MONEY_TYPE: pa.decimal128(20, 2),
}

# Expected output schema of each query.
_RESULT_COLUMNS_TEXT = (Path(__file__).parent / "result_columns.txt").read_text()
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMNS_TEXT.splitlines())


def assert_expected_schema(query_name: str, df: DataFrame) -> None:
    assert ", ".join(map(" ".join, df.dtypes)) == RESULT_COLUMNS[query_name]


def _to_arrow_type(data_type: str) -> pa.DataType:
    if data_type in _ARROW_TYPES:
        return _ARROW_TYPES[data_type]
    entry_schema = {
        "entry_date": schemas.TIMESTAMP_TYPE,
        "currency": "string",
        "amount_usd": schemas.MONEY_TYPE,
    }
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in entry_schema.items()
        if name in data_type
    ]
    return pa.list_(pa.struct(fields))


def make_arrow_table(table: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema; missing columns default to null."""
    fields = [
        (name, _to_arrow_type(dtype))
        for name, dtype in schemas.TABLE_SCHEMAS[table].items()
    ]
    return pa.Table.from_pylist(list(records), pa.schema(fields))


def make_df(
    spark: SparkSession, table: str, records: Iterable[Mapping] = ()
) -> DataFrame:
    schema = schemas.to_ddl(schemas.TABLE_SCHEMAS[table])
    return spark.createDataFrame(make_arrow_table(table, records), schema)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    for table in schemas.TABLE_SCHEMAS:
        add_table_file(folder, table, "start", tables.get(table, ()))
    return str(folder)


def add_table_file(
    folder: Path | str, table: str, file_name: str, records: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_folder = Path(folder) / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, records), table_folder / "_landing")
    (table_folder / "_landing").rename(table_folder / f"{file_name}.parquet")


@cache
def stored(folder: str, table: str) -> list[dict]:
    """Read a Parquet table without Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def get_projects_linked_by_id(folder: str) -> list[dict]:
    """Return the 2026 projects of funds that the default donor contributed to that year."""
    supported_fund_ids = {
        row["pooled_fund_id"]
        for row in stored(folder, "fund_contributions")
        if row["fiscal_year"] == 2026
        and (row["donor_name"] or "").strip() == "United States"
    } - {None}
    return [
        project
        for project in stored(folder, "fund_projects")
        if project["allocation_year"] == 2026
        and project["pooled_fund_id"] in supported_fund_ids
    ]


def group_records(records: Iterable[Mapping], *keys: str) -> dict[tuple, list]:
    """Group records by the key columns in sorted key order, dropping records with a null key."""
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return {
        key: groups[key] for key in sorted(key for key in groups if None not in key)
    }


def sum_column(records: Iterable[Mapping], column: str):
    return sum(record[column] or 0 for record in records)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_records((df.select(*columns) if columns else df).collect())


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = rows(df)
    expected_rows = _sort_records(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_records(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (1, float(f"{value:.6g}"))
        if isinstance(value, dict):
            return (1, repr(sorted(value.items())))
        return (0,) if value is None else (1, value)

    return sorted(
        map(tuple, records), key=lambda record: [sort_key(value) for value in record]
    )
