"""Test helpers for building small inputs and comparing results against SQL or expected rows."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitalpanel.sources import inputs
from vitalpanel.sources.inputs import InputTable
from vitalpanel.sources.literals import create_literal_df

INPUTS = [value for value in vars(inputs).values() if isinstance(value, InputTable)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_parquet_file(
    data_dir: str | Path, source: InputTable, records: Iterable[dict]
) -> None:
    """Append one Parquet file to an input table. Columns missing from a record are null."""
    table_dir = Path(source.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in source.columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(records), schema),
        table_dir / f"{uuid.uuid4()}.parquet",
    )


def make_input_df(
    spark: SparkSession, source: InputTable, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the input table's schema, leaving columns not named in `columns` null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    full_rows = [
        tuple(record.get(name) for name in source.columns) for record in records
    ]
    return create_literal_df(spark, full_rows, source.schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for source in INPUTS:
            path = Path(source.path(str(data_dir)))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {source.name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
        assert rows_match, f"{got} instead of {wanted}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("+- == Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    return tuple(f"{v + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
