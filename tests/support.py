"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatemill.limits import Limit
from slatemill.queries.catalog import discover_queries
from slatemill.sources.tables import SCHEMAS, records_to_dataframe, table_path


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    column_names = StructType.fromDDL(schema).names
    return records_to_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a canonical order, with floating-point columns last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: tuple) -> list:
        return [
            (0, 0) if row[i] is None else (2, 0) if row[i] != row[i] else (1, row[i])
            for i in key_indices
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _values_match(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_limits(
    spark: SparkSession, overrides: Mapping[Limit, int]
) -> AbstractContextManager[None]:
    """Temporarily lower size limits so that small inputs exercise the code paths for large data."""
    return configured(spark, {limit.key: value for limit, value in overrides.items()})


def record_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Spy on the function ``name`` of ``target`` and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def run_queries(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run queries and return their completed futures by name. Small jobs mostly wait, so they run concurrently."""
    queries = discover_queries()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), queries[name]
            )
            for name in names
        }
