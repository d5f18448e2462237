"""Shared test helpers for building small warehouses and comparing results against reference SQL."""

from __future__ import annotations

import csv
import gzip
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footcast.sources.warehouse import SCHEMAS

day = date.fromisoformat


def sample_data_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def days(start: str, end: str) -> list[date]:
    return [
        day(start) + timedelta(offset)
        for offset in range((day(end) - day(start)).days + 1)
    ]


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_warehouse(directory: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet warehouse tables. Omitted tables are empty, and missing values are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_data_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of each data file under a directory, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    mtimes = {path.relative_to(directory): path.stat().st_mtime_ns for path in files}
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not any(p.startswith(("_", ".")) for p in path.parts)
    }


def read_csv_rows(directory: str) -> tuple[list[str], list[list[str]]]:
    """Read all CSV files under a directory and return their common header and data rows in file order."""
    headers, rows = set(), []
    for path in sorted(
        [*Path(directory).rglob("*.csv"), *Path(directory).rglob("*.csv.gz")]
    ):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline=""
        ) as file:
            header, *data = csv.reader(file)
        headers.add(tuple(header))
        rows += data
    (header,) = headers
    return list(header), rows


class SimulatedCrash(Exception):
    """Raised to simulate a crash in fault-injection tests."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool], after: bool = False
) -> Iterator[None]:
    """Inject a crash before or after calls matching ``when``, and assert that the enclosed block raises it."""
    original = getattr(owner, name)

    def inject_crash(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, inject_crash)
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the executed plan, or the initial plan if ``df`` has not been collected. Thread-safe, unlike ``explain``."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name
        for field in actual.schema
        if not pa.types.is_floating(_element_type(field.type))
    ]
    sort_keys = [(name, "ascending") for name in non_float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in non_float_cols:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def _element_type(data_type: pa.DataType) -> pa.DataType:
    return data_type.value_type if pa.types.is_list(data_type) else data_type


def _normalize_type(data_type: pa.DataType) -> tuple[bool, str]:
    return pa.types.is_list(data_type), str(_element_type(data_type))
