"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
import threading
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from packcast.operators.panel import Panel
from packcast.runtime import create_local_df

# Jobs write outputs from multiple threads that share stdout, so redirecting it needs a lock.
_STDOUT_LOCK = threading.Lock()

FIRST_SUNDAY = date(2016, 9, 4)

# Dividing by a near-zero seasonal term amplifies the rounding error in that term.
_RELATIVE_TOLERANCE = {"scaled": 1e-6}


def week_date(week_index: int) -> date:
    """Return the date ``week_index`` weeks after ``FIRST_SUNDAY``."""
    return FIRST_SUNDAY + timedelta(weeks=week_index)


def create_panel(
    spark: SparkSession, series: Sequence[Sequence[float | None]]
) -> Panel:
    """Create a weekly panel for game 1 with one outlet per series, numbered from 0."""
    rows = [
        (1, outlet_id, _normalize_floats(values))
        for outlet_id, values in enumerate(series)
    ]
    df = create_local_df(
        spark, rows, "game_code bigint, outlet_id bigint, y array<double>"
    )
    return Panel(df, tuple(week_date(i) for i in range(len(series[0]))))


def evaluate_array_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    series: Sequence[Sequence | None],
) -> list:
    """Apply an array function to each series and return the results in input order."""
    rows = [(i, _normalize_floats(values)) for i, values in enumerate(series)]
    df = create_local_df(spark, rows, "at int, y array<double>").coalesce(1)
    return [row[1] for row in sorted(df.select("at", function(col("y"))).collect())]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by value with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            tolerance = _RELATIVE_TOLERANCE.get(name, 1e-9)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), name


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins and no row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def query_series_by_key(
    sql: str, data_dir: str, value_col: str = "y"
) -> dict[tuple, np.ndarray]:
    """Run a query with one row per series and date; return a ``value_col`` array per series key."""
    pdf = run_duckdb_sql(sql, data_dir).to_pandas().sort_values("ds")
    groups = pdf.groupby(["game_code", "outlet_id"])[value_col]
    return {key: values.to_numpy(float) for key, values in groups}


def get_single_output_path(output_dir: Path, job: str, name: str) -> str:
    """Return the path of a named output from a job that has run exactly once."""
    (path,) = output_dir.glob(f"{job}/*/{name}")
    return str(path)


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_floats(values: Sequence | None) -> list | None:
    if values is None:
        return None
    return [
        None if value is None or math.isnan(value) else float(value) for value in values
    ]
