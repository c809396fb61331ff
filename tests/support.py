"""Helpers for building inputs and comparing results."""

from collections.abc import Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from spokeflow.plans.sql import build_statement
from spokeflow.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_input_table(name: str, rows: Sequence[tuple | dict]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(directory: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write every input table to the directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, build_statement(name))


def as_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@cache
def balances(data_dir: str) -> dict[str, np.ndarray]:
    """Return each station's hourly balance series, computed without Spark."""
    series = (
        run_reference_query(data_dir, "station_hourly_series")
        .to_pandas()
        .sort_values("startdate")
    )
    return {
        station: rows.balance.to_numpy(float)
        for station, rows in series.groupby("station")
    }


@cache
def covariates(data_dir: str) -> np.ndarray:
    return (
        run_reference_query(data_dir, "covariate_series")
        .to_pandas()
        .set_index("startdate")
        .sort_index()
        .to_numpy(float)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point noise cannot change the order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert pc.is_null(actual).equals(
        pc.is_null(expected)
    ), f"{name} has its nulls in other rows"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if expected.type == pa.float64():
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        np.testing.assert_array_equal(
            actual.drop_null().to_numpy(), expected.drop_null().to_numpy(), err_msg=name
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        _assert_same_values(actual[name], expected[name], name)
