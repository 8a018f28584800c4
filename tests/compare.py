"""Helpers for inspecting results and query plans, and for comparing results with reference SQL."""

from __future__ import annotations

import io
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.loads import INPUT_TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in a data folder."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def to_pandas_with_doubles(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas, casting decimals to doubles for arithmetic."""
    fields = [
        field.with_type(pa.float64()) if pa.types.is_decimal(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def row_counts(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics for all Spark jobs run in the ``with`` block, populated on exit.

    It holds the rows ``read``, ``shuffled`` and ``written``, the total ``shuffled_bytes``, and ``most_tasks``, the
    maximum task count of any stage.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    yield metrics
    sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Skipped stages may already have been evicted from the status store.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
        metrics["most_tasks"] = max(metrics["most_tasks"], stage.numTasks())


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, type families and rows match, ignoring row order and floating-point rounding."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert {field.name: _type_family(field.type) for field in actual.schema} == {
        field.name: _type_family(field.type) for field in expected.schema
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            got, wanted = next(
                (got, wanted) for got, wanted in row_pairs if got[name] != wanted[name]
            )
            raise AssertionError(f"{name} differs:\n{got}\ninstead of\n{wanted}")
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in other rows"
        got, wanted = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            got, wanted, rtol=1e-9, atol=1e-8, equal_nan=False, err_msg=name
        )


def _type_family(data_type: pa.DataType) -> str:
    """Return a type label that ignores width and precision, which differ between Spark and DuckDB."""
    if pa.types.is_decimal(data_type):
        return f"{data_type.scale} decimals"
    return (
        "0 decimals"
        if pa.types.is_integer(data_type)
        else str(data_type).removeprefix("large_")
    )
