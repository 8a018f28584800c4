"""Test that compaction reduces the file count without changing the rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.plans.jobs import warehouse_compaction
from tallyhouse.sources.tables import Table
from tests.builders import sales_row, week
from tests.compare import run_sql
from tests.random_loads import LOAD_TIMES, of_loads, random_sales

KEYED_SALES = random_sales()
SALES = KEYED_SALES + [
    sales_row(None, 1, week(0), 5, load_time) for load_time in LOAD_TIMES[:2] * 2
]


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_compaction_job_reports_table_stats(spark, sample_dir):
    stats_by_table = {
        row.table_name: row for row in warehouse_compaction(spark, sample_dir).collect()
    }
    for table_name, job_name in {
        "date_dim": "date_dim_upsert",
        "store_dim": "store_dim_upsert",
    }.items():
        summary_sql = f"SELECT count(*), NULL AS a, NULL AS b, max(update_date) FROM ({load_definition(job_name)})"
        assert list(stats_by_table[table_name][1:5]) == [
            column[0].as_py() for column in run_sql(sample_dir, summary_sql).columns
        ]
    aggregates = (
        "count(*), count(*) - count(valid_to), sum(store_weekly_sales), max(valid_from)"
    )
    expected = run_sql(
        sample_dir,
        f"SELECT {aggregates} FROM ({load_definition('fact_snapshot_merge')})",
    )
    assert list(stats_by_table["fact"][1:5]) == [
        column[0].as_py() for column in expected.columns
    ]
    assert all(
        0 < row.files_after < row.files_before for row in stats_by_table.values()
    )
