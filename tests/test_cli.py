"""Test the CLI from initial import to reporting and maintenance. Files are synthetic; one is deliberately malformed."""

from __future__ import annotations

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.cli import main
from tests.builders import (
    write_landing_files,
    load,
    money,
    collect_sorted,
    sales_row,
    week,
    write_data_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object, status: int = 0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_warehouse_lifecycle(run, spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    history = [
        sales_row(1, 1, week(0), 100, load(1)),
        sales_row(1, 1, week(0), 200, load(3)),
    ]
    run("import", write_data_folder(tmp_path, {"dept_sales": history}), warehouse)
    data_dir = write_data_folder(
        tmp_path, {"dept_sales": [*history, sales_row(2, 1, week(1), 30, load(2))]}
    )
    assert "isn't later" in run("import", data_dir, warehouse, status=1)
    run("backfill", data_dir, warehouse, "--time", load(2))

    invalid_dir = write_landing_files(tmp_path / "bad", sales=["1,1,1/1/2021,n/a"])
    valid_dir = write_landing_files(tmp_path / "good", sales=["1,1,1/1/2021,1e3"])
    assert "not_a_number" in run("check", invalid_dir, status=1)
    assert "refused" in run(
        "refresh", invalid_dir, warehouse, "--run-time", load(4), status=1
    )
    assert "department.csv" in run("files", valid_dir)
    assert "800.00" in run("preview", valid_dir, warehouse)
    run("refresh", valid_dir, warehouse, "--run-time", load(4))
    assert run("runs", warehouse) == f"{load(4).isoformat()} applied\n"

    assert "$1,030" in run("dashboard", warehouse)
    assert "$200" in run("dashboard", warehouse, "--stores", 1, "--as-of", load(3))
    assert "reopened" in run("rollback", warehouse, "--time", load(3))
    run("archive", warehouse, "--time", load(3))
    assert "no faults" in run("audit", warehouse)
    run("compact", warehouse)
    assert "$100" in run("dashboard", warehouse, "--as-of", load(1))
    assert "VIEW store_dim AS" in run("publish", warehouse, "--sql")
    run("publish", warehouse, "--database", "shop")
    assert spark.table("shop.fact_view").count() == 3
    assert "panel" in run("serve", f"{data_dir}/dashboard_requests.parquet", warehouse)
    assert "gold/fact/live/data" in run("unused", warehouse)
    run("monthly", warehouse, "--output", tmp_path / "monthly")
    monthly_sales = spark.read.parquet(str(tmp_path / "monthly"))
    assert collect_sorted(monthly_sales, "store_id", "total_sales") == [
        (1, money(200)),
        (2, money(30)),
    ]
