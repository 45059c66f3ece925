"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_source_df,
    make_order_line,
    collect_tuples,
    write_tables,
)
from tillbook.cli import main
from tillbook.sources.csv_files import export_csv
from tillbook.warehouse.steps import load_log

# A synthetic export with one duplicate, one invalid row and one malformed record.
EXPORT_CSV = """\
row_id,order_id,order_date,quantity,sales
1,A,2024-01-05,1,10
1,A,2024-01-05,1.0,10.00
2,B,2024-02-05,1,30
3,B,2024-02-05,0,30
4,B,2024-02-30,1,30
"""


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "landing" / "export.csv"
    path.parent.mkdir()
    path.write_text(EXPORT_CSV)
    return path


def run_cli(*words, **options):
    main([*words, *(f"--{name}={value}" for name, value in options.items())])


def test_refresh_exports_only_after_load_commits(
    warehouse, export, tmp_path, stop_before_commit
):
    snapshot = tmp_path / "site" / "snapshot.json"
    options = {
        "input": export.parent,
        "warehouse": warehouse.root,
        "output": snapshot,
        "run": 1,
    }
    with stop_before_commit("fact_sales"):
        run_cli("refresh", **options)
    assert not snapshot.exists() and not warehouse.fact_table.exists()

    run_cli("refresh", **options)
    snapshot_json = snapshot.read_text()
    assert json.loads(snapshot_json)["summary"]["total_revenue"] == 40
    assert collect_tuples(warehouse.table("load_report").read()) == [(1, 4, 2, 2)]
    [(file_name, line_no, text)] = collect_tuples(
        warehouse.table("malformed_records").read()
    )
    assert file_name.endswith("export.csv") and (line_no, text) == (
        6,
        "4,B,2024-02-30,1,30",
    )

    run_cli("refresh", **options)
    assert snapshot.read_text() == snapshot_json
    assert warehouse.fact_table.last_commit().number == 1


def test_maintenance_commands_update_same_warehouse(warehouse, export, tmp_path):
    change = {"change_id": 1, "changed_at": "2025-01-01", "change_type": "upsert"}
    data_dir = write_tables(
        tmp_path,
        line_corrections=[make_order_line(9, **change)],
        shipment_notices=[{"order_id": "A", "shipped_at": "2024-01-07"}],
    )
    run_cli("append", input=export, warehouse=warehouse.root)
    run_cli("reload-months", input=export, warehouse=warehouse.root)
    run_cli(
        "merge", input=f"{data_dir}/line_corrections.parquet", warehouse=warehouse.root
    )
    run_cli(
        "ship", input=f"{data_dir}/shipment_notices.parquet", warehouse=warehouse.root
    )
    statement = (
        "SELECT row_id, fulfillment_days FROM fact_sales WHERE sales >= ? ORDER BY 1"
    )
    run_cli(
        "sql", statement, "10", warehouse=warehouse.root, output=tmp_path / "answer"
    )
    assert pq.read_table(tmp_path / "answer").to_pydict() == {
        "row_id": [1, 2, 9],
        "fulfillment_days": [2, None, 3],
    }
    assert warehouse.table("malformed_records").read().count() == 1
    log_entries = collect_tuples(
        load_log(warehouse), "action", "rows_in", "rows_dropped"
    )
    assert log_entries[:2] == [("append", 4, 2), ("reload-months", 4, 2)]
    assert log_entries[2:] == [("merge", 1, None), ("ship", 1, None)]


@pytest.mark.parametrize(
    ("command", "table"),
    [("refresh", "order_lines"), ("load", "ship_terms"), ("merge", "order_lines")],
)
def test_schema_mismatch_fails_before_any_write(spark, tmp_path, command, table):
    path = f"{write_tables(tmp_path, order_lines=[make_order_line(1)])}/{table}.parquet"
    output_options = (
        {"output": tmp_path / "new" / "snapshot.json"} if command == "refresh" else {}
    )
    with pytest.raises(ValueError, match="it lacks"):
        run_cli(command, input=path, warehouse=tmp_path / "new", **output_options)
    assert not (tmp_path / "new").exists()


def test_changes_are_visible_to_other_sessions_via_catalog(
    spark, warehouse, export, tmp_path
):
    def assert_catalog_state(row_ids, date_count):
        assert sorted(collect_tuples(reader.table("shop.fact_sales"))) == sorted(
            collect_tuples(warehouse.fact())
        )
        assert sorted(
            collect_tuples(reader.table("shop.fact_sales"), "row_id")
        ) == list(zip(row_ids))
        assert reader.table("shop.dim_date").count() == date_count

    reader = spark.newSession()
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            make_order_line(7, region="A"),
            make_order_line(8, region="B"),
            make_order_line(9, order_date=None),
        ],
        line_corrections=[{"change_id": 1, "change_type": "delete", "row_id": 7}],
        order_feed=[make_order_line(5, order_date="2026-01-01")],
    )
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    run_cli("load", input=f"{data_dir}/order_lines.parquet", warehouse=warehouse.root)
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    run_cli("publish", warehouse=warehouse.root, database="shop")
    assert_catalog_state([7, 8, 9], date_count=2)
    run_cli(
        "merge", input=f"{data_dir}/line_corrections.parquet", warehouse=warehouse.root
    )
    assert_catalog_state([8, 9], date_count=2)
    run_cli("follow", "fact", input=data_dir, warehouse=warehouse.root)
    assert_catalog_state([5, 8, 9], date_count=3)
    run_cli(
        "refresh",
        input=export,
        warehouse=warehouse.root,
        output=tmp_path / "snapshot.json",
    )
    assert_catalog_state([1, 2], date_count=2)
    for name in ("dim_product", "dim_customer", "dim_date", "fact_orders"):
        assert all(
            f"/{name}/" in file for file in reader.table(f"shop.{name}").inputFiles()
        )


def test_loads_csv_export_and_writes_api_payloads(spark, warehouse, tmp_path):
    export_csv(
        make_source_df(spark, [make_order_line(n, order_id=str(n)) for n in range(50)]),
        str(tmp_path / "csv"),
    )
    run_cli("load-strict", input=tmp_path / "csv", warehouse=warehouse.root)
    run_cli(
        "payloads",
        warehouse=warehouse.root,
        output=tmp_path / "api",
        endpoints="summary",
    )
    [payload] = (tmp_path / "api" / "summary").glob("*.json")
    assert json.loads(payload.read_text())["total_orders"] == 50


def test_kpis_include_streamed_files_and_messages(warehouse, export, tmp_path, capsys):
    feed_dir = tmp_path / "order_feed.parquet"
    feed_dir.mkdir()
    pq.write_table(
        make_arrow_table("order_feed", [make_order_line(7)]), feed_dir / "first.parquet"
    )
    run_cli("watch", input=export.parent, warehouse=warehouse.root)
    run_cli("follow", "fact", input=tmp_path, warehouse=warehouse.root)
    run_cli("kpi", "summary", warehouse=warehouse.root)
    assert " 140.0|" in capsys.readouterr().out


def test_builtin_job_prints_preview(spark, tmp_path, capsys):
    run_cli(
        "run",
        "kpi_by_region",
        input=write_tables(tmp_path, order_lines=[make_order_line(1)]),
    )
    assert "North" in capsys.readouterr().out
