"""Tests for warehouse maintenance, publishing and exports, including recovery and idempotency."""

import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_fact_df, make_source_df, make_order_line, collect_tuples
from tillbook.operators.cleaning import build_fact
from tillbook.sources.csv_files import export_csv
from tillbook.warehouse import catalog, exports, maintenance, marts, star, steps
from tillbook.warehouse.layout import FACT_SORT_COLUMNS, Warehouse
from tillbook.warehouse.loading import load_lines
from tillbook.warehouse.snapshot import write_snapshot

JANUARY = "2024-01-10"
FEBRUARY = "2024-02-10"
MARCH = "2024-03-10"


@pytest.fixture
def loaded(spark, warehouse):
    history = [
        make_order_line(1, order_date=JANUARY),
        make_order_line(
            2, order_date=FEBRUARY, profit=None, ship_date=None, order_id="ORD-2"
        ),
        make_order_line(3, order_date=None),
    ]
    load_lines(warehouse, make_source_df(spark, history))
    return warehouse


def list_january_files(warehouse):
    return warehouse.fact_table.read(["2024-01"]).inputFiles()


def make_corrections_df(spark, *changes):
    rows = [
        {
            "change_id": day,
            "changed_at": f"2025-01-{day:02d}",
            "change_type": change_type,
            **values,
        }
        for day, change_type, values in changes
    ]
    return make_source_df(spark, rows, "line_corrections")


def test_append_inserts_only_new_lines(spark, loaded, stop_before_commit):
    files_before = list_january_files(loaded)
    batch_df = make_source_df(
        spark,
        [
            make_order_line(1, order_date=JANUARY),
            make_order_line(
                2, order_date=FEBRUARY, profit=0, ship_date=None, order_id="ORD-2"
            ),
            make_order_line(3, order_date=None),
            make_order_line(4, order_date=MARCH),
            make_order_line(4, order_date=MARCH),
        ],
    )
    with stop_before_commit("fact_sales"):
        maintenance.append_new_lines(loaded, batch_df, "stopped")
    for batch_label in ("first", "again"):
        maintenance.append_new_lines(loaded, batch_df, batch_label)
    appended_df = loaded.fact_table.read().filter("batch <> 'initial'")
    assert sorted(collect_tuples(appended_df, "row_id", "batch")) == [
        (2, "first"),
        (4, "first"),
    ]
    assert list_january_files(loaded) == files_before


@pytest.mark.parametrize(
    "stopped_at", ["retired_lines", "fact_sales", "applied_changes"]
)
def test_retried_merge_moves_and_deletes_lines(
    spark, loaded, stop_before_commit, stopped_at
):
    files_before = list_january_files(loaded)
    corrections_df = make_corrections_df(
        spark,
        (5, "upsert", make_order_line(2, order_date=MARCH, profit=-50)),
        (6, "delete", {"row_id": 3}),
    )
    with stop_before_commit(stopped_at):
        maintenance.merge_corrections(loaded, corrections_df)
    maintenance.merge_corrections(loaded, corrections_df)
    assert sorted(
        collect_tuples(loaded.fact(), "row_id", "order_ym", "profit_margin", "is_loss")
    ) == [
        (1, "2024-01", 0.2, False),
        (2, "2024-03", -0.5, True),
    ]
    assert list_january_files(loaded) == files_before


def test_merging_stale_change_does_not_restore_deleted_line(spark, loaded):
    deletion = (6, "delete", {"row_id": 1})
    maintenance.merge_corrections(loaded, make_corrections_df(spark, deletion))
    files_before = sorted(loaded.fact().inputFiles())
    maintenance.merge_corrections(
        loaded, make_corrections_df(spark, (5, "upsert", make_order_line(1)))
    )
    maintenance.merge_corrections(loaded, make_corrections_df(spark, deletion))
    assert sorted(collect_tuples(loaded.fact(), "row_id")) == [(2,), (3,)]
    assert sorted(loaded.fact().inputFiles()) == files_before


def test_replayed_batch_does_not_revert_merge_or_reload(spark, warehouse):
    batch_df = make_source_df(
        spark,
        [
            make_order_line(1),
            make_order_line(2),
            make_order_line(3, order_date=JANUARY),
        ],
    )
    maintenance.append_new_lines(warehouse, batch_df, "first")
    corrections_df = make_corrections_df(
        spark, (5, "delete", {"row_id": 1}), (6, "upsert", make_order_line(2, sales=70))
    )
    maintenance.merge_corrections(warehouse, corrections_df)
    maintenance.reload_months(
        warehouse,
        make_source_df(spark, [make_order_line(4, order_date=JANUARY)]),
        "export",
    )
    maintenance.append_new_lines(warehouse, batch_df, "again")
    assert sorted(collect_tuples(warehouse.fact(), "row_id", "sales")) == [
        (2, 70),
        (4, 100),
    ]

    load_lines(warehouse, make_source_df(spark, []))
    maintenance.append_new_lines(warehouse, batch_df, "after a full load")
    assert warehouse.fact().count() == 3


def test_change_rewrites_only_affected_file(uncoalesced, tmp_path):
    warehouse = Warehouse(uncoalesced, str(tmp_path))
    lines = [
        make_order_line(n, order_id=str(n), region=str(n % 20), ship_date=None)
        for n in range(200)
    ]
    load_lines(warehouse, make_source_df(uncoalesced, lines))
    notices_df = make_source_df(
        uncoalesced, [{"order_id": "0", "shipped_at": MARCH}], "shipment_notices"
    )
    corrections_df = make_corrections_df(uncoalesced, (5, "delete", {"row_id": 9}))
    for handler, df in [
        (steps.CHANGE_HANDLERS["ship"], notices_df),
        (steps.CHANGE_HANDLERS["merge"], corrections_df),
    ]:
        files_before = set(warehouse.fact().inputFiles())
        handler(warehouse, df)
        assert (
            len(files_before) >= 8
            and len(files_before - set(warehouse.fact().inputFiles())) == 1
        )
    assert collect_tuples(
        warehouse.fact().selectExpr("count(*)", "count(ship_date)")
    ) == [(199, 1)]
    for file in warehouse.fact().inputFiles():
        keys = pq.ParquetFile(file).read(list(FACT_SORT_COLUMNS))
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in FACT_SORT_COLUMNS])
        )


@pytest.mark.parametrize("stopped_at", ["fact_sales", "dim_date", "load_log"])
def test_retried_step_completes_and_is_logged_once(
    spark, loaded, stop_before_commit, stopped_at
):
    batch_df = make_source_df(
        spark,
        [make_order_line(1, order_date=JANUARY), make_order_line(4, order_date=MARCH)],
    )
    with stop_before_commit(stopped_at):
        steps.run_step(loaded, "append", batch_df, step=1)
    for _ in range(2):
        steps.run_step(loaded, "append", batch_df, step=1)
    log_columns = (
        "step",
        "rows_in",
        "rows_dropped",
        "line_items",
        "date_rows",
        "order_rows",
    )
    assert collect_tuples(steps.load_log(loaded), *log_columns) == [(1, 2, 1, 4, 4, 2)]


def test_derived_tables_are_updated_incrementally(uncoalesced, tmp_path):
    warehouse = Warehouse(uncoalesced, str(tmp_path))
    history = [
        make_order_line(n, order_id=str(n), order_date=date(2024, n, 1))
        for n in range(1, 13)
    ]
    steps.run_step(warehouse, "load", make_source_df(uncoalesced, history))
    files_before = set(warehouse.table("fact_orders").read().inputFiles())
    steps.run_step(
        warehouse,
        "append",
        make_source_df(uncoalesced, [make_order_line(13, order_id="1", city=None)]),
    )
    steps.run_step(
        warehouse,
        "merge",
        make_corrections_df(uncoalesced, (5, "delete", {"row_id": 12})),
    )

    assert (
        len(files_before - set(warehouse.table("fact_orders").read().inputFiles())) == 2
    )
    for name, query in star.DERIVED_TABLES.items():
        rebuilt_df = uncoalesced.sql(query, fact=warehouse.fact())
        assert Counter(collect_tuples(warehouse.table(name).read())) == Counter(
            collect_tuples(rebuilt_df)
        )


def test_corrections_can_be_reapplied_after_full_load(spark, loaded):
    corrections_df = make_corrections_df(
        spark, (5, "upsert", make_order_line(1, sales=70))
    )
    maintenance.merge_corrections(loaded, corrections_df)
    load_lines(loaded, make_source_df(spark, [make_order_line(1)]))
    maintenance.merge_corrections(loaded, corrections_df)
    assert collect_tuples(loaded.fact(), "row_id", "sales") == [(1, 70)]


def test_reload_replaces_only_months_that_have_valid_lines(spark, loaded):
    files_before = list_january_files(loaded)
    lines = [
        make_order_line(7, order_date=FEBRUARY),
        make_order_line(8, order_date=JANUARY, sales=0),
        make_order_line(9, order_date=None),
    ]
    for _ in range(2):
        maintenance.reload_months(loaded, make_source_df(spark, lines), "export")
    assert sorted(collect_tuples(loaded.fact(), "row_id")) == [(1,), (3,), (7,)]
    assert list_january_files(loaded) == files_before


def test_ship_date_uses_earliest_notice_regardless_of_arrival_order(spark, loaded):
    files_before = list_january_files(loaded)
    for shipped_at in ("2024-02-15 09:00", "2024-02-12 23:59", "2024-02-15 09:00"):
        notices = [
            {"order_id": order_id, "shipped_at": shipped_at}
            for order_id in ("ORD-1", "ORD-2")
        ]
        maintenance.apply_shipment_notices(
            loaded, make_source_df(spark, notices, "shipment_notices")
        )
    updated_df = loaded.fact_table.read().filter("shipped_by_notice")
    assert collect_tuples(updated_df, "row_id", "ship_date", "fulfillment_days") == [
        (2, date(2024, 2, 12), 2)
    ]
    assert loaded.fact().count() == 3
    assert list_january_files(loaded) == files_before


def test_restate_monthly_kpis_is_idempotent(spark, warehouse):
    fact_df = make_fact_df(spark, [make_order_line(1, order_date=JANUARY)])
    marts.publish_monthly_kpis(warehouse, fact_df)
    corrections_df = make_corrections_df(
        spark, (5, "upsert", make_order_line(1, order_date=MARCH, sales=70))
    )
    for _ in range(2):
        restated_df = marts.restate_monthly_kpis(warehouse, fact_df, corrections_df)
        assert sorted(
            collect_tuples(restated_df, "order_ym", "revenue_before", "revenue_after")
        ) == [
            ("2024-01", 100, 0),
            ("2024-03", 0, 70),
        ]


def test_customer_surrogate_keys_are_stable_across_loads(spark, warehouse):
    first_df = make_fact_df(
        spark,
        [
            make_order_line(1, customer_name="Mo"),
            make_order_line(2, customer_name=None),
        ],
    )
    second_df = make_fact_df(
        spark,
        [
            make_order_line(3, customer_name="Al"),
            make_order_line(4, customer_name=None),
        ],
    )
    for load_id, fact_df in enumerate([first_df, second_df, second_df], start=1):
        dimension_df = marts.upsert_customer_dimension(warehouse, fact_df, load_id)
    assert sorted(
        collect_tuples(dimension_df, "customer_key", "customer_name", "first_load")
    ) == [
        (1, None, 1),
        (2, "Mo", 1),
        (3, "Al", 2),
    ]


def test_register_views_replaces_existing_views(spark):
    incomplete_line = make_order_line(2, city=None, order_date=None, category="")
    catalog.register_views(make_fact_df(spark, [make_order_line(1), incomplete_line]))
    catalog.register_views(make_fact_df(spark, [make_order_line(3)]))
    view_names = ("fact_sales", "dim_product", "dim_customer", "dim_date")
    assert [spark.table(name).count() for name in view_names] == [1, 1, 1, 1]


def test_query_parameters_prevent_sql_injection(spark):
    # The city value simulates a SQL injection attempt.
    city = "x' OR '1' = '1"
    catalog.register_views(
        make_fact_df(spark, [make_order_line(1), make_order_line(2, city=city)])
    )
    result_df = catalog.run_sql(
        spark, "SELECT row_id FROM fact_sales WHERE city = ?", [city]
    )
    assert collect_tuples(result_df) == [(2,)]


def test_snapshot_writes_single_ordered_document_and_preserves_nulls(
    uncoalesced, tmp_path
):
    path = tmp_path / "snapshot.json"
    path.write_text("an older document")
    region_sales = [(None, 50), ("East", 70), ("Süd", 10), ("West", 50)]
    lines = [
        make_order_line(n, region=region, sales=sales)
        for n, (region, sales) in enumerate(region_sales)
    ]
    write_snapshot(make_fact_df(uncoalesced, lines), str(path))

    document = json.loads(path.read_text(encoding="utf-8"))
    assert list(document) == [name.replace("-", "_") for name in exports.ENDPOINTS]
    assert [record["region"] for record in document["by_region"]] == [
        "East",
        None,
        "West",
        "Süd",
    ]
    assert list(document["discount_impact"][0]) == [
        "discount_band",
        "avg_margin_pct",
        "revenue",
    ]
    total_revenue = document.pop("summary")["total_revenue"]
    section_totals = Counter(
        sum(record["revenue"] for record in section) for section in document.values()
    )
    assert section_totals == {total_revenue: 6}


def test_large_snapshot_is_complete_and_ordered(uncoalesced, tmp_path):
    row_count = 150_000
    path = tmp_path / "snapshot.json"
    sales_col = F.expr(f"explode(sequence(1, {row_count}))")
    lines_df = make_source_df(uncoalesced, [make_order_line(1)]).withColumn(
        "sales", sales_col
    )
    write_snapshot(
        build_fact(lines_df.withColumn("sub_category", F.hex("sales"))), str(path)
    )
    records = json.loads(path.read_text())["by_category"]
    assert [record["revenue"] for record in records] == list(range(row_count, 0, -1))


@pytest.mark.parametrize(
    ("export", "kind"),
    [
        (export_csv, "csv"),
        (exports.export_order_sample, "csv"),
        (
            lambda raw_df, path: exports.export_kpi_json(
                build_fact(raw_df), "by-region", path
            ),
            "json",
        ),
    ],
    ids=["lines", "sample", "payload"],
)
def test_readers_see_only_latest_export(spark, tmp_path, export, kind):
    for region in ("Old", "New"):
        export(
            make_source_df(spark, [make_order_line(1, region=region)]), str(tmp_path)
        )
    for recursive in (False, True):
        reader = spark.read.options(header=True, recursiveFileLookup=recursive).format(
            kind
        )
        assert collect_tuples(reader.load(str(tmp_path)), "region") == [("New",)]
    assert not any("Old" in path.read_text() for path in tmp_path.rglob(f"*.{kind}"))


def test_kpi_export_overwrites_previous_payload(spark, tmp_path):
    output_dir = tmp_path / "mix"
    for segment in ("Business", None):
        fact_df = make_fact_df(spark, [make_order_line(1, segment=segment)])
        exports.export_kpi_json(fact_df, "segment-mix", str(output_dir))
    payload = "".join(path.read_text() for path in output_dir.glob("*.json"))
    assert json.loads(payload) == {
        "segment": None,
        "revenue": 100,
        "pct_of_revenue": 100,
    }


def test_export_rejects_unknown_endpoint_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="by-planet"):
        exports.export_payloads(
            make_fact_df(spark, [make_order_line(1)]),
            str(tmp_path),
            ["summary", "by-planet"],
        )
    assert not list(tmp_path.iterdir())
