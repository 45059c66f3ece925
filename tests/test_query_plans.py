"""Test the physical plan properties that determine how the jobs scale."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import make_fact_df, make_source_df, make_order_line, collect_tuples
from tillbook.distributed.joins import join_null_safe, broadcast_if_small
from tillbook.functions.dates import is_in_months
from tillbook.operators import kpis
from tillbook.operators.quality import reconcile_export
from tillbook.plans import dashboard, loads, publishing, quality, revenue
from tillbook.plans.inputs import build_warehouse, read_raw_history
from tillbook.warehouse.lookups import look_up, write_fact_clustered


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_kpi_shuffles_only_required_columns_and_fingerprint(spark, data_dir, plan_of):
    plan = plan_of(dashboard.kpi_by_region(spark, data_dir))
    shuffle_keys = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"hashpartitioning\(.*", plan)))
    )
    assert shuffle_keys == {"line_key_1", "line_key_2", "region", "sales", "profit"}
    assert re.search(r"PushedFilters: .*GreaterThan\(sales,0", plan)


@pytest.mark.parametrize(
    "job", [dashboard.kpi_segment_mix, dashboard.region_revenue_index]
)
def test_share_of_total_reuses_aggregation_exchange(spark, data_dir, plan_of, job):
    result_df = job(spark, data_dir)
    result_df.collect()
    assert "ReusedExchange" in plan_of(result_df)


def test_dimension_skips_deduplication_and_prunes_unused_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(loads.dim_product(spark, data_dir))
    assert plan.count("hashpartitioning") == 1
    assert "customer_name" not in plan


def test_loss_lines_push_down_filter_and_avoid_global_sort(spark, data_dir, plan_of):
    plan = plan_of(
        kpis.loss_lines(build_warehouse(read_raw_history(spark, data_dir)).fact())
    )
    assert re.search(r"PushedFilters: .*LessThan\(profit,0", plan)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [quality.reconcile_export, revenue.price_volume_mix])
def test_date_range_filter_is_pushed_down(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(order_date", plan)


@pytest.mark.parametrize("count", [0, 2, 60])
def test_month_filter_keeps_exactly_the_days_in_selected_months(spark, count):
    dates_df = spark.range(36_500).selectExpr(
        "date_add(DATE '2000-01-01', int(id)) AS day"
    )
    januaries = [date(2000 + year_offset, 1, 1) for year_offset in range(count)]
    assert dates_df.filter(is_in_months("day", januaries)).count() == 31 * count


@pytest.mark.parametrize(
    ("step", "ranges"), [(1, 1), (2, 60)], ids=["adjacent", "scattered"]
)
def test_sixty_month_filter_is_pushed_down(spark, data_dir, plan_of, step, ranges):
    order_dates = [
        date(2021 + n // 12, 1 + n % 12, 9) for n in range(0, 60 * step, step)
    ]
    export_df = make_source_df(
        spark, [make_order_line(1, order_date=day) for day in order_dates]
    )
    plan = plan_of(reconcile_export(read_raw_history(spark, data_dir), export_df))
    [pushed_filters] = re.findall(r"PushedFilters: .*order_date.*", plan)
    assert pushed_filters.count("GreaterThanOrEqual(order_date") == ranges


def test_csv_lines_are_parsed_once_and_not_shuffled(spark, data_dir, plan_of):
    plan = plan_of(loads.ingest_order_files(spark, data_dir).filter("sales > 0"))
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_csv_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    parsed_df = loads.ingest_order_files(spark, data_dir).filter("sales > 0")
    parsed_df.collect()
    parsed_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_report_slices_use_equi_join(spark, data_dir, plan_of):
    plan = plan_of(publishing.measures_by_slice(spark, data_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS k", "id"
    )
    counts_df = skewed_df.groupBy("k").count()
    result_df = (
        join_null_safe(skewed_df, counts_df, ["k"])
        .groupBy("k")
        .sum("id", "count")
        .filter("`sum(count)` > 1")
    )
    assert collect_tuples(result_df) == [(None, sum(range(0, 60_000, 3)), 20_000**2)]
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, size, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_null_safe(
        session.range(99), broadcast_if_small(session.range(size), 10), ["id"]
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == size


def test_lookups_prune_partitions_without_dropping_rows(spark, tmp_path, plan_of):
    edge_case_line = make_order_line(
        3, region=None, category="x" * 999, order_date=None
    )
    lines = [make_order_line(1), make_order_line(2, region="South"), edge_case_line]
    clustered_df = write_fact_clustered(
        make_fact_df(spark, lines), str(tmp_path / "lookups")
    )
    assert look_up(clustered_df).count() == 3

    result_df = look_up(
        clustered_df, (date(2024, 3, 1), date(2024, 3, 5)), "North", "Workshop"
    )
    assert collect_tuples(result_df, "row_id") == [(1,)]
    [partition_filters] = re.findall(r"PartitionFilters: .*", plan_of(result_df))
    assert {"order_year", "region_bucket", "category_bucket"} == set(
        re.findall(r"(\w+)#", partition_filters)
    )


def test_two_week_range_overlaps_few_files_in_large_partition(uncoalesced, tmp_path):
    uncoalesced.conf.set("spark.sql.shuffle.partitions", "30")
    lines = [
        make_order_line(n, order_date=date(2024, 1, 1) + timedelta(n % 366))
        for n in range(3000)
    ]
    files = write_fact_clustered(
        make_fact_df(uncoalesced, lines), str(tmp_path)
    ).inputFiles()
    dates_per_file = [
        pq.ParquetFile(file).read(["order_date"])[0].to_pylist() for file in files
    ]
    overlapping = [
        d
        for d in dates_per_file
        if min(d) <= date(2024, 12, 8) and max(d) >= date(2024, 11, 25)
    ]
    assert len(files) == 30 and len(overlapping) <= 3


def test_star_schema_report_reads_materialized_dimensions(spark, data_dir):
    files = publishing.publish_star_model(spark, data_dir).inputFiles()
    table_paths = [file.split("/write=")[0] for file in files]
    table_names = {path.rpartition("/")[2] for path in table_paths}
    assert table_names == {"fact_sales", "dim_product", "dim_customer", "dim_date"}
