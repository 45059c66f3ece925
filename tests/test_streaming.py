"""Tests for streaming jobs across micro-batches, restarts and failures between commits."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_source_df,
    make_order_line,
    collect_tuples,
)
from tillbook.schema import SOURCE_SCHEMAS
from tillbook.sources.files import HadoopFileSystem
from tillbook.streaming import (
    alerts,
    corrections,
    fulfillment,
    leaderboard,
    loading,
    totals,
)
from tillbook.streaming.replay import replay
from tillbook.streaming.runner import start_stream
from tillbook.warehouse.layout import Warehouse
from tillbook.warehouse.maintenance import merge_corrections
from tillbook.workspace import generate_temp_path


class LandingFolder:
    """A landing folder for one source table."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = parent_dir / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(
            str(self.folder)
        )

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path, "order_feed")


def make_feed_message(
    row_id, sent="2026-03-08 02:30", received="2026-03-08 12:00", **overrides
):
    return make_order_line(row_id, sent_at=sent, received_at=received, **overrides)


def test_load_feed_deduplicates_lines_and_quarantines_rejects(
    feed, warehouse, stop_before_commit
):
    def run_stream():
        loading.load_feed(feed.stream, warehouse).awaitTermination()

    feed.deliver(make_feed_message(1), make_feed_message(1))
    run_stream()
    feed.deliver(
        make_feed_message(1, sent=None),
        make_feed_message(2),
        make_feed_message(3, quantity=0),
    )
    with stop_before_commit("fact_sales"):
        run_stream()
    run_stream()
    assert sorted(collect_tuples(warehouse.fact(), "row_id")) == [(1,), (2,)]
    rejected_df = warehouse.table("rejected_messages").read()
    assert collect_tuples(rejected_df, "row_id", "reason") == [(3, "bad_quantity")]


def test_landing_files_are_loaded_exactly_once(warehouse, tmp_path, stop_before_commit):
    def run_stream():
        loading.load_landing_files(str(landing_dir), warehouse).awaitTermination()

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("row_id,quantity,sales\n1,2,10\n")
    run_stream()
    # The last record is deliberately malformed.
    (landing_dir / "b.csv").write_text(
        "sales,quantity,row_id\n10.00,2.0,1\n5,1,2\n5,one,3\n"
    )
    with stop_before_commit("fact_sales"):
        run_stream()
    run_stream()
    assert sorted(collect_tuples(warehouse.fact(), "row_id")) == [(1,), (2,)]
    malformed_df = warehouse.table("malformed_records").read()
    assert collect_tuples(malformed_df, "line_no", "line_text") == [(4, "5,one,3")]


@pytest.mark.parametrize("source", ["feed", "files"])
def test_replayed_line_does_not_revert_correction(
    spark, feed, warehouse, tmp_path, source
):
    def ingest_line(filename):
        if source == "feed":
            feed.deliver(make_feed_message(1))
            loading.load_feed(feed.stream, warehouse).awaitTermination()
        else:
            (landing_dir / filename).write_text("row_id,quantity,sales\n1,1,100\n")
            loading.load_landing_files(str(landing_dir), warehouse).awaitTermination()

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    ingest_line("a.csv")
    correction = make_order_line(1, sales=70, change_id=1, change_type="upsert")
    merge_corrections(
        warehouse, make_source_df(spark, [correction], "line_corrections")
    )
    scratch_dir = Path(generate_temp_path(spark, "any")).parent
    paths_before = set(scratch_dir.iterdir())
    ingest_line("b.csv")
    assert collect_tuples(warehouse.fact(), "row_id", "sales") == [(1, 70)]
    assert set(scratch_dir.iterdir()) == paths_before


def test_restart_with_missing_checkpoint_raises(feed, warehouse, tmp_path):
    feed.deliver(make_feed_message(1))
    loading.load_feed(feed.stream, warehouse).awaitTermination()
    copytree(warehouse.root, tmp_path / "copy", ignore=ignore_patterns("_checkpoints"))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        loading.load_feed(
            feed.stream, Warehouse(warehouse.spark, str(tmp_path / "copy"))
        )


def test_live_kpis_deduplicate_lines_across_batches(
    feed, warehouse, stop_before_commit
):
    def run_stream():
        totals.track_live_kpis(feed.stream, warehouse).awaitTermination()

    feed.deliver(make_feed_message(1), make_feed_message(1))
    run_stream()
    feed.deliver(make_feed_message(1), make_feed_message(2, sales=300, profit=None))
    with stop_before_commit("live_kpis"):
        run_stream()
    run_stream()
    total_df = totals.live_kpis(warehouse).filter("breakdown = 'total'")
    assert collect_tuples(total_df) == [("total", None, 2, 400, 20, 5)]


@pytest.mark.parametrize("stopped_at", ["hourly_revenue", "hourly_revenue_lines"])
def test_hourly_revenue_allows_up_to_one_day_of_lateness(
    feed, warehouse, stop_before_commit, stopped_at
):
    def run_stream():
        totals.track_hourly_revenue(feed.stream, warehouse).awaitTermination()

    feed.deliver(make_feed_message(1), make_feed_message(2, sent="2031-01-01 00:00"))
    run_stream()
    feed.deliver(
        make_feed_message(1),
        make_feed_message(3, received="2026-03-09 02:30"),
        make_feed_message(4, received="2026-03-09 02:30:00.000001"),
        make_feed_message(5, sent=None),
    )
    with stop_before_commit(stopped_at):
        run_stream()
    run_stream()
    assert sorted(
        collect_tuples(
            warehouse.table("hourly_revenue").read(), "hour_start", "revenue"
        )
    ) == [
        (datetime(2026, 3, 8, 2), 200),
        (datetime(2031, 1, 1), 100),
    ]
    assert sorted(
        collect_tuples(warehouse.table("late_messages").read(), "row_id")
    ) == [(4,), (5,)]


@pytest.mark.parametrize("stopped_at", ["top_customers", "customer_totals"])
def test_new_sales_move_customer_into_top_n(
    spark, feed, warehouse, stop_before_commit, stopped_at
):
    def run_stream():
        leaderboard.track_top_customers(
            history_df, feed.stream, warehouse, n=2
        ).awaitTermination()

    def collect_top_customers():
        return sorted(
            collect_tuples(
                warehouse.table("top_customers").read().drop("segment", "profit")
            )
        )

    customer_sales = {"Al": 300, "Bo": 200, None: 100}
    history_df = make_source_df(
        spark,
        [
            make_order_line(1, customer_name=name, sales=s)
            for name, s in customer_sales.items()
        ],
    )
    run_stream()
    assert collect_top_customers() == [(1, "Al", 300, 1), (2, "Bo", 200, 1)]

    feed.deliver(
        make_feed_message(1, customer_name=None),
        make_feed_message(2, customer_name=None, order_date="2026-03-08"),
        make_feed_message(3, customer_name=None, order_id="ORD-900"),
    )
    with stop_before_commit(stopped_at):
        run_stream()
    run_stream()
    assert collect_top_customers() == [(1, None, 300, 2), (2, "Al", 300, 1)]


def test_stale_upsert_does_not_restore_deleted_line(
    spark, warehouse, tmp_path, stop_before_commit
):
    def run_stream():
        corrections.track_corrections(change_feed.stream, warehouse).awaitTermination()

    def make_change(day, change_type, row_id, **overrides):
        return make_order_line(
            row_id,
            change_id=day,
            changed_at=f"2026-01-0{day}",
            change_type=change_type,
            **overrides,
        )

    change_feed = LandingFolder(spark, tmp_path, "line_corrections")
    change_feed.deliver(make_change(5, "delete", 1), make_change(1, "upsert", 2))
    run_stream()
    change_feed.deliver(
        make_change(4, "upsert", 1),
        make_change(2, "upsert", 2, sales=0),
        make_change(3, "upsert", 3),
    )
    with stop_before_commit("corrected_lines"):
        run_stream()
    run_stream()
    states = collect_tuples(
        corrections.corrected_lines(warehouse).read(), "row_id", "status", "sales"
    )
    assert sorted(states) == [
        (1, "deleted", None),
        (2, "invalid", None),
        (3, "live", 100),
    ]


@pytest.mark.parametrize(
    ("table", "track", "read"),
    [
        ("order_feed", totals.track_live_kpis, totals.live_kpis),
        (
            "line_corrections",
            corrections.track_corrections,
            lambda warehouse: corrections.corrected_lines(warehouse).read(),
        ),
    ],
    ids=["live_kpis", "corrections"],
)
def test_state_is_preserved_when_batch_is_retried_after_table_commit(
    spark, warehouse, tmp_path, monkeypatch, table, track, read
):
    def make_upsert(row_id, day):
        return make_order_line(
            row_id, change_id=day, changed_at=f"2026-01-0{day}", change_type="upsert"
        )

    def commit_then_fail(fs, path, text):
        create_text(fs, path, text)
        raise InterruptedError("stopped on purpose")

    landing = LandingFolder(spark, tmp_path, table)
    create_text = HadoopFileSystem.create_text
    landing.deliver(make_upsert(1, 5))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(HadoopFileSystem, "create_text", commit_then_fail)
        track(landing.stream, warehouse).awaitTermination()
    landing.deliver(make_upsert(1, 4), make_upsert(2, 4))
    track(landing.stream, warehouse).awaitTermination()

    baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    track(landing.stream, baseline_warehouse).awaitTermination()
    assert Counter(collect_tuples(read(warehouse))) == Counter(
        collect_tuples(read(baseline_warehouse))
    )


def test_late_arriving_line_can_make_shipped_order_overdue(
    spark, feed, warehouse, tmp_path, stop_before_commit
):
    def run_and_collect():
        fulfillment.track_fulfillment(
            feed.stream, notice_feed.stream, warehouse
        ).awaitTermination()
        orders_df = fulfillment.order_fulfillment(warehouse).read()
        return collect_tuples(orders_df, "fulfillment_days", "overdue")

    notice_feed = LandingFolder(spark, tmp_path, "shipment_notices")
    notice_feed.deliver({"order_id": "ORD-1", "shipped_at": "2026-03-15 10:00"})
    assert run_and_collect() == []
    feed.deliver(make_feed_message(1, sent="2026-03-01 10:00"))
    assert run_and_collect() == [(14, False)]
    feed.deliver(make_feed_message(2, sent="2026-03-01 09:59"))
    with stop_before_commit("order_fulfillment"):
        run_and_collect()
    assert run_and_collect() == [(None, True)]


def test_late_arriving_line_updates_loss_alert(feed, warehouse, stop_before_commit):
    def run_and_collect():
        alerts.track_loss_alerts(feed.stream, warehouse).awaitTermination()
        return collect_tuples(
            alerts.loss_alerts(warehouse).read().drop(*alerts.ALERT_KEY)
        )

    first_loss = make_feed_message(1, sent="2026-03-08 09:00", profit=-60)
    second_loss = make_feed_message(2, sent="2026-03-08 11:00", profit=-40)
    feed.deliver(first_loss, first_loss, second_loss, make_feed_message(3, profit=500))
    assert run_and_collect() == [(datetime(2026, 3, 8, 11), 100, 2)]
    feed.deliver(
        first_loss,
        *(make_feed_message(n, sent="2026-03-08 10:00", profit=-45) for n in (4, 5)),
    )
    with stop_before_commit("loss_alerts"):
        run_and_collect()
    assert run_and_collect() == [(datetime(2026, 3, 8, 10), 150, 3)]


def test_replay_delivers_every_row_in_order(spark, warehouse):
    batches = []
    archive_df = spark.range(0, 90, numPartitions=2).selectExpr(
        "id * 7 % 90 AS arrival"
    )
    stream_df = replay(archive_df, "arrival", warehouse, "arrivals")
    start_stream(
        stream_df,
        warehouse,
        "replay",
        lambda df, _: batches.append(sorted(collect_tuples(df))),
    ).awaitTermination()
    assert len(batches) == 3
    assert [arrival for batch in batches for (arrival,) in batch] == list(range(90))
