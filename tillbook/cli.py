"""The command line: load, maintain, query and export a warehouse."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.risks import RiskModels
from tillbook.operators import kpis
from tillbook.plans.directory import get_all_jobs
from tillbook.session import build_session
from tillbook.sources.csv_files import ingest_csv
from tillbook.sources.tables import read_with_schema, read_source, stream_source
from tillbook.sources.text_lines import read_text_lines
from tillbook.streaming import (
    alerts,
    corrections,
    fulfillment,
    leaderboard,
    scoring,
    totals,
)
from tillbook.streaming.loading import load_feed, load_landing_files
from tillbook.warehouse import exports, loading, star, steps
from tillbook.warehouse.catalog import run_sql
from tillbook.warehouse.layout import Warehouse
from tillbook.warehouse.snapshot import write_snapshot
from tillbook.workspace import scratch_scope

PREVIEW_ROWS = 50

KPIS = {
    "summary": kpis.summary,
    "monthly-trend": kpis.monthly_trend,
    "by-region": kpis.by_region,
    "by-category": kpis.by_category,
    "top-customers": kpis.top_customers,
    "segment-mix": kpis.segment_mix,
    "discount-impact": kpis.discount_impact,
    "fulfillment": kpis.fulfillment_by_ship_mode,
    "loss-lines": kpis.loss_lines,
}

# Each streaming job and the source tables that it takes. Only the history is not streamed.
STREAMS = {
    "fact": (load_feed, ["order_feed"]),
    "live-kpis": (totals.track_live_kpis, ["order_feed"]),
    "hourly-revenue": (totals.track_hourly_revenue, ["order_feed"]),
    "top-customers": (leaderboard.track_top_customers, ["order_lines", "order_feed"]),
    "corrections": (corrections.track_corrections, ["line_corrections"]),
    "fulfillment": (fulfillment.track_fulfillment, ["order_feed", "shipment_notices"]),
    "loss-alerts": (alerts.track_loss_alerts, ["order_feed"]),
    "scores": (scoring.score_feed, ["order_feed"]),
}


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _has_typed_schema(spark: SparkSession, path: str) -> bool:
    """Tell typed order lines from CSV files, and from a Parquet archive of their text lines."""
    return _is_parquet(path) and "line_text" not in spark.read.parquet(path).columns


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet(path):
        return read_with_schema(spark, path, "order_csv_lines")
    return read_text_lines(spark, path)


def _read_input_batch(warehouse: Warehouse, path: str) -> DataFrame:
    if _has_typed_schema(warehouse.spark, path):
        return read_with_schema(warehouse.spark, path, "order_lines")
    return loading.ingest_records(warehouse, _read_raw_lines(warehouse.spark, path))


def _log_csv_load(warehouse: Warehouse, report: DataFrame) -> None:
    counts = report.first()
    step = steps.get_last_completed_step(warehouse) + 1
    steps.publish_and_log_step(
        warehouse, step, "load", counts.rows_in, counts.rows_dropped
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the fact table from typed lines, or from CSV exports less their malformed records."""
    warehouse = Warehouse(spark, args.warehouse)
    if _has_typed_schema(spark, args.input):
        steps.run_step(
            warehouse, "load", read_with_schema(spark, args.input, "order_lines")
        )
    else:
        _log_csv_load(
            warehouse, loading.load_csv(warehouse, _read_raw_lines(spark, args.input))
        )


def load_strict(spark: SparkSession, args: Namespace) -> None:
    """Replace the fact table from CSV files of one layout, failing on any malformed record."""
    raw = ingest_csv(spark, args.input, args.date_format, multi_line=args.multi_line)
    steps.run_step(Warehouse(spark, args.warehouse), "load", raw)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports, then write the KPI snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    text_lines = _read_raw_lines(spark, args.input)
    _log_csv_load(
        warehouse, loading.refresh(warehouse, text_lines, args.output, args.run)
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the typed lines, or those of CSV exports, that the fact table has never held."""
    warehouse = Warehouse(spark, args.warehouse)
    steps.run_step(warehouse, "append", _read_input_batch(warehouse, args.input))


def reload_months(spark: SparkSession, args: Namespace) -> None:
    """Replace the months of the fact table that typed lines or CSV exports cover."""
    warehouse = Warehouse(spark, args.warehouse)
    steps.run_step(warehouse, "reload-months", _read_input_batch(warehouse, args.input))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet log of line corrections into the fact table."""
    changes = read_with_schema(spark, args.input, "line_corrections")
    steps.run_step(Warehouse(spark, args.warehouse), "merge", changes)


def ship(spark: SparkSession, args: Namespace) -> None:
    """Fill in ship dates from a Parquet table of dispatch notices."""
    notices = read_with_schema(spark, args.input, "shipment_notices")
    steps.run_step(Warehouse(spark, args.warehouse), "ship", notices)


def log(spark: SparkSession, args: Namespace) -> None:
    """Show each load or change of the warehouse, with its row counts."""
    _write_or_show(steps.load_log(Warehouse(spark, args.warehouse)), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Learn the loss and lateness models from a folder of source tables, and store them."""
    history, terms = (
        read_source(spark, args.input, n) for n in ("order_lines", "ship_terms")
    )
    RiskModels.fit(history, terms).save(Warehouse(spark, args.warehouse))


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that have newly landed in a folder, once or at an interval."""
    warehouse = Warehouse(spark, args.warehouse)
    load_landing_files(args.input, warehouse, interval=args.interval).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder of source tables."""
    start, inputs = STREAMS[args.stream]
    tables = [
        (read_source if name == "order_lines" else stream_source)(
            spark, args.input, name
        )
        for name in inputs
    ]
    start(
        *tables, Warehouse(spark, args.warehouse), interval=args.interval
    ).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that appends have left, and list the paths that are safe to expire."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables():
        table.compact()
    if warehouse.fact_table.exists():
        # The catalog must let go of the old files before they are listed.
        star.store_derived_tables(warehouse)
        star.publish(warehouse)
    for table in warehouse.tables():
        for path in table.superseded_paths():
            print(path)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the fact, order and dimension tables in the catalog, now and after every change."""
    warehouse = Warehouse(spark, args.warehouse)
    star.store_derived_tables(warehouse)
    star.publish(warehouse, args.database)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's KPIs as one JSON document."""
    write_snapshot(Warehouse(spark, args.warehouse).fact(), args.output)


def payloads(spark: SparkSession, args: Namespace) -> None:
    """Write a folder of JSON records for each KPI endpoint."""
    exports.export_payloads(
        Warehouse(spark, args.warehouse).fact(), args.output, args.endpoints
    )


def kpi(spark: SparkSession, args: Namespace) -> None:
    """Compute one KPI from the stored fact table."""
    _write_or_show(
        KPIS[args.name](Warehouse(spark, args.warehouse).fact()), args.output
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement over fact_sales, fact_orders and the dimensions."""
    star.publish(Warehouse(spark, args.warehouse))
    _write_or_show(run_sql(spark, args.statement, args.params), args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job over a folder of source tables."""
    job = get_all_jobs()[args.job]
    stores = "location" in inspect.signature(job).parameters
    if args.warehouse and not stores:
        raise SystemExit(f"{args.job} stores nothing, so it takes no --warehouse")
    _write_or_show(
        job(spark, args.input, **{"location": args.warehouse} if stores else {}),
        args.output,
    )
    if (
        args.warehouse
        and (warehouse := Warehouse(spark, args.warehouse)).fact_table.exists()
    ):
        star.publish(warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for location in locations:
            added.add_argument(f"--{location}", required=True, metavar="PATH")
        return added

    command(load, "input", "warehouse")
    options = command(load_strict, "input", "warehouse")
    options.add_argument("--date-format", default="yyyy-MM-dd")
    options.add_argument(
        "--multi-line", action="store_true", help="fields may hold line breaks"
    )
    options = command(refresh, "input", "warehouse", "output")
    options.add_argument(
        "--run", type=int, help="a rising number; a restart skips a finished load"
    )

    for action in (append, reload_months, merge, ship, train):
        command(action, "input", "warehouse")

    how_often = (
        "such as '5 minutes'; without it, the job handles what has arrived and ends"
    )
    command(watch, "input", "warehouse").add_argument("--interval", help=how_often)
    options = command(follow, "input", "warehouse")
    options.add_argument("stream", choices=STREAMS)
    options.add_argument("--interval", help=how_often)

    command(compact, "warehouse")
    command(publish, "warehouse").add_argument("--database", required=True)
    command(snapshot, "warehouse", "output")
    options = command(payloads, "warehouse", "output")
    endpoints = list(exports.ENDPOINTS)
    options.add_argument("--endpoints", nargs="+", choices=endpoints, default=endpoints)

    whole_result = (
        "a new folder for the whole result as Parquet; without it, a preview is shown"
    )
    command(log, "warehouse").add_argument(
        "--output", metavar="PATH", help=whole_result
    )
    options = command(kpi, "warehouse")
    options.add_argument("name", choices=KPIS)
    options.add_argument("--output", metavar="PATH", help=whole_result)

    options = command(sql, "warehouse")
    options.add_argument("statement")
    options.add_argument(
        "params", nargs="*", help="a value for each ? in the statement"
    )
    options.add_argument("--output", metavar="PATH", help=whole_result)

    jobs = get_all_jobs()
    options = command(run, "input")
    options.add_argument("job", choices=jobs, metavar="JOB")
    kept = "where the job keeps its tables, models and exports; without it, they are discarded"
    options.add_argument("--warehouse", metavar="PATH", help=kept)
    options.add_argument("--output", metavar="PATH", help=whole_result)
    options.epilog = "\n".join(
        f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    with scratch_scope(spark):
        args.action(spark, args)
