"""Top customers by revenue across the order history and the live feed.

Revenue counts each line once, and ``orders`` counts each order once per customer and segment. Both
are sums over *entries*: one per line and one per order. The state store holds the deduplicated
entries and each account's totals, and looks up only the keys in the current batch, so batch cost
is independent of history size and order ID distribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.operators.cleaning import conform, keep_valid_lines
from tillbook.schema import LINE_COLUMNS, LINE_KEY
from tillbook.sources.stored import Batch
from tillbook.streaming.runner import start_stream
from tillbook.warehouse.layout import Warehouse

ACCOUNT_KEY = ("customer_name", "segment")

# To limit skew, feed entries are deduplicated within this many salt buckets, then globally.
NUM_SALT_BUCKETS = 64


def _entries(raw_df: DataFrame) -> DataFrame:
    line_measures = named_exprs(
        revenue="sales", profit="coalesce(profit, 0)", orders="0L"
    )
    order_measures = named_exprs(revenue="0BD", profit="0BD", orders="1L")
    entry_structs = F.array(
        F.struct(*fingerprint(LINE_COLUMNS), *line_measures),
        F.struct(*fingerprint([*ACCOUNT_KEY, "order_id"]), *order_measures),
    )
    entries_df = keep_valid_lines(conform(raw_df)).select(
        *ACCOUNT_KEY, "order_id", F.inline(entry_structs)
    )
    return entries_df.filter("orders = 0 OR order_id IS NOT NULL").drop("order_id")


def _rank_top_accounts(accounts_df: DataFrame, n: int) -> DataFrame:
    top_df = (
        accounts_df.selectExpr(
            *ACCOUNT_KEY,
            "CAST(revenue AS decimal(28,2))",
            "CAST(profit AS decimal(28,2))",
            "orders",
        )
        .orderBy(F.desc("revenue"), *ACCOUNT_KEY)
        .limit(n)
    )
    rank_expr = f"row_number() OVER (ORDER BY revenue DESC, {', '.join(ACCOUNT_KEY)})"
    return top_df.selectExpr(f"{rank_expr} AS position", "*")


def track_top_customers(
    history: DataFrame,
    feed: DataFrame,
    warehouse: Warehouse,
    n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the top ``n`` customer-segment pairs to ``top_customers`` after each batch.

    The raw ``history`` is read only on the first run and counted in the first batch. Revenue never
    decreases, so only the previous top ``n`` and the accounts updated by the batch need ranking.
    """
    history_table = warehouse.table("history_entries")
    top_table = warehouse.table("top_customers")
    if not history_table.exists():
        history_table.replace(_entries(history).distinct())
    salt = F.spark_partition_id() % NUM_SALT_BUCKETS
    live_df = (
        _entries(feed)
        .withColumn("salt", salt)
        .dropDuplicates([*LINE_KEY, "salt"])
        .drop("salt")
    )
    totals_df = (
        live_df.unionByName(history_table.stream())
        .dropDuplicates(list(LINE_KEY))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *named_exprs(
                revenue="sum(revenue)", profit="sum(profit)", orders="sum(orders)"
            )
        )
    )

    def process_batch(updated_df: DataFrame, batch: Batch) -> None:
        candidates_df = updated_df
        if top_table.exists():
            unchanged_df = join_null_safe(
                top_table.read().drop("position"), updated_df, ACCOUNT_KEY, "left_anti"
            )
            candidates_df = updated_df.unionByName(unchanged_df)
        top_table.replace(_rank_top_accounts(candidates_df, n), batch)
        warehouse.keyed_table("customer_totals", ACCOUNT_KEY).upsert(updated_df, batch)

    return start_stream(
        totals_df, warehouse, "top_customers", process_batch, interval, stateful=True
    )
