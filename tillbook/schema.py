"""Explicit column names and types. The library never infers schemas."""

# Monetary amounts use decimals so that sums don't depend on partitioning.
MONEY = "decimal(18,4)"

LINE_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_name": "string",
    "segment": "string",
    "region": "string",
    "city": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "quantity": "bigint",
    "discount": "double",
    "sales": MONEY,
    "profit": MONEY,
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LINE_TYPES.items())

DATE_PARTS = (
    "order_year",
    "order_month",
    "order_month_name",
    "order_ym",
    "order_quarter",
)
DERIVED_COLUMNS = (*DATE_PARTS, "fulfillment_days", "profit_margin", "is_loss")
FACT_COLUMNS = (*LINE_COLUMNS, *DERIVED_COLUMNS)

# The two halves of an order line's 128-bit hash key.
LINE_KEY = ("line_key_1", "line_key_2")

SOURCE_SCHEMAS = {
    "order_lines": LINE_SCHEMA,
    "order_csv_lines": "file_name string, line_no bigint, line_text string",
    "order_feed": (
        f"message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, {LINE_SCHEMA}"
    ),
    "shipment_notices": (
        "notice_id bigint, order_id string, shipped_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "line_corrections": (
        f"change_id bigint, changed_at timestamp_ntz, change_type string, {LINE_SCHEMA}"
    ),
    "customer_merges": "merge_id bigint, old_name string, new_name string, merged_on date",
    "report_slices": (
        "slice_id bigint, date_from date, date_to date, "
        "region string, category string, segment string"
    ),
    "ship_terms": "ship_mode string, promised_days int",
    "later_lines": LINE_SCHEMA,
    "discount_offers": (
        "offer_id bigint, offered_on date, segment string, product_name string, "
        "discount double, units bigint"
    ),
}
