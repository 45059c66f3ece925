"""Generators for small source tables in which nearly every row has a data quality issue.

All data, including the malformed text, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tillbook.schema import LINE_COLUMNS, LINE_TYPES

LONG = "x" * 600
NAN = float("nan")
EDGE_CASE_TEXTS = (
    "",
    " ",
    "N/A",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    "\U0001f4e6",
    "\uff21",
    LONG,
)
CUSTOMER_NAMES = (
    "Ana Ström",
    "Ana Ström",
    " ANA  STRÖM ",
    "Ana Strom",
    "Anna Strom",
    "Anna Storm",
    "Bo Li",
    "Bo Lu",
    "Bo L",
    "\U0001f4e6o Li",
    "Cy Oh",
    "Di Wu",
    "Walk-in",
)
COLUMN_VALUES = {
    "ship_mode": ("Ground", "Express", "ground"),
    "customer_name": CUSTOMER_NAMES,
    "segment": ("Household", "Business", "Business "),
    "region": ("Ostvale", "OSTVALE", "North"),
    "city": ("Esker's Rest", "Aldermouth", "Corvale, Upper"),
    "category": ("Devices", "Workshop"),
    "sub_category": ("Racks", "Stools", "Scanners"),
    "product_name": tuple(f"Product {letter}" for letter in "ABCDEFGH"),
    "quantity": (1, 1, 1, 2, 2, 3, 7, 0, -1),
    "discount": (
        0.0,
        -0.0,
        0.1,
        0.15,
        0.05 * 3,
        0.3,
        0.1 * 3,
        0.5,
        1.0,
        15.0,
        -0.05,
        1e-7,
        NAN,
    ),
    "sales": (
        "32",
        "100",
        "100",
        "80.005",
        "99.995",
        "47.1234",
        "1000",
        "0.004",
        "0",
        "-5",
    ),
    "profit": ("1", "20", "-10", "-10", "-60", "0", "-0.0001", "0.005", "-130.5"),
}
CSV_CORRUPTIONS = (
    lambda text: text[: len(text) // 2],
    lambda text: text + ",extra",
    lambda text: '"' + text,
    lambda text: text.replace("-12-", "-02-3"),
    lambda text: text.replace("0.15", "15%"),
    lambda text: text.replace(",2,", ",2.0,"),
    lambda text: text.replace(",2,", ",2.5,"),
    lambda text: text.replace(",100,", ", 100,"),
    lambda text: text.replace(",100,", ",99.99995,"),
    lambda text: "",
)

# Chosen so that the feed's timestamps span a daylight saving gap in some time zones.
FEED_START = datetime(2026, 3, 7, 20)


def _random_order_line(rng: random.Random) -> dict:
    offset_days = rng.choice((0, 0, 30, 200, -330)) + rng.randrange(45)
    order_date = date(2024, 11, 20) + timedelta(offset_days)
    row = {name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
    row.update(
        row_id=rng.randrange(400),
        order_id=f"ORD-{rng.randrange(60)}",
        order_date=order_date,
        ship_date=order_date + timedelta(rng.randrange(-2, 12)),
    )
    for name in LINE_COLUMNS:
        if rng.random() < 0.05:
            row[name] = None
        elif LINE_TYPES[name] == "string" and rng.random() < 0.08:
            row[name] = rng.choice(EDGE_CASE_TEXTS)
    return row


def _random_order_lines(rng: random.Random, count: int) -> list[dict]:
    rows = [_random_order_line(rng) for _ in range(count)]
    for row in rng.sample(rows, count // 8):
        rows += [row, {**row, "row_id": rng.randrange(400, 500)}]
    for row in rng.sample(rows, count // 20):
        rows += [{**row, "profit": None}, {**row, "profit": "0"}]
        rows += [{**row, "discount": value} for value in (None, NAN, 0.0, -0.0)]
    return rows


def _format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow("NaN" if value != value else value for value in values)
    return buffer.getvalue().replace("\r", "").replace("\n", "")


def _random_csv_lines(rng: random.Random, history: list[dict]) -> list[dict]:
    december_rows = [
        row for row in history if row["order_date"] and row["order_date"].month == 12
    ]
    columns_by_file = {
        "plain.csv": LINE_COLUMNS,
        "with memo & mark.csv": (*reversed(LINE_COLUMNS), "memo", "ignored"),
        "narrow=1.csv": [
            name for name in LINE_COLUMNS if name not in ("city", "order_date")
        ],
        "_headless.csv": LINE_COLUMNS,
    }
    rows = []
    for file_name, columns in columns_by_file.items():
        lines = [
            ("\ufeff" if "mark" in file_name else "") + ",".join(columns),
            ",".join(columns),
        ]
        for row in rng.choices(december_rows, k=70):
            line = _format_csv_line(
                [row.get(name, rng.choice(("", "gift"))) for name in columns]
            )
            lines.append(
                rng.choice(CSV_CORRUPTIONS)(line) if rng.random() < 0.3 else line
            )
        numbered_lines = list(enumerate(lines, start=1))[
            1 if "headless" in file_name else 0 :
        ]
        rows += [
            {"file_name": file_name, "line_no": n, "line_text": line}
            for n, line in numbered_lines
        ]
    return rows


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.05:
        return None
    return FEED_START + timedelta(
        hours=rng.randrange(10), microseconds=rng.choice((0, 0, 1))
    )


def _random_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    rows = []
    for row in _random_order_lines(rng, 200) + rng.sample(history, 40):
        sent_at = _random_timestamp(rng)
        for _ in range(rng.choice((1, 1, 2))):
            delay = timedelta(hours=rng.choice((0, 0, 1, 24, 25, -200, 700)))
            rows.append(
                {
                    **row,
                    "sent_at": sent_at,
                    "received_at": (sent_at or FEED_START) + delay,
                }
            )
    return [{**row, "message_id": message_id} for message_id, row in enumerate(rows)]


def _random_shipment_notice(rng: random.Random) -> dict:
    shipped_at = _random_timestamp(rng)
    return {
        "notice_id": rng.randrange(50),
        "order_id": rng.choice((None, "", *(f"ORD-{n}" for n in range(70)))),
        "shipped_at": shipped_at
        and shipped_at + timedelta(hours=rng.choice((0, -30, 330, 336))),
        "received_at": FEED_START + timedelta(rng.randrange(-20, 40)),
    }


def _random_corrections(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_random_order_line(rng),
            "row_id": rng.randrange(300, 520, 3),
            "change_id": change_id,
            "changed_at": FEED_START
            + timedelta(hours=rng.choice((5, 6, 7, 700, 701, 1500))),
            "change_type": rng.choice(("upsert", "upsert", "delete", "UPSERT")),
        }
        for change_id in range(150)
    ]
    return rows + rng.sample(rows, 20)


def _random_customer_merges(rng: random.Random) -> list[dict]:
    chain = ["Bo Li", *(f"Holding {n}" for n in range(70)), "Walk-in"]
    merges = list(zip(chain, chain[1:]))
    merges += [
        ("Cy Oh", "Di Wu"),
        ("Di Wu", "Cy Oh"),
        ("Bo Lu", "Cy Oh"),
        ("Bo L", "Bo L"),
    ]
    merges += [
        ("Ana Strom", rng.choice((None, "", "Bo Li", "Elsewhere"))) for _ in range(6)
    ]
    return [
        {
            "merge_id": n,
            "old_name": old,
            "new_name": new,
            "merged_on": date(2024, 1, 1 + n % 2),
        }
        for n, (old, new) in enumerate([*merges, (None, "Bo L")])
    ]


def _random_slice(rng: random.Random, slice_id: int) -> dict:
    dates = (
        None,
        None,
        date(2001, 1, 1),
        date(2024, 12, 1),
        date(2024, 12, 2),
        date(2099, 1, 1),
    )
    filters = {
        name: rng.choice((None, None, None, "", *COLUMN_VALUES[name]))
        for name in ("region", "category", "segment")
    }
    return dict(
        filters,
        slice_id=slice_id,
        date_from=rng.choice(dates),
        date_to=rng.choice(dates),
    )


def _random_offers(rng: random.Random) -> list[dict]:
    rows = [
        {**_random_order_line(rng), "offer_id": offer_id} for offer_id in range(400)
    ]
    rows = [{**row, "units": rng.choice((0, 0, 0, 1, 3, -1, None))} for row in rows]
    return rows + rng.sample(rows, 30)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    history = _random_order_lines(rng, 700)
    return {
        "order_lines": history,
        "order_csv_lines": _random_csv_lines(rng, history),
        "order_feed": _random_feed(rng, history),
        "shipment_notices": [_random_shipment_notice(rng) for _ in range(150)],
        "line_corrections": _random_corrections(rng),
        "customer_merges": _random_customer_merges(rng),
        "report_slices": [_random_slice(rng, slice_id) for slice_id in range(200)],
        "ship_terms": [
            {"ship_mode": "Ground", "promised_days": 7},
            {"ship_mode": "Express", "promised_days": 3},
        ],
        "later_lines": [
            {**row, "order_date": date(2026, 5, 1)}
            for row in _random_order_lines(rng, 150)
        ],
        "discount_offers": _random_offers(rng),
    }
