"""Test reading and writing CSV. The malformed records are synthetic."""

import csv
import gzip
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import EDGE_CASE_TEXTS
from tests.builders import make_source_df, make_order_line, collect_tuples
from tillbook.schema import LINE_COLUMNS
from tillbook.sources.csv_files import export_csv, ingest_csv, read_export
from tillbook.sources.csv_records import parse_records, filter_well_formed
from tillbook.sources.text_lines import read_text_lines, restore_csv_files

HEADER = "city,quantity,sales,order_date"

WELL_FORMED = {
    "Corvale,2.0,1.00005,2024-02-29": (
        "Corvale",
        2,
        Decimal("1.0001"),
        date(2024, 2, 29),
    ),
    '"a, ""b""",-3,-1.00005,': ('a, "b"', -3, Decimal("-1.0001"), None),
    ' x\\,"007","5",NULL': (" x\\", 7, Decimal(5), None),
    '"N/A",NA,NaN,None': (None, None, None, None),
    '"",,,': (None, None, None, None),
    '6" wide,1,1,': ('6" wide', 1, Decimal(1), None),
    '"' + 'x,""' * 30_000 + '",1,1,': ('x,"' * 30_000, 1, Decimal(1), None),
}
MALFORMED = [
    HEADER,
    "x,1,1",
    "x,1,1,,",
    '"x,1,1,',
    'x,1,1,"2024-01-01""',
    "x,1.5,1,",
    "x,two,1,",
    "x, 1,1,",
    "x,+1,1,",
    "x,99999999999999999999,1,",
    "x,1,1e3,",
    "x,1,.5,",
    "x,1,100000000000000,",
    "x,1,1,2023-02-29",
    "x,1,1,2024-1-1",
    "x,1,1,2024-01-01T00:00",
]


def make_csv_lines_df(spark, **files):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    return make_source_df(spark, rows, "order_csv_lines")


def write_csv(path, rows, columns=LINE_COLUMNS):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_well_formed_records_are_cast_to_schema_types(spark):
    records_df = filter_well_formed(
        parse_records(make_csv_lines_df(spark, a=[HEADER, "", *WELL_FORMED]))
    )
    assert collect_tuples(records_df.orderBy("line_no"), *HEADER.split(",")) == list(
        WELL_FORMED.values()
    )


def test_malformed_records_are_flagged(spark):
    records_df = parse_records(
        make_csv_lines_df(spark, a=[HEADER, *MALFORMED], headless=[None, "x,1,1,"])
    )
    assert collect_tuples(records_df, "malformed") == [(True,)] * (len(MALFORMED) + 1)


def test_each_file_is_parsed_with_its_own_header(spark):
    bom_header = "\N{ZERO WIDTH NO-BREAK SPACE}" + '"region",City,row_id'
    lines_df = make_csv_lines_df(
        spark, a=["row_id,city", "1,x"], b=[bom_header, "NA,y,2"]
    )
    records_df = filter_well_formed(parse_records(lines_df, null_tokens=[""]))
    assert sorted(collect_tuples(records_df, "row_id", "region", "city")) == [
        (1, None, "x"),
        (2, "NA", None),
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 200)]
    (tmp_path / "unix.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode() + b"\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    numbered_lines = collect_tuples(
        read_text_lines(session, str(tmp_path)), "line_no", "line_text"
    )
    assert Counter(numbered_lines) == dict.fromkeys(enumerate(lines, start=1), 3)


def test_large_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines_df = make_csv_lines_df(
        spark, long=["row_id", *map(str, range(25))]
    ).repartition(4)
    assert (
        restore_csv_files(lines_df, str(tmp_path / "landing"), lines_per_piece=10) == 3
    )
    parts = [path.read_text().split() for path in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == ["row_id"] * 3
    assert [text for part in parts for text in part[1:]] == list(map(str, range(25)))


def test_export_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS if text] + [
        '"',
        '""',
        "\r",
        "#x",
        " y ",
        "\\",
        '\\"',
        "a\tb",
    ]
    df = make_source_df(
        spark,
        [
            make_order_line(n, city=text, discount=0.1 * 3)
            for n, text in enumerate(texts)
        ],
    )
    export_dir = tmp_path / "export"
    export_csv(make_source_df(spark, [make_order_line(-1)]), str(export_dir))
    export_csv(df, str(export_dir))

    assert sorted(collect_tuples(read_export(spark, str(export_dir)))) == sorted(
        collect_tuples(df)
    )
    cities = []
    for path in export_dir.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            cities += [record["city"] for record in csv.DictReader(file)]
    assert sorted(cities) == sorted(texts)


def test_failed_export_preserves_previous_export_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = make_source_df(spark, [make_order_line(1)])
    export_csv(df, str(tmp_path))
    with pytest.raises(Exception, match="failed on purpose"):
        export_csv(
            df.selectExpr("string(raise_error('failed on purpose')) AS x"),
            str(tmp_path),
        )
    assert collect_tuples(read_export(spark, str(tmp_path))) == collect_tuples(df)
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert not list(tmp_path.glob("_staged*"))


def test_strict_reader_resolves_columns_by_name_and_keeps_extras(spark, tmp_path):
    row = make_order_line(
        1, order_date="3/5/2024", ship_date="N/A", quantity="2.0", **{"till.no": "7"}
    )
    path = write_csv(
        tmp_path / "orders.csv", [row], ["till.no", *reversed(LINE_COLUMNS)]
    )
    [actual] = collect_tuples(ingest_csv(spark, path, date_format="M/d/yyyy"))
    assert actual == (
        *collect_tuples(
            make_source_df(spark, [make_order_line(1, ship_date=None, quantity=2)])
        )[0],
        "7",
    )


@pytest.mark.parametrize("damage", [{"quantity": "1.5"}, {"order_date": "2024-02-30"}])
def test_strict_reader_fails_on_malformed_value(spark, tmp_path, damage):
    path = write_csv(tmp_path / "orders.csv", [make_order_line(1, **damage)])
    with pytest.raises(Exception, match=next(iter(damage.values()))):
        ingest_csv(spark, path).collect()


def test_strict_reader_reports_missing_columns(spark, tmp_path):
    path = write_csv(tmp_path / "orders.csv", [], LINE_COLUMNS[:-1])
    with pytest.raises(ValueError, match="profit"):
        ingest_csv(spark, path)
