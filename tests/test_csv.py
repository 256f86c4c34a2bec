"""Tests for CSV upload parsing and ingestion. The malformed lines are synthetic."""

import csv
import gzip
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from orderloom.plans import ingest
from orderloom.schemas import CSV_LINE, ORDER_COLUMNS
from orderloom.sources.csv_lines import find_invalid_lines, parse_valid_rows
from orderloom.sources.facts import create_local_df
from orderloom.sources.uploads import read_upload_lines
from tests.datasets import BYTE_ORDER_MARK, HEADER, random_csv_line
from tests.helpers import assert_same_rows, values


def line_for(order_id):
    return f'{order_id},2024-01-15,7,"Lamp, tall",Home,2,10.50,Chile'


def make_lines_df(spark, lines):
    numbered = [
        (1, line_no, text) for line_no, text in enumerate([HEADER, *lines], start=1)
    ]
    return create_local_df(spark, numbered, CSV_LINE.toDDL())


def reference_split(line):
    """Split a line into fields character by character; return None if quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def reference_convert(column, text):
    if column in ("product_name", "category", "country"):
        return text
    if column == "order_date":
        parsed_date = date.fromisoformat(text)
        return parsed_date if parsed_date.isoformat() == text else None
    if column == "price":
        is_valid = (
            re.fullmatch(r"-?[0-9]+(\.[0-9][0-9]?)?", text)
            and abs(Decimal(text)) < 10**10
        )
        return Decimal(text) if is_valid else None
    limit = 2**31 if column == "quantity" else 2**63
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def reference_parse(line):
    """Return the typed values of a valid line, or the rejection reason for an invalid one."""
    fields = reference_split(line)
    if fields is None or len(fields) != len(ORDER_COLUMNS):
        return "structure"
    typed_values = []
    for column, text in zip(ORDER_COLUMNS, fields):
        try:
            typed_values.append(reference_convert(column, text) if text else None)
        except ValueError:
            return column
        if text and typed_values[-1] is None:
            return column
    return tuple(typed_values)


def test_parsing_matches_reference_parser(spark):
    rng = random.Random(3)
    alphabet = ['"', '"', '""', *", a\\\t\0\r\n#'", BYTE_ORDER_MARK]

    def random_field():
        text = "".join(rng.choices(alphabet, k=rng.randrange(4)))
        return rng.choice([text, f'"{text}"'])

    lines = [random_csv_line(rng) for _ in range(3000)]
    lines += [
        f"1,2024-01-15,7,{random_field()},{random_field()},2,3.5,{random_field()}"
        for _ in range(12000)
    ]
    lines += [
        line_for(1).replace("Lamp", 'x""' * 200_000),
        line_for(2).replace("2024", "0001"),
    ]
    dates = [
        f"{y}-{m:02d}-{d:02d}"
        for y in (1900, 2000)
        for m in range(14)
        for d in range(33)
    ]
    lines += [line_for(3).replace("2024-01-15", date_str) for date_str in dates]
    lines_df = make_lines_df(spark, lines)
    results = [
        (row.line_no, row.reason) for row in find_invalid_lines(lines_df).collect()
    ]
    results += [(row.line_no, row[2:]) for row in parse_valid_rows(lines_df).collect()]
    assert len(results) == len(dict(results)) == len(lines)
    for line_no, result in results:
        assert result == reference_parse(lines[line_no - 2]), repr(lines[line_no - 2])


def test_supports_custom_schema(spark):
    custom_schema = StructType.fromDDL("sku string, weight double, stock decimal(3,0)")
    lines_df = make_lines_df(spark, ["a,1.25,7", "b,heavy,7", "c,1,7.0"])
    assert values(parse_valid_rows(lines_df, custom_schema), *custom_schema.names) == [
        ("a", 1.25, 7)
    ]
    assert values(find_invalid_lines(lines_df, custom_schema), "reason") == [
        ("weight",),
        ("stock",),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    landing_dir = tmp_path / "in box"
    (landing_dir / "parts").mkdir(parents=True)
    lines = [HEADER, *map(line_for, range(900)), "", line_for(900)]
    (landing_dir / "día 1+.csv").write_text(
        BYTE_ORDER_MARK + "\r\n".join(lines), "utf-8", newline=""
    )
    (landing_dir / "parts" / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    assert_same_rows(
        read_upload_lines(spark, str(landing_dir)).select(
            "file_id", "line_no", "line_text"
        ),
        [
            (name, *line)
            for name in ("día 1+.csv", "parts")
            for line in enumerate(lines, start=1)
        ],
    )


def test_orders_round_trip_through_csv(spark, sample_dir, tmp_path, schema):
    original = spark.read.parquet(f"{sample_dir}/raw_orders.parquet").replace("", None)
    with open(tmp_path / "orders.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([ORDER_COLUMNS, *original.collect()])
    assert_same_rows(
        ingest.csv_ingest(spark, str(tmp_path), f"{schema}.orders").read(), original
    )


def test_control_characters_in_text_fields_do_not_split_lines(spark, tmp_path, schema):
    names = ["one\rtwo", "nul\x00", "plain"]
    lines = [HEADER, *(f'1,,,"{name}",,1,2.50,' for name in names)]
    (tmp_path / "orders.csv").write_text("\r\n".join(lines), newline="")
    source = ingest.csv_ingest(spark, str(tmp_path), f"{schema}.orders")
    assert_same_rows(source.read().select("product_name"), [(name,) for name in names])


def test_file_with_invalid_line_is_fully_rejected_and_reported(
    spark, tmp_path, schema, table
):
    bad_file_lines = [
        line_for(3),
        line_for(4).replace("2024-01-15", "15/01/2024"),
        "END OF FILE",
    ]
    files = {
        "good.csv": [line_for(1), "", line_for(1)],
        "bad.csv": bad_file_lines,
        "bare.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
    for _ in range(2):
        source = ingest.csv_ingest(spark, str(tmp_path), f"{schema}.orders")
        assert (
            values(source.read(), "order_id", "product_name") == [(1, "Lamp, tall")] * 2
        )
        assert values(table("orders_refused_files").read()) == [
            ("bad.csv", 2, 3, "order_date")
        ]


def test_every_line_is_loaded_quarantined_or_skipped(spark, table):
    lines_df = make_lines_df(spark, [line_for(1), "", HEADER, " ", line_for(2)])
    counts = ingest.load_valid_lines(lines_df, table("orders"), table("quarantine"))
    assert counts == ingest.LineCounts(loaded=2, quarantined=2, skipped=2)
    assert_same_rows(table("orders").read().select("order_id"), [(1,), (2,)])
    quarantined = [(1, 4, HEADER, "order_id"), (1, 5, " ", "structure")]
    assert_same_rows(table("quarantine").read(), quarantined)
