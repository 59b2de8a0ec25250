"""Tests for the CSV column expressions against a character-by-character reference parser.

All malformed records and values are synthetic.
"""

from itertools import product

import pytest
from pyspark.sql.functions import array_size, col

from ledgerflow.functions import csv_text
from ledgerflow.functions.times import format_time, parse_time
from tests.support.builders import utc
from tests.support.compare import collect_rows


def evaluate(spark, expression, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.select(expression(col("text"))))]


def parse_expected_fields(record: str, delimiter: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char.strip('"')
        elif char == delimiter:
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else [field or None for field in fields]


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_parse_fields_matches_reference_parser_on_all_short_records(spark, delimiter):
    alphabet = ['"', delimiter, "\U0001f600", "\n"]
    records = [
        "".join(chars)
        for length in range(8)
        for chars in product(alphabet, repeat=length)
    ]
    fields = evaluate(
        spark, lambda text: csv_text.parse_fields(text, delimiter), records
    )
    assert fields == [parse_expected_fields(record, delimiter) for record in records]


def test_splits_very_long_and_very_wide_records(spark):
    records = ['"' + 'a""' * 500_000 + '"', '"a",' * 200_000, '"a",' * 200_000 + '"']
    field_counts = evaluate(
        spark, lambda text: array_size(csv_text.split_fields(text)), records
    )
    assert field_counts == [1, 200_001, None]


def test_join_and_parse_fields_round_trip(spark):
    values = [None, " a ", '"', "a,b", "a\nb", "\r", "\\", "NULL"]
    parsed = evaluate(
        spark,
        lambda text: csv_text.parse_fields(csv_text.join_fields([text] * 2)),
        values,
    )
    assert parsed == [[value, value] for value in values]


def test_parse_integer(spark):
    cases = {"+007": 7, str(-(2**63)): -(2**63), "0" * 40: 0}
    cases |= dict.fromkeys([str(2**63), "1.0", " 1", "1\n", "-", "", "1L", "١"])
    assert evaluate(spark, csv_text.parse_integer, cases) == list(cases.values())


def test_parse_number(spark):
    cases = {
        "-1.5E+2": -150.0,
        "1e-400": 0.0,
        "0." + "5" * 400: 5 / 9,
        "1" + "0" * 308: 1e308,
    }
    cases |= dict.fromkeys(
        ["NaN", "inf", "1e309", "9" * 309, ".5", "5.", "1d", "1,5", "1e", "1 "]
    )
    assert evaluate(spark, csv_text.parse_number, cases) == list(cases.values())


def test_timestamps_parse_as_utc_even_in_session_time_zone_dst_gap(spark):
    cases = {
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": utc(1, 1, 1),
    }
    assert evaluate(spark, lambda text: format_time(parse_time(text)), cases) == list(
        cases
    )
    cases |= dict.fromkeys(
        ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:00.5"]
    )
    assert evaluate(spark, parse_time, cases) == list(cases.values())
