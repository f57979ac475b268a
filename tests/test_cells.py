"""Test cell parsers against pure-Python references on valid and mutated inputs."""

import csv
import re
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds

from gridtally.functions import cells
from gridtally.functions.delimited import split_fields, split_lines
from gridtally.functions.local_time import TimeRange
from tests.builders import at


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"n int, cell {data_type}")
    return (
        df.orderBy("n")
        .select(expression.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def generate_mutations(*texts: str) -> list[str]:
    """Return all single-character substitutions, insertions and deletions over a fixed alphabet."""
    replacements = ["", *"0123469 -+:.,TZe\t\n٣é"]
    return sorted(
        {
            text[:index] + replacement + text[index + n_deleted :]
            for text in texts
            for index in range(len(text) + 1)
            for replacement in replacements
            for n_deleted in (0, 1)
        }
    )


def python_time(cell: str) -> datetime | None:
    pattern = (
        r"(20\d\d)-(\d\d)-(\d\d)[ T](\d\d):(\d\d):(\d\d)(?:Z|([+-])(\d\d):([0-5]\d))?"
    )
    if not (match := re.fullmatch(pattern, cell.strip(" "), re.ASCII)):
        return None
    offset = timedelta(hours=int(match[8] or 0), minutes=int(match[9] or 0))
    if offset > timedelta(hours=18):
        return None
    try:
        tz = timezone(-offset if match[7] == "-" else offset)
        return datetime(*map(int, match.groups()[:6]), tzinfo=tz)
    except ValueError:
        return None


def reference_parse_date(cell: str) -> date | None:
    match = re.fullmatch(r"(\d\d?)\.(\d\d?)\.(20\d\d)", cell.strip(" "), re.ASCII)
    try:
        return date(*map(int, reversed(match.groups()))) if match else None
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_matches_reference(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = generate_mutations(
        "2022-10-30 02:00:00+02:00",
        "2024-02-29 23:00:00+01:00",
        "2023-01-31T20:59:50Z",
        "2000-01-01 00:00:00",
        "2099-12-31 23:15:00-18:00",
    )
    actual = evaluate(spark, unix_seconds(cells.parse_timestamp("cell")), texts)
    expected = [parsed and parsed.timestamp() for parsed in map(python_time, texts)]
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_parse_date_matches_reference(spark):
    texts = generate_mutations("29.02.2024", "1.1.2023", "31.12.2099")
    actual = evaluate(spark, cells.parse_date("cell"), texts)
    assert dict(zip(texts, actual)) == {
        text: reference_parse_date(text) for text in texts
    }


@pytest.mark.parametrize("mark", [",", "."])
def test_parse_number_matches_reference(spark, mark):
    texts = [
        *generate_mutations(f"-1{mark}5", "0", f"123456789012{mark}25"),
        "NaN",
        "Infinity",
        "1d",
        "0x1",
    ]
    pattern = re.compile(rf" *[+-]?\d{{1,12}}(\{mark}\d+)? *", re.ASCII)
    expected = [
        float(text.replace(mark, ".")) if pattern.fullmatch(text) else None
        for text in texts
    ]
    assert evaluate(spark, cells.parse_number("cell", mark), texts) == expected


def test_is_missing_distinguishes_missing_from_unparseable_values(spark):
    texts = [None, "", "  ", " #N/A ", "nan", "Null", "n/a", "0"]
    assert evaluate(spark, cells.is_missing("cell"), texts) == [True] * 5 + [False] * 3


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=100, max_size=200))
def test_formatted_numbers_round_trip_exactly(spark, values):
    values = [*values, 1e12, -1e7, 1.25e7, 123456789012.125, 1e-4, 5e-324, 0.1 + 0.2]
    round_trip_expr = cells.parse_number(cells.format_decimal("cell"))
    assert evaluate(spark, round_trip_expr, values, "double") == values


def test_time_range_prefilter_keeps_bounds_at_any_utc_offset(spark):
    bounds = [at("2023-01-01 00:00Z"), at("2023-01-31 23:00Z")]
    timezones = [UTC, timezone(timedelta(hours=18)), timezone(timedelta(hours=-18))]
    formatted_bounds = [
        bound.astimezone(tz).isoformat() for bound in bounds for tz in timezones
    ]
    in_range = [*formatted_bounds, *[f" {text}" for text in formatted_bounds]]
    out_of_range = ["2022-12-30 23:00:00", "2023-02-02 00:00:00"]
    actual = evaluate(
        spark,
        cells.time_range_prefilter("cell", TimeRange(*bounds)),
        in_range + out_of_range,
    )
    assert actual == [True] * len(in_range) + [False] * len(out_of_range)


def test_split_lines_strips_bom_line_endings_and_empty_lines(spark):
    content = "\ufeffa\r\n\r\n \nb\rc\r\r\n\ufeffd"
    assert evaluate(spark, split_lines("cell"), [content]) == [
        ["a", " ", "b\rc\r", "\ufeffd"]
    ]


def test_split_fields_matches_stdlib_csv_reader(spark):
    lines = ["a;b", ";", '"a;b";"";"c""d"', '"""";x,y;', ' a ;"ž"']
    actual = evaluate(spark, split_fields(col("cell"), lit(";")), lines)
    assert actual == list(csv.reader(lines, delimiter=";"))


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"a;b', 'a"b;c', '"a"b;c', ' "a";b', '"a"";b']
    assert evaluate(spark, split_fields(col("cell"), lit(";")), lines) == [None] * len(
        lines
    )
