"""Tests for parsing scalar values, JSON documents and CSV text. Malformed samples are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import values
from lotwise.functions.documents import (
    parse_csv_record,
    split_csv_records,
    parse_json_document,
)
from tests.support import make_df, time

PARSEABLE_VALUES = {
    "int": {"7": 7, " -12 ": -12, "+0": 0, "007": 7, "2147483647": 2**31 - 1},
    "double": {"27": 27.0, " -99.9": -99.9, ".5": 0.5, "5.": 5.0, "1E-2 ": 0.01},
    "timestamp_ntz": {
        "2020-02-29": time("2020-02-29 00:00"),
        "2020-03-08 02:30:00": time("2020-03-08 02:30"),
        "2020-01-25T03:00:00+08:00": time("2020-01-25 03:00"),
        "2020-01-25T23:59:59Z": time("2020-01-25 23:59:59"),
    },
    "string": {" a ": " a ", "null": "null"},
}
UNPARSEABLE_VALUES = {
    "int": ["12.5", "12.0", "1e2", "2147483648", "n/a", " ", "1 2", "7\n", "٣"],
    "double": ["27,4", "NaN", "Infinity", "1e999", "1d", "0x10", "--", "."],
    "timestamp_ntz": [
        "2021-02-29",
        "2020-1-5",
        "2020",
        "2020-01-25 03:00",
        "2020-01-25 24:00:00",
    ],
    "string": [],
}


@pytest.mark.parametrize("kind", PARSEABLE_VALUES)
def test_distinguishes_valid_missing_and_unparseable_values(spark, kind):
    expected = {text: (value, False) for text, value in PARSEABLE_VALUES[kind].items()}
    expected |= dict.fromkeys(["", None], (None, False))
    expected |= dict.fromkeys(UNPARSEABLE_VALUES[kind], (None, True))
    raw_col = F.col("raw")
    raw_df = make_df(spark, "raw string", [(text,) for text in expected])
    parsed_df = raw_df.select(
        raw_col, values.parse_as(raw_col, kind), values.is_unparseable(raw_col, kind)
    )
    assert {
        text: (value, is_unparseable)
        for text, value, is_unparseable in parsed_df.collect()
    } == expected


def test_json_parser_requires_single_complete_object_matching_schema(spark):
    valid_bodies = [
        "{}",
        ' {"items": null}\n',
        '{"other": [1], "items": [{"readings": []}]}',
    ]
    invalid_bodies = [
        *(None, "", "null", "<html>", "[{}]", "{'items': []}", '{"other": NaN}'),
        *(
            '{"items": []',
            '{"items": []}}',
            "{} trailing",
            "{}{}",
            "{},{}",
            '{},"key":1',
        ),
        *(
            '{"items": {}}',
            '{"items": ""}',
            '{"items": [{"readings": 5}]}',
            '{"metadata": []}',
        ),
        *('{}],"x":[1', '{}],"complete":true} junk', '{},{}],"x":[1', "{},{}]} junk"),
    ]
    bodies_df = make_df(
        spark, "body string", [(body,) for body in (*valid_bodies, *invalid_bodies)]
    )
    parsed_df = bodies_df.filter(
        parse_json_document(F.col("body"), feeds.WEATHER_SCHEMA).isNotNull()
    )
    assert sorted(row.body for row in parsed_df.collect()) == sorted(valid_bodies)


def read_csv(spark, text):
    lines = split_csv_records(F.col("text"))
    records = F.transform(lines, lambda line: parse_csv_record(line, ["a", "b"]))
    return [
        tuple(r)
        for r in make_df(spark, "text string", [(text,)]).select(records).first()[0]
    ]


FIELDS = st.text(alphabet='ab ,"\\\n\r#é😀', max_size=8)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(FIELDS, FIELDS), min_size=10), st.sampled_from(["\n", "\r\n"])
)
def test_csv_parser_round_trips_stdlib_writer_output(spark, rows, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("any", "header"), *rows]
    )
    assert read_csv(spark, buffer.getvalue()) == [
        (a or None, b or None, None) for a, b in rows
    ]


def test_csv_parser_skips_blank_lines_and_flags_wrong_field_counts(spark):
    assert read_csv(spark, "h\n\n1,2\r\n\r\n3\n4,5,") == [
        ("1", "2", None),
        ("3", None, "3"),
        ("4", "5", "4,5,"),
    ]
    assert read_csv(spark, "\n") == []


def test_csv_parser_reads_long_quoted_field_without_truncation(spark):
    field = 'say "hi",\n' * 50_000
    escaped = field.replace('"', '""')
    assert read_csv(spark, f'h\n1,"{escaped}"\n') == [("1", field, None)]
