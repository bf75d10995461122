"""Test reading and writing the source file formats. All malformed lines are synthetic test data."""

import csv
import json
import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from playmart.functions.json_text import object_entries
from playmart.schema import LOG_LINES, PLAY_FIELDS
from playmart.sources.delimited import (
    parse_delimited,
    read_delimited,
    split_records,
    write_delimited,
)
from playmart.sources.files import read_files, read_lines
from playmart.sources.json_records import parse_log_lines
from tests.builders import make_df, with_source_position, write_lines
from tests.compare import assert_rows, collect_sorted_rows

# All strings of up to four characters built from "a" and the delimited format's special characters.
TRICKY_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in product("a'|\\\" \n\r", repeat=length)
]


def log_lines(spark, lines):
    return make_df(
        spark,
        LOG_LINES,
        with_source_position("a.json", [{"line": line} for line in lines]),
    )


def test_log_line_must_be_single_json_object_with_valid_numeric_fields(spark):
    lines_by_error = {
        None: [
            "{}",
            ' {"ts": null} ',
            '{"TS": "x"}',
            '{"length": 1}',
            '{"length": 1e3}',
            '{"song": [1]}',
        ],
        "wrong_type": [
            *(
                '{"ts": 1.0}',
                '{"ts": 1e3}',
                '{"ts": "1"}',
                '{"ts": ""}',
                '{"ts": 9223372036854775808}',
            ),
            *(
                '{"length": "NaN"}',
                '{"length": 1e999}',
                '{"status": [1], "ts": 1}',
                '{"registration": true}',
            ),
        ],
        "not_json": [
            *(
                '{"ts": 1}{"ts": 2}',
                '{"ts": 1},{"ts": 2}',
                '{"ts": 1}]}',
                '{"ts": 1} x',
                '[{"ts": 1}]',
                "null",
            ),
            *(
                "{'ts': 1}",
                "{ts: 1}",
                '{"ts": 01}',
                '{"ts": 1,}',
                '{"length": NaN}',
                '{"x": "a\tb"}',
                '{"x": [1}',
            ),
            *('{"ts": "x", "page": ', '{"ts": 1} // note', '"text"', '{"x": "\\q"}'),
        ],
    }
    expected = [
        (line, error) for error, lines in lines_by_error.items() for line in lines
    ]
    assert_rows(
        parse_log_lines(log_lines(spark, dict(expected))).select("line", "fault"),
        expected,
    )


def test_string_fields_preserve_text_and_accept_any_json_type(spark):
    line = '{"song": "0042", "artist": "A\\/B \\u00e9", "userId": 17, "level": {"a":[true]}, "extra": 1}'
    parsed_df = parse_log_lines(log_lines(spark, [line]))
    fields_df = parsed_df.select("song", "artist", "userId", "level", "page")
    assert_rows(fields_df, [("0042", "A/B é", "17", '{"a":[true]}', None)])


def test_json_validation_matches_strict_parser_on_concatenated_and_truncated_lines(
    spark,
):
    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    valid_lines = [
        '{"page":"NextSong","ts":5,"userId":"7"}',
        '{"x":[{"a":1},{"ts":2}],"song":"a\\"}"}',
        '{"_seal":"0"}',
    ]
    separators = [
        "",
        ",",
        '],"more":[',
        '],"items":[',
        '],"items":[{},',
        '],"corrupt":null,"items":[',
        "]}",
        "}",
        ',"a":',
    ]
    lines = {
        first + sep + second
        for first in valid_lines
        for sep in separators
        for second in ["", *valid_lines]
    }
    for _ in range(4000):
        prefix = rng.choice(valid_lines)[: rng.randint(1, 45)]
        suffix = rng.choice(valid_lines)[rng.randint(0, 45) :]
        lines.add(prefix + rng.choice(separators) + suffix)
    parsed_df = parse_log_lines(log_lines(spark, lines))
    validity_df = parsed_df.select(
        "line",
        ~parsed_df.fault.eqNullSafe("not_json"),
        object_entries(parsed_df.line).isNotNull(),
    )
    assert_rows(
        validity_df,
        [(line, is_json_object(line), is_json_object(line)) for line in lines],
    )


def test_string_fields_preserve_numeric_literals(spark):
    literals = [
        "1.50",
        "1e3",
        "1E+3",
        "12345678901234567890.123",
        "1e999",
        "-1e999",
        "-0",
        "0",
        "-0.0",
        "9" * 2000,
    ]
    literals.append('[1.50,{"a":-0,"b":"2.50"}]')
    lines = [
        f'{{"artist": "x \\" 2.50", "length": 2.50, "\\u0073ong" : {literal}}}'
        for literal in literals
    ]
    parsed_df = parse_log_lines(log_lines(spark, lines)).select(
        "song", "artist", "length", "fault"
    )
    assert_rows(parsed_df, [(literal, 'x " 2.50', 2.5, None) for literal in literals])


def test_deeply_nested_unknown_field_is_ignored(spark):
    line = '{"x": ' + "[" * 5_000 + "]" * 5_000 + ', "ts": 1}'
    assert_rows(
        parse_log_lines(log_lines(spark, [line])).select("ts", "fault"), [(1, None)]
    )


def test_duplicate_json_key_keeps_last_value(spark):
    lines_df = log_lines(spark, ['{"a": 1, "b": 2, "a": null}'])
    assert dict(lines_df.select(object_entries(lines_df.line)).first()[0]) == {
        "a": None,
        "b": "2",
    }


def test_parsers_handle_very_long_and_deeply_nested_lines(spark):
    nested_line = '{"x": ' + "[" * 5_000
    long_line = '{"song": "' + "a" * 21_000_000 + '"}'
    parsed_df = parse_log_lines(log_lines(spark, [nested_line, long_line]))
    assert_rows(
        parsed_df.select("fault", F.length("song")),
        [("not_json", None), (None, 21_000_000)],
    )

    lines_df = log_lines(spark, ["|" * 50_000, "a|" + "'" * 200_002])
    parsed_df = parse_delimited(lines_df, {"first": "string", "second": "string"})
    assert_rows(
        parsed_df.select("fault", F.length("second")),
        [("wrong_field_count", 0), (None, 100_000)],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 301)]
    file_names = [
        "a/b/long+ é%20.json",
        "top.json",
        "a/_hidden.json",
        ".d/in hidden.json",
    ]
    for name in [*file_names, "a/other.txt"]:
        write_lines(tmp_path / name, *lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines_df = read_lines(spark, str(tmp_path), ".json")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (f"file:{tmp_path}/{name}", *numbered_line)
        for name in file_names
        for numbered_line in enumerate(lines, start=1)
    ]
    assert_rows(lines_df, expected)


def test_read_files_searches_recursively(spark, tmp_path):
    write_lines(tmp_path / "A/B/C/one.json", "{", "}")
    write_lines(tmp_path / "two.json.bak", "{}")
    assert collect_sorted_rows(
        read_files(spark, str(tmp_path), ".json"), "content"
    ) == [("{\n}\n",)]


def test_delimited_export_round_trip(spark, tmp_path):
    columns = {
        "text": "string",
        "at": "timestamp_ntz",
        "number": "double",
        "again": "string",
    }
    texts = [
        *TRICKY_TEXTS,
        None,
        "#note",
        "Жук 🎵",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "\uffff",
        "\t",
        "x" * 100_000,
    ]
    rows = [
        (text, datetime(2025, 3, 9, 2, 30, 0, 1000), 0.1 + 0.2, text) for text in texts
    ]
    rows += [("a", None, number, "b") for number in (None, 1e-300, -1e21, float("inf"))]
    schema = ", ".join(map(" ".join, columns.items()))
    write_delimited(
        make_df(spark, schema, [*rows, ("NaN", None, float("nan"), "")]),
        str(tmp_path / "out"),
    )
    assert_rows(
        read_delimited(spark, str(tmp_path / "out"), columns),
        [*rows, (None, None, None, "")],
    )


def test_split_records_joins_lines_only_to_complete_a_record(spark):
    records = [
        "a|'two\nlines'",
        "it's|plain",
        "",
        "'stray|quote",
        "too|many|fields",
        "'\r\n'''|end",
    ]
    files_df = make_df(
        spark,
        "file_path string, content string",
        [("a", "\n".join(records)), ("b", "x|y\r\n"), ("c", "")],
    )
    assert_rows(
        split_records(files_df, 2),
        [
            *(("a", *numbered_record) for numbered_record in enumerate(records, 1)),
            ("b", 1, "x|y"),
        ],
    )


def test_delimited_export_matches_format_spec(spark, tmp_path):
    row = (datetime(2025, 1, 5, 17, 38, 9, 120000), "it's", "a|b", None, ' "q" ')
    schema = "a timestamp_ntz, b string, c string, d string, e string"
    write_delimited(make_df(spark, schema, [row]), str(tmp_path / "out"))
    text = "".join(path.read_text() for path in (tmp_path / "out").glob("*.csv"))
    assert text == """2025-01-05 17:38:09.120|'it''s'|'a|b'|NaN| "q" \n"""


def test_parse_delimited_matches_strict_csv_reader(spark):
    def parse_with_csv(line: str) -> tuple:
        try:
            fields = next(csv.reader([line], delimiter="|", quotechar="'", strict=True))
        except csv.Error:
            return ()
        return (line, *fields) if len(fields) == 2 else ()

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product("a'|\\", repeat=length)
    ]
    lines += ["a\uffffb|c", "a\x00b|\x00", "#a|\u2028"]
    parsed_df = parse_delimited(
        log_lines(spark, lines), {"first": "string", "second": "string"}
    )
    assert_rows(
        parsed_df.filter("fault IS NULL").select("line", "first", "second"),
        list(filter(None, map(parse_with_csv, lines))),
    )


@pytest.mark.parametrize(
    ("field", "text", "fault"),
    [
        ("length", "NaN", None),
        ("length", "1|2", "wrong_field_count"),
        ("song", "'open", "bad_quoting"),
        ("start_time", "2025-01-05 24:00:00.000", "bad_start_time"),
        ("user_id", "NaN", "bad_user_id"),
        ("length", "", "bad_length"),
    ],
)
def test_parse_delimited_reports_reject_reason(spark, field, text, fault):
    fields = {
        **dict.fromkeys(PLAY_FIELDS, "1"),
        "start_time": "2025-01-05 17:38:09.120",
        field: text,
    }
    parsed_df = parse_delimited(
        log_lines(spark, ["|".join(fields.values())]), PLAY_FIELDS, required=["user_id"]
    )
    assert parsed_df.first().fault == fault
