"""Tests for parsing records from JSON text. The corrupted lines are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.model import APPLICATION, ENTITIES, JOB, STAGE, APP_START_RECORD, Entity
from runlens.operators.metric_lines import (
    emit_metric_lines,
    extract_log_errors,
    parse_metric_lines,
)
from runlens.operators.records import (
    check_landed_lines,
    validate_records,
    filter_rejected,
    sanitize_names,
    filter_valid,
)
from tests.builders import NEW_YEAR_MS, at, make_df, make_numbered_lines, make_records
from tests.compare import as_tuples, assert_same_table

INVALID = object()


def validate_lines(spark, entity, lines, *columns):
    validated_df = validate_records(make_numbered_lines(spark, lines), entity)
    return as_tuples(validated_df.orderBy("line_no").select(*columns))


def assert_values(spark, column, cases):
    """Assert that each JSON text parses to its expected value in an application column."""
    lines = [f'{{"spark_app_id": "a", "{column}": {text}}}' for text in cases]
    actual = validate_lines(spark, APPLICATION, lines, column, "reason", "column_name")
    assert dict(zip(cases, actual)) == {
        text: (None, "bad_value", column) if value is INVALID else (value, None, None)
        for text, value in cases.items()
    }


def test_parses_integers(spark):
    valid = {"7": 7, '"-7"': -7, '"007"': 7, "null": None, str(-(2**63)): -(2**63)}
    invalid = [
        "7.0",
        "1e3",
        '"+7"',
        '" 7"',
        '"7\\n"',
        '""',
        '"\\u0667"',
        "true",
        "[7]",
        str(2**63),
    ]
    assert_values(spark, "duration_ms", valid | dict.fromkeys(invalid, INVALID))


def test_parses_booleans(spark):
    invalid = dict.fromkeys(['"TRUE"', '"yes"', "1", '" true"'], INVALID)
    assert_values(spark, "success_flag", {"true": True, '"false"': False, **invalid})


def test_string_columns_accept_any_json_value(spark):
    cases = {
        '"a\tb"': "a\tb",
        '""': "",
        "12": "12",
        "true": "true",
        '{"k":[1]}': '{"k":[1]}',
    }
    assert_values(spark, "app_name", cases)


def test_string_columns_preserve_unquoted_numbers_verbatim(spark):
    unquoted = [
        "12.50",
        "1e3",
        "12345678.5",
        "1e999",
        "-0",
        "1.10",
        "1.1",
        '[1.10,{"a":2E0}]',
    ]
    repeated_key_cases = {
        '"1.5", "x": {"app_name": 1.50}': "1.5",
        '1.50, "app_n\\u0061me": 2.50': "2.50",
    }
    assert_values(
        spark, "app_name", {text: text for text in unquoted} | repeated_key_cases
    )


def test_json_injection_is_rejected_as_malformed(spark):
    lines = [
        '{"spark_app_id":"x"}],"items":[{"spark_app_id":"y"}',
        '{"spark_app_id":"x"},{"__end_of_line__":""}]} junk',
    ]
    assert validate_lines(spark, APPLICATION, lines, "reason") == [("malformed",)] * 2


def test_parses_timestamps(spark):
    valid = {
        "1704067200123": at(123),
        '"1704067200123"': at(123),
        '"1000"': at(1000 - NEW_YEAR_MS),
        "-1": at(-1 - NEW_YEAR_MS),
        '"2024-01-01T02:00:00.123+02:00"': at(123),
        '"2023-12-31T20:30:00,5-0330"': at(500),
        '"2024-01-01 00:00:00.000250"': at(0.25),
        '"2024-01-01T01:00+01"': at(0),
        '"2024-01-01T00:01"': at(60_000),
        '"0001-01-01T00:00:00Z"': datetime(1, 1, 1, tzinfo=timezone.utc),
        "253402300799000": datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    }
    invalid = [
        "253402300800000",
        str(2**63 - 1),
        "1704067200.5",
        '"2024-01-01"',
        '"2023-02-29T00:00:00Z"',
        '"2024-01-01T25:00:00Z"',
        '"0000-06-01T00:00:00Z"',
        '"2024-1-1T00:00:00Z"',
        '"2024-01-01T00:00:00 Europe/Paris"',
        '"now"',
    ]
    assert_values(spark, "end_time", valid | dict.fromkeys(invalid, INVALID))


def test_record_must_be_exactly_one_json_object(spark):
    record = '{"spark_app_id":"a"}'
    malformed = [
        record[:-1],
        record + record,
        f"{record},{record}",
        f"{record} done",
        f"{record}}}",
        f"{record}]}}",
        f"[{record}]",
        record.replace('"', "'"),
        '{"spark_app_id":"a",}',
        '{"spark_app_id":"a","note":NaN}',
        '{"app_name":"\\q,"spark_app_id":"a"}',
        "null",
        "42",
        '"text"',
        "",
    ]
    actual = validate_lines(
        spark, APPLICATION, [*malformed, f" \t{record} "], "reason", "column_name"
    )
    assert actual == [("malformed", None)] * len(malformed) + [(None, None)]


def test_reports_first_error_in_column_order(spark):
    records = [
        {"disk_spilled": "x", "stage_id": 3_000_000_000},
        {"spark_app_id": "a", "stage_attempt": None},
        {"SPARK_APP_ID": "a", "stage_id": 1, "stage_attempt": 0},
        {
            "spark_app_id": "a",
            "stage_id": -1,
            "stage_attempt": 0,
            "fault": "x",
            "items": 1,
        },
    ]
    assert validate_lines(
        spark, STAGE, map(json.dumps, records), "reason", "column_name"
    ) == [
        ("bad_value", "stage_id"),
        ("null_key", "stage_id"),
        ("null_key", "spark_app_id"),
        (None, None),
    ]


def test_blank_lines_are_skipped_but_tab_is_rejected(spark):
    validated_df = check_landed_lines(make_numbered_lines(spark, ["", "  ", "\t"]), JOB)
    assert as_tuples(filter_rejected(validated_df).select("line_no", "raw")) == [
        (3, "\t")
    ]
    assert filter_valid(validated_df).isEmpty()


def test_log_parsing_separates_records_errors_and_unrelated_lines(spark):
    job_line = '[SPARK_METRICS][JOB] {"spark_app_id":"a","spark_job_id":0}'
    log_df = make_numbered_lines(
        spark,
        [
            "24/01/01 00:00:00 ERROR an unrelated line",
            '[SPARK_METRICS][APP_START] {"app_id":"a","app_name":"[SPARK_METRICS][JOB] {}"}',
            f"[Stage 1:==>  (1 + 1) / 2]{job_line}",
            f"[SPARK_METRICS][lower] {job_line}",
            "[SPARK_METRICS][ERROR] onJobEnd: not ready: later ",
            "[SPARK_METRICS][ERROR] onJobEnd:",
            job_line[:-2],
        ],
    )
    assert as_tuples(
        parse_metric_lines(log_df, APP_START_RECORD).select("line_no")
    ) == [(2,)]
    assert as_tuples(
        parse_metric_lines(log_df, JOB).select("line_no", "num_stages")
    ) == [(3, None)]
    assert sorted(
        as_tuples(extract_log_errors(log_df).select("line_no", "origin", "message"))
    ) == [
        (5, "onJobEnd", "not ready: later "),
        (6, "onJobEnd:", None),
        (7, "JOB", "malformed"),
    ]


def logged_rows(entity: Entity) -> st.SearchStrategy:
    type_strategies = {
        "string": st.text(st.characters(codec="utf-8")),
        "int": st.integers(-(2**31), 2**31 - 1),
        "bigint": st.integers(-(2**63), 2**63 - 1),
        "boolean": st.booleans(),
        "timestamp": st.integers(-6 * 10**13, 2 * 10**14).map(at),
    }
    column_strategies = {
        name: (
            type_strategies[dtype]
            if name in entity.key
            else st.none() | type_strategies[dtype]
        )
        for name, dtype, _ in entity.fields
        if name not in entity.unlogged
    }
    return st.lists(st.fixed_dictionaries(column_strategies), min_size=8, max_size=12)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.tuples(*map(logged_rows, ENTITIES)))
def test_metric_lines_round_trip(spark, tables):
    for entity, rows in zip(ENTITIES, tables):
        records_df = make_records(spark, entity, *rows)
        lines_df = emit_metric_lines(records_df, entity).select("line")
        assert_same_table(parse_metric_lines(lines_df, entity), records_df)


def test_sanitize_names_is_idempotent(spark):
    names_df = make_df(
        spark, [(None,), ("a\r\nb\n",), (' "x"\t\\ ',), ("",)], "name string"
    )
    sanitized_df = sanitize_names(names_df, ["name"])
    expected = ["unknown", "a b ", ' "x"\t\\ ', ""]
    assert as_tuples(sanitized_df) == list(zip(expected, [True, True, False, False]))
    assert as_tuples(sanitize_names(sanitized_df, ["name"])) == [
        (name, False) for name in expected
    ]
