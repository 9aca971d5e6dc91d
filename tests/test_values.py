"""Tests for cleaning scalar values and rendering them as SQL literals."""

import random
import struct
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetwright.functions.cells import ColumnError
from sheetwright.operators.cleaning import (
    DEFAULT_NA_TOKENS,
    blank_to_null,
    clean_text,
    normalize_codes,
    parse_dates,
)
from sheetwright.operators.literals import (
    LiteralStyle,
    datetime_literals,
    sql_literals,
    string_literals,
    values_tuples,
)
from sheetwright.queries import values
from sheetwright.schema import CELL_SCHEMA, FIELDS
from tests import brute_force
from tests.helpers import (
    collect_multiset,
    cell,
    create_sheet_with_codes,
    create_df,
    read_table_records,
    rules,
    make_stored_rule,
    collect_tuples,
    valid_tuple,
)


def cast(text: str) -> str:
    return f"CAST(N'{text}' AS DATETIME)"


INVALID_DATES = [
    *(
        "2026-02-30",
        "13/01/2026",
        "5/1/26",
        "0000-01-01",
        "8501",
        "2026-05-01T00:00:00",
        "2026-05-01 13:04",
    ),
    *(
        "5/1/2026 7:05:09",
        "2026-05-01 23:59:60",
        "2026-05-01 24:00:00",
        "2026-05- 11",
        "２０２６-05-01",
        "1900-02-29",
    ),
]

LITERAL_CASES = [
    *((blank, "N''") for blank in (None, {}, nan, "", " \t\n", "\xa0", "\x1f")),
    *(
        (text, f"N'{text}'")
        for text in (
            "850132.0",
            "0101",
            "NA",
            "NULL",
            "台灣",
            "a\nb\\c",
            "\u200b",
            *INVALID_DATES,
        )
    ),
    *(
        (text, cast("2026-05-01 00:00:00"))
        for text in ("2026-05-01", "2026-5-1", "05/01/2026", "5/ 1/2026 ")
    ),
    (850132.0, "N'850132'"),
    (99039466.0, "N'99039466'"),
    (-0.0, "N'0'"),
    (-5.0, "N'-5'"),
    (12345678.5, "N'12345678.5'"),
    (0.0001, "N'0.0001'"),
    (0.00001, "N'1e-05'"),
    (1e20, "N'100000000000000000000'"),
    (1e23, "N'99999999999999991611392'"),
    (-inf, "N'-inf'"),
    (" O'Brien ", "N'O''Brien'"),
    ("5/1/2026  7:05", cast("2026-05-01 07:05:00")),
    ("9999-12-31", cast("9999-12-31 00:00:00")),
    ("2026-03-08 02:30:00", cast("2026-03-08 02:30:00")),
    (datetime(2026, 3, 8, 2, 30, 5, 999_999), cast("2026-03-08 02:30:05")),
    (datetime(1, 1, 1), cast("0001-01-01 00:00:00")),
    (True, "N'True'"),
]


def apply_operator(
    spark, operator, inputs, data_type=CELL_SCHEMA.simpleString()
) -> list:
    """Apply the operator to a column of input values and return the results in input order."""
    wrap = cell if data_type.startswith("struct") else lambda value: value
    df = create_df(
        spark,
        [(i, wrap(value)) for i, value in enumerate(inputs)],
        f"i int, `the.value` {data_type}",
    )
    df = df.repartition(8) if len(inputs) > 1000 else df
    return [
        value
        for _, value in sorted(
            collect_tuples(operator(df, ["the.value"])), key=lambda row: row[0]
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_renders_sql_literal_for_each_cell_type(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    inputs, expected = zip(*LITERAL_CASES)
    assert apply_operator(session, sql_literals, inputs) == list(expected)


def test_double_formatting_matches_python_across_magnitudes(spark):
    rng = random.Random(1)
    numbers = [
        *(2.0**exponent for exponent in range(-1074, 1024)),
        *(
            float(f"{digit}e{exponent}")
            for digit in (1, -9)
            for exponent in range(-323, 308)
        ),
        *(struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)),
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-6, 20) for _ in range(20_000)),
        1.7976931348623157e308,
    ]
    assert apply_operator(spark, clean_text, numbers, "double") == list(
        map(brute_force.clean_text, numbers)
    )


_DATE_FIELD_STRATEGY = st.from_regex(r" ?[0-3]?[0-9]", fullmatch=True)
_WHITESPACE_STRATEGY = st.text(" \t\xa0\x1c", max_size=2)
_YEAR_STRATEGY = st.sampled_from(["0000", "0001", "1582", "1900", "2024", "9999", "26"])
_TIME_STRATEGY = st.lists(_DATE_FIELD_STRATEGY, max_size=3).map(":".join)
_DATE_LIKE_STRATEGY = st.one_of(
    st.builds(
        "{}{}-{}-{}{}{}".format,
        _WHITESPACE_STRATEGY,
        _YEAR_STRATEGY,
        _DATE_FIELD_STRATEGY,
        _DATE_FIELD_STRATEGY,
        _WHITESPACE_STRATEGY,
        _TIME_STRATEGY,
    ),
    st.builds(
        "{}/{}/{}{}{}{}".format,
        _DATE_FIELD_STRATEGY,
        _DATE_FIELD_STRATEGY,
        _YEAR_STRATEGY,
        _WHITESPACE_STRATEGY,
        _TIME_STRATEGY,
        _WHITESPACE_STRATEGY,
    ),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(
            _DATE_LIKE_STRATEGY, st.text(), st.floats(), st.datetimes(), st.booleans()
        ),
        min_size=30,
        max_size=60,
    )
)
def test_sql_literals_match_reference_implementation(spark, inputs):
    assert apply_operator(spark, sql_literals, inputs) == list(
        map(brute_force.literal, inputs)
    )


@pytest.mark.parametrize(
    ("data_type", "inputs", "expected"),
    [
        (
            "bigint",
            [2**53 + 1, -(2**63), None],
            ["N'9007199254740993'", "N'-9223372036854775808'", "N''"],
        ),
        (
            "decimal(38,10)",
            [Decimal(100), Decimal("-0.50"), Decimal("1e-10")],
            ["N'100'", "N'-0.5'", "N'0.0000000001'"],
        ),
        ("decimal(38,0)", [Decimal("9" * 38)], [f"N'{'9' * 38}'"]),
        ("float", [0.1, 16777216.0, nan], ["N'0.1'", "N'16777216'", "N''"]),
        ("date", [date(2026, 5, 1)], [cast("2026-05-01 00:00:00")]),
        ("boolean", [False, None], ["N'False'", "N''"]),
    ],
)
def test_typed_columns_render_without_cell_struct(spark, data_type, inputs, expected):
    assert apply_operator(spark, sql_literals, inputs, data_type) == expected


def test_unsupported_type_raises_error_with_column_name(spark):
    with pytest.raises(ColumnError, match="the.value.*array"):
        apply_operator(spark, sql_literals, [[1]], "array<int>")
    with pytest.raises(ColumnError, match="the.value"):
        apply_operator(spark, datetime_literals, [1], "int")


def test_cells_and_typed_values_render_same_tuple(spark):
    for df in (
        create_sheet_with_codes(spark, [441710]),
        rules(spark, [make_stored_rule()]),
    ):
        assert collect_tuples(values_tuples(df, FIELDS), "row_tuple") == [
            (valid_tuple(),)
        ]


def test_literal_style_limits_nulls_and_dates_to_configured_columns(spark):
    df = create_df(
        spark,
        [(" ", " ", "5/1/2026", "5/1/2026")],
        "a string, b string, c string, d string",
    )
    rendered_df = values_tuples(
        df, df.columns, LiteralStyle(null_columns=["a"], date_columns=["d"])
    )
    assert collect_tuples(rendered_df) == [
        (f"(NULL, N'', N'5/1/2026', {cast('2026-05-01 00:00:00')})",)
    ]


def test_na_tokens_become_null_only_when_configured(spark):
    inputs = ["NA", " NA", " ", "x"]
    assert apply_operator(spark, blank_to_null, inputs, "string") == [
        "NA",
        " NA",
        None,
        "x",
    ]
    with_na_tokens = apply_operator(
        spark,
        lambda df, columns: blank_to_null(df, columns, DEFAULT_NA_TOKENS),
        inputs,
        "string",
    )
    assert with_na_tokens == [None, " NA", None, "x"]


def test_codes_and_strings_are_not_parsed_as_dates(spark):
    inputs = [" 5/1/2026 ", 441710.0, "it's", None]
    assert apply_operator(spark, normalize_codes, inputs) == [
        "5/1/2026",
        "441710",
        "it's",
        None,
    ]
    assert apply_operator(spark, string_literals, inputs) == [
        "N'5/1/2026'",
        "N'441710'",
        "N'it''s'",
        "N''",
    ]
    assert apply_operator(spark, parse_dates, inputs) == [
        "2026-05-01 00:00:00",
        None,
        None,
        None,
    ]


def test_typed_table_rows_render_as_values_tuples(spark, small_dir):
    expected = [
        (brute_force.format_values_tuple(record.values()),)
        for record in read_table_records(small_dir, "lineitem")
    ]
    assert sorted(
        collect_multiset(values.values_tuples(spark, small_dir)).elements()
    ) == sorted(expected)
