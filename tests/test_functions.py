"""Tests for the column functions, using fixed examples and fuzzing against their SQL definitions.

The tax IDs (RUTs) are not intended to identify anyone, and the malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenderlake.functions.columns import find_column, plain_name, string_array_literal
from tenderlake.functions.dates import parse_date, working_days_between
from tenderlake.functions.headers import header_position, normalize_header
from tenderlake.functions.numbers import parse_amount, parse_count, rounded_ratio
from tenderlake.functions.packed import split_packed
from tenderlake.functions.rut import (
    format_rut,
    is_valid_rut,
    plain_body,
    rut_body,
    rut_digit,
    rut_key,
)
from tenderlake.functions.text import (
    WHITE_SPACE,
    clean_text,
    nullify_exact_tokens,
    parse_flag,
    product_code,
    upper_text,
)
from tenderlake.sql_statements import expand_macros


def assert_column_outputs(spark, cases, columns, data_type="string"):
    """Assert that the column expressions produce the expected values for each ``(input, *expected)`` case."""
    input_df = spark.createDataFrame(
        [case[:1] for case in cases], f"x {data_type}"
    ).coalesce(1)
    assert [tuple(row) for row in input_df.select("x", *columns).collect()] == cases


def test_parses_and_normalizes_rut_formats(spark):
    body, check_digit = rut_body("x"), rut_digit("x")
    cases = [
        ("76063553-7", 76063553, "7", "76063553-7"),
        (" 76.063.553 - 7", 76063553, "7", "76063553-7"),
        ("0000000000000760635537", 76063553, "7", "76063553-7"),
        ("76063553k", 76063553, "K", "76063553-K"),
        ("1-9", 1, "9", "00001-9"),
        ("K", None, "K", None),
        ("7K6-5", None, None, None),
        ("9223372036854775808-1", None, "1", None),
        ("sin rut", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    assert_column_outputs(
        spark, cases, [body, check_digit, format_rut(body, check_digit)]
    )


def test_validates_rut_check_digit_in_default_and_compat_modes(spark):
    cases = [
        ((76063553, "7"), True, False),
        ((76670811, "0"), True, False),
        ((76063553, "K"), False, False),
        ((11111111, "1"), True, True),
        ((6, "k"), True, True),
        ((1000000000007, "9"), False, True),
        ((76063553, None), False, False),
        ((None, "7"), False, False),
    ]
    columns = [
        is_valid_rut("x.body", "x.digit"),
        is_valid_rut("x.body", "x.digit", compat=True),
    ]
    assert_column_outputs(spark, cases, columns, "struct<body: bigint, digit: string>")


def test_extracts_rut_key_and_plain_body(spark):
    cases = [
        ("76.063.553-7", "76063553", None),
        (" 0760 ", " 0760 ", 760),
        ("EXT-4", "EXT", None),
        ("+5", "+5", None),
    ]
    assert_column_outputs(spark, cases, [rut_key("x"), plain_body("x")])


def test_parses_amounts_in_default_and_compat_modes(spark):
    cases = [
        ("596061,6", 596061.6, 5960616.0),
        ("0,529", 0.529, 529.0),
        ("6e+05", 600000.0, 605.0),
        ("1.234.567", 1234567.0, None),
        ("$ 1.234,50", 1234.5, 1.2345),
        ("1,234.5", 1234.5, 1234.5),
        ("1.234,567", 1234.567, 1.234567),
        ("1.234", 1.234, 1.234),
        ("-17,5", -17.5, -175.0),
        ("EUR 100", 100.0, 100.0),
        ("$282520.-", 282520.0, None),
        ("2,5e+06", None, 2506.0),
        ("5-3", None, None),
        ("1e999", None, 1999.0),
        ("9" * 400, None, None),
        ("Infinity", None, None),
        ("NA", None, None),
        (None, None, None),
    ]
    assert_column_outputs(
        spark, cases, [parse_amount("x"), parse_amount("x", compat=True)]
    )


def test_parses_counts_in_default_and_compat_modes(spark):
    cases = [
        ("7.0", 7, 70),
        ("-4,9", -4, 49),
        ("12 pers.", 12, 12),
        ("9223372036854775808", None, None),
        ("-9223372036854775808", -(2**63), None),
        ("sin dato", None, None),
    ]
    assert_column_outputs(
        spark, cases, [parse_count("x"), parse_count("x", compat=True)]
    )


def test_parses_only_supported_date_formats(spark):
    equivalent_dates = [
        "2024-01-05",
        "2024-1-5",
        "05-01-2024",
        "5/1/2024",
        "2024/1/5",
        "\xa02024-01-05\n",
    ]
    invalid_dates = [
        "24-01-05",
        "2024-02-30",
        "2024-01-05 10:11:12",
        "2024-01-05T24:00:00",
        "2024-01-05T10:11:60",
    ]
    invalid_dates += [
        "2024-01-05t10:11:12",
        "2024-01-05T10:11:12.1234567",
        "0000-01-01",
        "5/1-2024",
        "2024-01",
        None,
    ]
    cases = [
        *((text, datetime(2024, 1, 5)) for text in equivalent_dates),
        *((text, None) for text in invalid_dates),
        ("2024-01-05T1:2:3.5", datetime(2024, 1, 5, 1, 2, 3, 500_000)),
        ("2022-09-11", datetime(2022, 9, 11)),
        ("1582-10-10", datetime(1582, 10, 10)),
    ]
    assert_column_outputs(spark, cases, [parse_date("x")])


def test_cleans_text_and_nullifies_exact_tokens(spark):
    cases = [
        (
            f"{WHITE_SPACE}a  ñ{WHITE_SPACE}",
            "a  ñ",
            "A  Ñ",
            f"{WHITE_SPACE}a  ñ{WHITE_SPACE}",
        ),
        (" n/A ", None, None, " n/A "),
        ("NULL", None, None, "NULL"),
        ("null", None, None, None),
        ("", None, None, None),
        ("Nada", "Nada", "NADA", "Nada"),
        ("à", "à", "À", "à"),
    ]
    assert_column_outputs(
        spark, cases, [clean_text("x"), upper_text("x"), nullify_exact_tokens("x")]
    )


@pytest.mark.parametrize(
    ("term", "read", "pieces"),
    [
        (
            "clean",
            clean_text,
            [
                *WHITE_SPACE,
                "N",
                "n",
                "A",
                "/",
                "-",
                "ULL",
                "one",
                "~",
                "é",
                "\x1f",
                "0",
                "à",
            ],
        ),
        ("flag", parse_flag, ["s", "Í", "i", "1", "0", " ", "no", "TRUE", "false"]),
        ("product", product_code, ["1234", "56", "7", " ", "\n", "x", "٣"]),
        (
            "amount",
            parse_amount,
            [
                "1",
                "23",
                "456",
                ".",
                ",",
                ".789",
                ",000",
                "-",
                "+",
                "e",
                "$",
                " ",
                "\xa0",
            ],
        ),
        (
            "date",
            parse_date,
            [" ", *"2024 -1 -02-29 /12 31 -2023 /2022 T1:02:3 .45 2023-1-2".split()],
        ),
        ("body", rut_body, ["1", "0", "234567", ".", "-", "k", "K", "x", "\n"]),
        ("digit", rut_digit, ["1", "0", ".", "-", "k", "K", "x", "\n"]),
    ],
)
def test_parsers_match_sql_macros_on_random_input(spark, term, read, pieces):
    rng = random.Random(1)
    inputs = pa.table(
        {
            "x": sorted(
                {
                    "".join(rng.choices(pieces, k=rng.randint(0, 6)))
                    for _ in range(30_000)
                }
            )
        }
    )
    expected = dict(
        duckdb.from_arrow(inputs).project(expand_macros(f"x, @{term}(x)")).fetchall()
    )
    assert len(set(expected.values())) > 2
    assert (
        dict(spark.createDataFrame(inputs).select("x", read("x")).collect()) == expected
    )


def test_splits_packed_csv_records(spark):
    cases = [
        ('a,"b,""c""",,"", d ,e"f', ["a", 'b,"c"', None, None, " d ", 'e"f']),
        ('"line\r\nbreak",\\', ["line\r\nbreak", "\\"]),
        ('"' + '""x' * 20_000 + '"', ['"x' * 20_000]),
        (",", [None, None]),
        ("", []),
        (None, []),
    ]
    assert_column_outputs(spark, cases, [split_packed("x")])


def test_header_lookup_and_normalization(spark):
    cases = [
        (["id", "ID", "ID", ""], 1),
        ([" Id x", "Id", "kept"], 1),
        (["id", "Id", "id#1"], None),
    ]
    assert_column_outputs(
        spark, cases, [header_position("x", lit("ID"))], "array<string>"
    )
    assert_column_outputs(
        spark,
        [([" Razón  Social\t"], ["razón__social"])],
        [normalize_header("x")],
        "array<string>",
    )


def test_find_column_prefers_exact_over_normalized_match():
    assert plain_name("Año de creación") == "Anno_de_creacion"
    assert find_column(["Sector", "sector"], "sector") == "sector"
    assert find_column(["Región"], "region") == "Región"
    assert find_column(["Sector", "SECTOR"], "sector") is None


def test_string_array_literal_preserves_special_characters(spark):
    values = ["it's", "a\\b\\", "${spark.app.name}", "100\\%", "ñ\n", ""]
    assert spark.range(1).select(string_array_literal(values)).first()[0] == values


def test_ratios_are_rounded_half_to_even(spark):
    cases = [
        ((1, 8), 0.12),
        ((3, 8), 0.38),
        ((1015, 1000), 1.02),
        ((1, 3), 0.33),
        ((1, 0), None),
    ]
    assert_column_outputs(
        spark, cases, [rounded_ratio("x.a", "x.b")], "struct<a: bigint, b: bigint>"
    )


def test_working_days_between_matches_brute_force(spark):
    cases = [
        (
            (start, start + timedelta(n)),
            sum((start + timedelta(i)).weekday() < 5 for i in range(1, n + 1)),
        )
        for start in (date(2000, 12, 20) + timedelta(offset) for offset in range(15))
        for n in range(16)
    ]
    assert_column_outputs(
        spark, cases, [working_days_between("x.a", "x.b")], "struct<a: date, b: date>"
    )
