from __future__ import annotations

import math
import random
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import call_function, col, exists, greatest, lit, transform

from rollbook.functions import inference, numbers, periods, text
from rollbook.functions.sql import register_sql_functions
from rollbook.session import create_local_df


def evaluate(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def generate_random_texts(alphabet, count, max_length):
    """Generate reproducible random strings for fuzz testing."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_clean_text_normalizes_case_whitespace_and_accents(spark):
    cases = {
        None: None,
        "": None,
        " \t\xa0\u3000": None,
        "  Bogotá   D.C. ": "bogota d.c.",
        "\ta\n": "a",
        "A\tB\xa0C \xa0D": "a\tb\xa0c d",
        "ÑANDÚ Çê E\N{COMBINING ACUTE ACCENT}": "nandu çê e\N{COMBINING ACUTE ACCENT}",
        "\ufeff7": "\ufeff7",
        "NaN": "nan",
    }
    assert_maps(spark, text.clean_text, cases)


def test_clean_text_sql_and_array_variants_agree_and_are_idempotent(spark):
    texts = [
        None,
        *generate_random_texts(
            text.WHITE_SPACE + "   aAzZ7.áÉìÖñÑçÊßİΣ\u0301\ufeff\u200b\x1f\x00😀" * 2,
            3000,
            9,
        ),
    ]
    register_sql_functions(spark)
    arrays = [texts[start : start + 7] for start in range(0, len(texts), 7)] + [[]]
    cleaned = evaluate(spark, text.clean_text_array, arrays, "array<string>")
    flattened = [value for array in cleaned for value in array]
    assert (
        evaluate(spark, lambda value: call_function("clean_text", value), texts)
        == flattened
    )
    assert evaluate(spark, text.clean_text, flattened) == flattened


def test_row_level_cleaning_and_validation_are_consistent_with_cell_level(spark):
    # Synthetic, deliberately malformed rows.
    cells = [None, "", " ", "a  b", " a", "a "]
    cells += [
        template.format(chr(code_point))
        for code_point in range(400)
        for template in ("{}", "ç{}x")
    ]
    rows = [row for cell in cells for row in ([cell], [cell, None, "ok"], ["ok", cell])]
    cleaned_per_cell = evaluate(
        spark, lambda row: transform(row, text.clean_text), rows, "array<string>"
    )
    assert (
        evaluate(spark, text.clean_text_array, rows, "array<string>")
        == cleaned_per_cell
    )

    def has_violation(row):
        return exists(
            row, lambda cell: greatest(*text.normalization_violations(cell).values())
        )

    normalized_flags, violation_flags = (
        evaluate(spark, check, rows, "array<string>")
        for check in (text.is_definitely_normalized, has_violation)
    )
    assert any(normalized_flags) and any(violation_flags)
    assert not any(
        passes and fails
        for passes, fails in zip(normalized_flags, violation_flags, strict=True)
    )


def test_clean_text_does_not_truncate_long_strings(spark):
    cases = {
        "Ab " * 100_000 + "c": "ab " * 100_000 + "c",
        "É" + " " * 200_000 + "x": "e x",
    }
    assert_maps(spark, text.clean_text, cases)


def test_label_normalization_and_display_formatting(spark):
    assert_maps(
        spark,
        text.nullify_missing_markers,
        {"nan": None, "none": None, "nano": "nano", None: None},
    )
    assert_maps(
        spark,
        text.title_if_upper,
        {"D'ALTO-2A": "D'Alto-2A", "ÑU DEL RÍO": "Ñu Del Río", "McA": "McA", "": ""},
    )
    assert_maps(
        spark,
        text.capitalize,
        {"SIN DATO": "Sin dato", " oficial": " oficial", "": "", None: None},
    )
    assert_maps(
        spark,
        lambda label: text.canonicalize_label(label, {"a": "A"}, "?"),
        {"a": "A", "b": "b", None: "?"},
    )


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (
            ["No. DE DOCENTES", " AÑO\n", "Código - IES (nuevo)"],
            ["no_de_docentes", "ano", "codigo_ies_nuevo"],
        ),
        ([None, "", "Unnamed: 3", "%", "a"], [None, None, None, None, "a"]),
        (["a", "A", "a_1", None, "á", "a_1"], ["a", "a_1", None, None, "a_2", "a_1_1"]),
        ([], []),
        (None, None),
    ],
)
def test_headers_are_normalized_to_unique_column_names(spark, header, names):
    assert evaluate(spark, text.column_names, [header], "array<string>") == [names]


def reference_integer(value, rounding, bits):
    stripped = value.strip(text.WHITE_SPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    integral = Decimal(stripped).to_integral_value(rounding)
    return int(integral) if -(2 ** (bits - 1)) <= integral < 2 ** (bits - 1) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_matches_exact_decimal_arithmetic(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    texts = [
        *(
            "2018.7",
            "-2.9",
            "-.5",
            "5.",
            "+7",
            "7E0",
            "\ufeff7",
            "1\ufeff2",
            "\xa07\n",
            "nan",
            "inf",
            "1d",
            "0x10",
            "1,5",
        ),
        *(
            "9007199254740993",
            "9223372036854775807.9",
            "9223372036854775808",
            "-9223372036854775808",
            "٣",
        ),
        *(
            "2147483647.4",
            "2147483647.5",
            "-2147483648.4",
            "2147483648",
            "0." + "9" * 60,
            "0" * 60 + "5",
        ),
        *(
            "1e30",
            "0e99",
            "1e999999999",
            "1e-999999999",
            "0.0000000000000000000000012e25",
            "1" * 500 + "e-498",
        ),
        *generate_random_texts("00112359..eE+- ", 4000, 7),
    ]
    truncated = [
        reference_integer(value.replace("\ufeff", ""), ROUND_DOWN, 64)
        for value in texts
    ]
    rounded = [reference_integer(value, ROUND_HALF_UP, 32) for value in texts]
    assert_maps(
        spark,
        numbers.to_integer,
        dict(zip(texts, truncated, strict=True)) | {None: None},
    )
    assert_maps(
        spark,
        numbers.to_rounded_integer,
        dict(zip(texts, rounded, strict=True)) | {None: None},
    )


def test_non_finite_numbers_become_null(spark):
    assert evaluate(
        spark, numbers.finite_or_null, [1.5, math.nan, -math.inf, None], "double"
    ) == [1.5, None, None, None]


def test_table_names_split_into_category_and_year(spark):
    assert_maps(
        spark,
        periods.strip_year_suffix,
        {"a_2020": "a", "a-2020": "a", "a_20201": "a_20201", "a_2019_2020": "a_2019"},
    )
    assert_maps(
        spark,
        periods.extract_year_suffix,
        {"a_2020": 2020, "a2020": None, "a_2020\n": None},
    )


def test_periods_shift_and_parse():
    start = periods.Period.parse("2022-S2")
    assert [str(start.shifted(offset)) for offset in (-4, -1, 0, 1)] == [
        "2020-S2",
        "2022-S1",
        "2022-S2",
        "2023-S1",
    ]
    with pytest.raises(ValueError, match="2022-S2"):
        periods.Period.parse("2022-S3")


def test_p_values_match_statistical_tables(spark):
    row = (
        spark.range(1)
        .selectExpr(
            "-3.919928D AS estimate",
            "2D AS error",
            "0D AS zero",
            "double(NULL) AS missing",
        )
        .select(
            inference.normal_p_value("estimate", "error"),
            inference.student_p_value(lit(2.364624), lit(7)),
            inference.f2_p_value(lit(4.102821), lit(10)),
            inference.normal_p_value("estimate", "zero"),
            inference.normal_p_value("zero", "zero"),
            inference.normal_p_value("estimate", "missing"),
        )
        .first()
    )
    assert row[:3] == pytest.approx([0.05] * 3, abs=1e-6)
    assert row[3:] == (0.0, None, None)
