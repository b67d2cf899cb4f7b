"""Tests for column functions, using fixed examples and Python's own parsing as a reference."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from meterlake.functions import contacts, dates, delimited, numbers, text
from meterlake.session import session_settings
from tests.support import evaluate_column_function, assert_evaluates_to

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_strip_accents_only_replaces_acute_vowels_and_n_tilde(spark):
    cases = {
        "José María Ñandú": "Jose Maria Nandu",
        "ÁÉÍÓÚ": "AEIOU",
        "üçà é⚡": "üçà é⚡",
    }
    assert_evaluates_to(spark, text.strip_accents, {**cases, "": "", None: None})


def test_name_capitalization_splits_words_on_spaces_only(spark):
    cases = {
        "ÑU-SOL s.a.s.": "Nu-sol S.a.s.",
        "ana-LUCÍA o'NEIL": "Ana-lucia O'neil",
        "  dos  espacios ": "  Dos  Espacios ",
        "con\tTAB": "Con\ttab",
        "über ÇA": "Über Ça",
        None: None,
    }
    assert_evaluates_to(spark, text.tidy_name, cases)


def test_words_extracts_sequences_of_letters_and_combining_marks(spark):
    tokens = evaluate_column_function(
        spark, lambda c: text.words(c, 4), ["Pago2PAGO café, el año-güero"]
    )
    assert tokens == [["pago", "café", "güero"]]


def test_parse_number_matches_number_words_case_insensitively(any_mode):
    assert len(numbers.NUMBER_WORDS) == 47
    sample_words = {
        "cero": 0,
        "quince": 15,
        "veintinueve": 29,
        "setenta": 70,
        "quinientos": 500,
        "mil": 1000,
    }
    assert sample_words.items() <= numbers.NUMBER_WORDS.items()
    cases = {word.upper(): value for word, value in numbers.NUMBER_WORDS.items()}
    invalid_cases = dict.fromkeys(
        ["dieciseis", " dos", "treinta y uno", "ciento", "doscientas"]
    )
    assert_evaluates_to(any_mode, numbers.parse_number, {**cases, **invalid_cases})


def test_parse_number_handles_numeric_strings(any_mode):
    valid_cases = {
        "1,5": 1.5,
        "1,000": 1,
        " 12.5\t": 12.5,
        "\xa07": 7,
        "1e3": 1000,
        ".5": 0.5,
        "-5.": -5,
    }
    invalid_cases = dict.fromkeys(
        ["1.234,56", "12f", "1d", "0x1p3", "NaN", "inf", "1_0", "", ".", "1 0", None]
    )
    assert_evaluates_to(
        any_mode,
        numbers.parse_number,
        {**valid_cases, **invalid_cases, "1e999": float("inf")},
    )


@fast_hypothesis_settings
@given(st.lists(st.text("0123456789.,+-eE \t", max_size=7), min_size=150, max_size=150))
def test_parse_number_matches_python_float(spark, inputs):
    def parse_with_python(value):
        try:
            return float(value.replace(",", "."))
        except ValueError:
            return None

    assert evaluate_column_function(spark, numbers.parse_number, inputs) == list(
        map(parse_with_python, inputs)
    )


def test_parse_decimal_rounds_half_up_without_float_error(any_mode):
    inputs = [
        "1,005",
        "-2.675",
        "0.004999",
        "123456789012.345",
        "5e-3",
        "1e-99999",
        "0e99",
    ]
    expected = [
        Decimal(s.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for s in inputs
    ]
    cases = {**dict(zip(inputs, expected)), "mil": 1000, "1e30": None, "nada": None}
    assert_evaluates_to(
        any_mode, lambda c: numbers.parse_decimal(c, "decimal(18,2)"), cases
    )


def test_parse_id_accepts_only_plain_64_bit_integers(any_mode):
    invalid_cases = dict.fromkeys(
        [" 1", "1 ", "1.0", "TX-1", "٣", "", "9223372036854775808", "1\n"]
    )
    assert_evaluates_to(
        any_mode,
        numbers.parse_id,
        {"+07": 7, "-9223372036854775808": -(2**63), **invalid_cases},
    )


def test_parse_date_accepts_iso_dates_and_ignores_time_and_offset(any_mode):
    may_7_inputs = [
        "2024-05-07",
        " 2024-5-7 ",
        "2024-05-07 23:59:59",
        "2024-05-07T23:00-05:00",
        "2024-05-07 x",
    ]
    invalid_inputs = [
        "07/05/2024",
        "2024-02-30",
        "20240507",
        "2024-05-07x",
        "2024-05 1",
        "+2024",
        "0000",
        "",
    ]
    cases = {"2024": date(2024, 1, 1), "2024-5": date(2024, 5, 1), None: None}
    cases |= dict.fromkeys(may_7_inputs, date(2024, 5, 7)) | dict.fromkeys(
        invalid_inputs
    )
    assert_evaluates_to(any_mode, dates.parse_date, cases)


def test_email_validation_requires_full_match_without_trimming(spark):
    # These addresses are fictitious.
    valid = ["user@example.com", "user.name+x@domain.co", "A..B@x..CO"]
    invalid = [
        "user@",
        "@x.com",
        "a@.c",
        "a@x.c",
        " a@x.co",
        "a@x.co\n",
        "josé@x.co",
        "a@x.co, b@x.co",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_evaluates_to(spark, contacts.is_valid_email, cases)


def test_strip_phone_prefix_drops_first_two_of_twelve_characters(spark):
    cases = {
        "573001234567": "3001234567",
        "⚡x3001234567": "3001234567",
        "+573001234567": "+573001234567",
    }
    assert_evaluates_to(spark, contacts.strip_phone_prefix, cases)


@fast_hypothesis_settings
@given(
    st.sampled_from(";|\t."),
    st.lists(
        st.lists(st.text('a;|\t."\\ ', max_size=4), min_size=1, max_size=5), min_size=40
    ),
)
def test_split_fields_round_trips_quoted_fields(spark, separator, records):
    def quote_field(field):
        if separator in field or '"' in field:
            return '"' + re.sub(r'(["\\])', r"\\\1", field) + '"'
        return field

    lines = [separator.join(map(quote_field, record)) for record in records]
    assert (
        evaluate_column_function(
            spark, lambda c: delimited.split_fields(c, separator), lines
        )
        == records
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '1;"' + 'a\\";' * 50_000 + '";'
    assert evaluate_column_function(
        spark, lambda c: delimited.split_fields(c, ";"), [line]
    ) == [["1", 'a";' * 50_000, ""]]


def test_infers_narrowest_field_type(spark):
    cases = {
        "-12": "integer",
        "99999999999999999999": "double",
        "1e5": "double",
        "1,5": "string",
        "2024-02-29": "date",
        "2023-02-29": "string",
        "2024-02-29T23:59:59.12+05:30": "timestamp",
        "2024-02-29 24:00:00": "string",
        "TRUE": "boolean",
        " 1": "string",
    }
    assert_evaluates_to(
        spark,
        lambda c: delimited.narrowest_type(delimited.compatible_type_mask(c)),
        cases,
    )


def test_month_index_is_continuous_across_years(spark):
    def months_since_dec_2023(column):
        return dates.month_index(column.cast("date")) - dates.month_index(
            lit(date(2023, 12, 31))
        )

    assert_evaluates_to(
        spark,
        months_since_dec_2023,
        {"2024-01-01": 1, "2023-12-01": 0, "2022-12-05": -12},
    )
