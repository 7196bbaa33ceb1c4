"""Boundary-value tests for column functions, with hand-computed expected results."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import array, col

from rosterline.functions import dates, numbers, text
from tests.rows import at
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected output."""

    def assert_cases(schema, expression, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = create_df(spark, schema, inputs).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_clean_text_trims_only_ascii_spaces(check):
    cases = {
        None: None,
        "": None,
        "  ": None,
        " a ": "a",
        " - ": None,
        "\ta\xa0": "\ta\xa0",
    }
    check("x string", text.clean_text("x", ["-"]), cases)


def test_truncation_and_length_checks_count_code_points(check):
    check(
        "x string",
        text.truncate_text("x", 2),
        {"𝔘é!": "𝔘é", " ab": " a", "": "", None: None},
    )
    check(
        "x string",
        text.null_unless_length("x", 2),
        {" 𝔘é ": "𝔘é", "abc": None, "a": None},
    )


def test_text_is_true_matches_only_true_ignoring_case(check):
    cases = {"TRUE": True, "tRuE": True, "true\n": False, "Y": False, None: False}
    check("x string", text.text_is_true("x"), cases)


def test_case_folding_affects_only_ascii_letters(check):
    check("x string", text.fold_ascii_case("x"), {"ÉLAN İ": "Élan İ"})


def test_list_membership_is_exact_and_never_null(check):
    cases = {"A_": True, "AB": False, "a_": False, "": True, None: False}
    check("x string", text.is_listed("x", ["A_", ""]), cases)
    check("x string", text.is_listed("x", []), {"A": False})
    check(
        "x string", text.split_list("x"), {" A, B C,,": ["A", "BC", "", ""], None: None}
    )


def test_unmapped_codes_use_default(check):
    check(
        "x string", text.map_codes("x", {"a": 1, "b": 2}, 9), {"b": 2, "c": 9, None: 9}
    )


def test_format_phone_requires_area_code_and_number(check):
    cases = {
        ("555", "0100"): "5550100",
        (None, "0100"): None,
        ("555", "0" * 30): "555" + "0" * 17,
    }
    check("a string, n string", text.format_phone("a", "n"), cases)


def test_carrier_names_split_from_the_right(check):
    cases = {
        "Acme_A123_M": ["Acme", "A123", "M"],
        "Alpha_B12": [None, "Alph", "B12"],
        "Acme": [None, None, "Acme"],
        "St. Ann_A1_M": [" Ann", "A1", "M"],
        "Acme Inc._A1_M": [None, "A1", "M"],
        "A.B.C_A1_M": [None, None, None],
        "": [None, None, None],
    }
    check("x string", array(*text.split_carrier("x")), cases)


def test_integers_are_parsed_leniently(check):
    cases = {
        " ": 0,
        " +12 ": 12,
        "-007": -7,
        "32767": 32767,
        "32768": None,
        "0" * 30 + "1": 1,
    }
    cases |= {"1.0": None, "1e2": None, "4\n": None, "+": None, "٣": None, None: None}
    check("x string", numbers.parse_integer("x", "smallint"), cases)


def test_only_listed_sentinel_dates_become_null(check):
    cases = {at("3000-01-01 05:00"): None, at("1800-01-01"): None, None: None}
    cases[at("2999-01-01")] = date(2999, 1, 1)
    check("x timestamp_ntz", dates.null_listed_dates("x"), cases)


def test_date_plausibility_check_compares_full_timestamp(check):
    cases = {at("1900-01-01"): date(1900, 1, 1), at("2100-01-01"): date(2100, 1, 1)}
    cases |= {at("2100-01-01 08:00"): None, at("1899-12-31 23:59"): None}
    check("x timestamp_ntz", dates.null_implausible_dates("x"), cases)


def test_ceil_to_date_rounds_up_after_midnight(check):
    cases = {
        at("2026-03-08"): date(2026, 3, 8),
        at("2026-03-08 00:00:00.000001"): date(2026, 3, 9),
    }
    check("x timestamp_ntz", dates.ceil_to_date("x"), cases | {None: None})


@pytest.mark.parametrize(
    ("count", "unit", "expected"),
    [
        (31, "DAY", date(2024, 2, 29)),
        (1, "MONTH", date(2024, 2, 29)),
        (2, "YEAR", date(2022, 3, 31)),
        (None, "MONTH", None),
        (5, "WEEK", date(2024, 3, 31)),
        (None, None, date(2024, 3, 31)),
    ],
)
def test_lookback_start(check, count, unit, expected):
    check(
        "x date",
        dates.lookback_start(col("x"), count, unit),
        {date(2024, 3, 31): expected},
    )


def test_elapsed_seconds_counts_second_boundaries_and_ignores_dst(check):
    cases = {
        (at("2026-01-01 00:00:10.9"), at("2026-01-01 00:00:11.1")): 1,
        (at("2026-01-01 00:00:10.1"), at("2026-01-01 00:00:10.9")): 0,
        (at("2026-03-08 01:00"), at("2026-03-08 04:00")): 3 * 3600,
        (at("1970-01-01 00:00:00.2"), at("1969-12-31 23:59:59.8")): -1,
        (datetime.min, None): None,
    }
    check("a timestamp_ntz, b timestamp_ntz", dates.elapsed_seconds("a", "b"), cases)


def test_month_starts_cross_year_boundaries():
    assert dates.month_start(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert dates.month_starts(date(2026, 12, 9), 2) == [
        date(2026, 12, 1),
        date(2027, 1, 1),
    ]


def test_ratios_are_exact_for_any_64_bit_counts(check):
    def compute_expected_ratio(numerator, denominator):
        if not denominator:
            return None
        with localcontext(prec=80):
            ratio = (Decimal(numerator) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        return ratio if abs(ratio) < 10**7 else None

    rng, factor = Random(3), 2 * 10**16
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 0),
        (1, None),
        (10**9, 1),
        (201 * factor - 1, 200 * factor),
    ]
    pairs += [
        (rng.getrandbits(64) - 2**63, rng.getrandbits(62) - 2**61) for _ in range(200)
    ]
    cases = {pair: compute_expected_ratio(*pair) for pair in pairs}
    check("n bigint, d bigint", numbers.safe_ratio("n", "d", 9, 2), cases)
