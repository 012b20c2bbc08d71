import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from duebook import settings
from duebook.functions import categories, dates, display, money, pseudonyms, text
from duebook.schemas import MONEY_TYPE
from tests.support import SALT, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts the result of an expression over columns a, b and c for each input."""

    def assert_expression(expression, data_type, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        schema = {"n": "int", **dict.fromkeys("abc"[: len(inputs[0])], data_type)}
        df = make_df(spark, schema, [(n, *values) for n, values in enumerate(inputs)])
        results = [result for _, result in sorted(df.select("n", expression).collect())]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    cases = {" a b\t": "a b", "\xa0\N{EM SPACE}ñ\n": "ñ", "\t": "", None: None}
    non_whitespace = "\N{ZERO WIDTH SPACE}a"
    check(text.strip("a"), "string", cases | {non_whitespace: non_whitespace})


def test_is_blank_never_returns_null(check):
    check(
        text.is_blank("a"), "string", {None: True, "": True, "\xa0": True, "0": False}
    )


def test_comma_separated_codes_are_trimmed_of_spaces_only(check):
    cases = {"a, b ,c": "b", "a,\tb": "\tb", "a, ": None, "a": None, None: None}
    check(text.code_at_position("a", 2), "string", cases)
    check(text.split_codes("a"), "string", {" a , ,b,": ["a", "", "b", ""]})


def test_code_normalization_ignores_case_and_punctuation(check):
    check(text.normalize_code("a"), "string", {" ct-21/ñ7 ": "CT217", "--": None})
    check(text.strip_leading_zeros("a"), "string", {"00100": "100", "000": None})


def test_parse_date_accepts_iso_and_day_first_formats(check):
    inputs = [
        "2025-03-04",
        "04/03/2025",
        "\xa02025-03-04\n",
        "2025-03-04T9",
        "2025-03-04 x\ny",
    ]
    check(dates.parse_date("a"), "string", dict.fromkeys(inputs, date(2025, 3, 4)))


def test_parse_date_returns_null_for_invalid_input(check):
    nonexistent = ["2025-02-29", "31/04/2025", "0000-01-01", "00/00/0000"]
    malformed = [
        "2025-3-4",
        "4/3/2025",
        "2025",
        "2025-03-041",
        "04/03/2025 9:00",
        "２０２５-03-04",
    ]
    check(
        dates.parse_date("a"),
        "string",
        dict.fromkeys([*nonexistent, *malformed, "", None]),
    )


def test_parse_date_accepts_additional_formats(check):
    cases = {
        "04.03.2025": date(2025, 3, 4),
        "2025-03-05": date(2025, 3, 5),
        "soon": None,
    }
    check(dates.parse_date("a", ["dd.MM.yyyy"]), "string", cases)


def test_timestamps_use_utc_regardless_of_session_time_zone(check):
    cases = {
        "2025-12-30T00:00": date(2025, 12, 30),
        "1969-12-31T23:59:59.9": date(1969, 12, 31),
    }
    check(dates.to_utc_date("a"), "timestamp", cases)
    cases = {"2025-12-29T23:59:59.999999": True, "2025-12-30T00:00": False}
    check(dates.is_on_or_before("a", date(2025, 12, 29)), "timestamp", cases)
    check(
        display.show_utc("a"),
        "timestamp",
        {"2025-12-30T02:00:00.9": "2025-12-30T02:00:00Z"},
    )


def test_days_overdue_clamps_at_zero_and_propagates_null(check):
    cases = {"2025-01-01": 9, "2025-01-10": 0, "2025-02-01": 0, None: None}
    check(dates.days_overdue("a", lit(date(2025, 1, 10))), "date", cases)


def test_month_ends():
    assert dates.month_end(date(2024, 8, 30), -6) == date(2024, 2, 29)
    assert dates.last_month_end(date(2025, 12, 30)) == date(2025, 11, 30)
    assert dates.last_month_end(date(2025, 12, 31)) == date(2025, 12, 31)


def test_parse_amount_rounds_half_away_from_zero(check):
    cases = {
        " 2.345\t": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "0" * 50 + "7": Decimal(7),
    }
    check(money.parse_amount("a"), "string", cases)


def test_parse_amount_returns_null_for_invalid_input(check):
    inputs = [
        "1,000.00",
        "S/ 5",
        "1e3",
        ".5",
        "5.",
        "+1",
        "9" * 17,
        "9" * 16 + ".995",
        "",
        None,
    ]
    check(money.parse_amount("a"), "string", dict.fromkeys(inputs))


def test_prorate_is_exact_and_truncates_toward_zero(check):
    max_amount = "9" * 16 + ".99"
    cases = {
        (100, 2, 3): Decimal("66.66"),
        (-100, 2, 3): Decimal("-66.66"),
        (100, 1, 0): 0,
        (100, None, 3): 0,
        (max_amount, max_amount, max_amount): Decimal(max_amount),
    }
    check(money.prorate("a", "b", "c"), MONEY_TYPE, cases)


def test_debt_equal_to_threshold_gets_lower_priority(check):
    cases = {
        0: "sin_deuda",
        0.01: "baja",
        5000: "baja",
        5000.01: "media",
        20000: "media",
    }
    check(
        categories.collection_priority("a"),
        MONEY_TYPE,
        cases | {20000.01: "alta", None: None},
    )


def test_arrears_bucket_upper_bounds_are_inclusive(check):
    cases = {
        -5: "vigente",
        0: "vigente",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        90: "61-90",
    }
    check(categories.arrears_bucket(col("a")), "int", cases | {91: "91+", None: None})


def test_warehouse_and_export_item_codes_use_different_mappings(check):
    cases = {
        "estacionamiento": "EST",
        " Estacionamiento": "DEP",
        "depósito": "DEP",
        None: "DEP",
    }
    check(categories.warehouse_item_code("a"), "string", cases)
    cases = {
        " Estacionamiento": "EST",
        "DEPÓSITO": "DEP",
        "estacionamiento doble": "DEPTO",
    }
    check(categories.export_item_code("a"), "string", cases | {None: "DEPTO"})


def test_format_money_adds_thousands_separators(check):
    cases = {
        -1234.5: "-1,234.50",
        0: "0.00",
        "9007199254740993.01": "9,007,199,254,740,993.01",
    }
    check(display.format_money("a"), MONEY_TYPE, cases)


def test_format_percent_rounds_half_to_even(check):
    cases = {
        (15, 10000): "0.2%",
        (25, 10000): "0.2%",
        (25.01, 10000): "0.3%",
        (-1, 10000): "0.0%",
        (-1, 3): "-33.3%",
        (1020.5, 100): "1,020.5%",
        (5, 0): "0.0%",
    }
    check(display.format_percent("a", "b"), MONEY_TYPE, cases)


def test_pseudonyms_are_salted_sha256(spark, check):
    def expected_hash(value):
        return hashlib.sha256(f"{SALT}|{value or ''}".encode()).hexdigest()[:24]

    # The identity number and the name are synthetic test data.
    cases = {
        value: expected_hash(value)
        for value in ("00123456", "Niño Ejemplo", " C-1", "", None)
    }
    check(pseudonyms.pseudonymize("a", pseudonyms.salt_column(spark)), "string", cases)


def test_run_date_precedence_is_argument_then_env_var_then_today(monkeypatch):
    assert settings.resolve_run_date(date(2020, 1, 1)) == date(2020, 1, 1)
    assert settings.resolve_run_date() == date(2025, 12, 30)
    monkeypatch.delenv(settings.RUN_DATE_ENV_VAR)
    assert abs((settings.resolve_run_date() - date.today()).days) <= 1
