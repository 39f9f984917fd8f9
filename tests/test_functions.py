"""Edge-case tests for column expressions. The malformed values are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.frames import evaluate, create_df
from wardlake.functions import dates, labels, money, parsing, text


@pytest.fixture
def x(spark):
    return F.col("x")


def assert_expression_results(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, cases), strict=True))
        == cases
    )


def make_null_cases(*values):
    return dict.fromkeys([*values, "", " ", None])


def test_read_number_accepts_only_finite_decimals(spark, x):
    valid_cases = {
        "12.50": 12.5,
        " 7\t": 7.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
        "1e308": 1e308,
    }
    invalid_cases = make_null_cases(
        "NaN", "Infinity", "1e999", "-1e999", "1d", "0x1p3", "1,250.00", "$80", "."
    )
    assert_expression_results(
        spark, parsing.read_number(x), "string", valid_cases | invalid_cases
    )


def test_read_integer_accepts_only_32_bit_integers(spark, x):
    valid_cases = {"+17": 17, " 59 ": 59, "-2147483648": -(2**31), "007": 7}
    invalid_cases = make_null_cases("2147483648", "34.0", "12.7", "40 yrs", "1e1", "٤")
    assert_expression_results(
        spark, parsing.read_integer(x), "string", valid_cases | invalid_cases
    )


def test_read_id_accepts_only_unpadded_64_bit_integers(spark, x):
    valid_cases = {str(2**63 - 1): 2**63 - 1, "-7": -7}
    assert_expression_results(
        spark,
        parsing.read_id(x),
        "string",
        valid_cases | make_null_cases(" 7", "7\n", str(2**63)),
    )


def test_read_timestamp_rejects_invalid_and_malformed_values(spark, x):
    valid_cases = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    invalid_cases = make_null_cases(
        "2025-02-29 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00 ",
        "2025-03-01 10:00",
    )
    assert_expression_results(
        spark, parsing.read_timestamp(x), "string", valid_cases | invalid_cases
    )


def test_read_date_rejects_invalid_and_malformed_values(spark, x):
    invalid_cases = make_null_cases(
        "1981-02-29", "1980-1-1", " 1980-01-01", "0000-01-01"
    )
    assert_expression_results(
        spark,
        parsing.read_date(x),
        "string",
        {"1980-02-29": date(1980, 2, 29)} | invalid_cases,
    )


def test_parse_or_cast_nulls_only_non_finite_typed_values(spark, x):
    cast_expr = parsing.parse_or_cast(x, "float", "double")
    assert evaluate(spark, cast_expr, "float", [1.5, math.nan, -math.inf]) == [
        1.5,
        None,
        None,
    ]


def test_title_label_trims_and_splits_words_on_spaces_only(spark, x):
    cases = {
        "  eye  CARE ": "Eye  Care",
        "EAR-NOSE-THROAT": "Ear-nose-throat",
        "WOMEN'S health": "Women's Health",
        "\teye\tCARE": "\teye\tcare",
        "éVR ñu": "Évr Ñu",
        " ": "",
        None: None,
    }
    assert_expression_results(spark, text.title_label(x), "string", cases)


def test_header_normalization_matches_in_python_and_spark(spark, x):
    cases = {
        "Wait time (mins)": "wait_time_mins",
        " doctor-id ": "doctor_id",
        "Größe": "gr_e",
    }
    assert_expression_results(spark, text.standard_name(x), "string", cases)
    assert {header: text.column_name(header) for header in cases} == cases


def test_time_of_day_labels(spark, x):
    hourly_labels = (
        ["Night"] * 6
        + ["Morning"] * 6
        + ["Afternoon"] * 5
        + ["Evening"] * 4
        + ["Night"] * 3
    )
    assert_expression_results(
        spark,
        labels.time_of_day(x),
        "int",
        dict(enumerate(hourly_labels)) | {None: "Night"},
    )


def test_age_groups(spark, x):
    cases = {
        -1: "Child",
        17: "Child",
        18: "Adult",
        59: "Adult",
        60: "Senior",
        None: "Senior",
    }
    assert_expression_results(spark, labels.age_group(x), "int", cases)


@pytest.mark.parametrize("label", [labels.time_of_day, labels.age_group])
def test_null_label_is_configurable(spark, x, label):
    null_label, non_null_label = evaluate(
        spark, label(x, unknown="Unknown"), "int", [None, 23]
    )
    assert null_label == "Unknown" != non_null_label


def test_revenue_tiers(spark, x):
    assert_expression_results(
        spark,
        labels.revenue_tier(x),
        "int",
        {3: "Gold", 4: "Silver", 10: "Silver", 11: "Bronze"},
    )


def test_trend_is_same_when_previous_value_is_null(spark, x):
    cases = {4: "Up", 5: "Same", 6: "Down", None: "Same"}
    assert_expression_results(spark, labels.trend_label(F.lit(5), x), "int", cases)


def test_sum_and_mean_use_decimal_arithmetic(spark, x):
    # As doubles, these add up to just below 3.015 and would be rounded down.
    amounts_df = create_df(spark, "x double", [(1.005,)] * 3 + [(None,)])
    totals = amounts_df.agg(money.rounded_sum(x), money.rounded_mean(x)).first()
    assert tuple(totals) == (3.02, 1.01)


@pytest.mark.parametrize("large", [float("9" * 15), 1e16, float("9" * 20), 1e21, 1e300])
def test_sum_and_mean_preserve_precision_with_large_amounts(spark, x, large):
    amounts_df = create_df(spark, "x double", [(large,), (0.03,), (-large,)])
    assert tuple(
        amounts_df.agg(money.rounded_sum(x), money.rounded_mean(x)).first()
    ) == (0.03, 0.01)


def test_mean_is_finite_when_sum_overflows(spark, x):
    assert (
        create_df(spark, "x double", [(1e308,)] * 2)
        .agg(money.rounded_mean(x))
        .first()[0]
        == 1e308
    )


def test_empty_input_has_zero_sum_and_null_mean(spark, x):
    totals = (
        create_df(spark, "x double", [])
        .agg(money.rounded_sum(x), money.rounded_mean(x))
        .first()
    )
    assert tuple(totals) == (0, None)


def test_ratio_avoids_double_rounding_with_large_counts(spark, x):
    randrange = random.Random(0).randrange
    cases = [(randrange(-(10**9), 10**9), randrange(1, 500)) for _ in range(200)]
    cases += [(5 * 10**11 + offset, 10**12) for offset in (-1, 0, 1)]
    df = create_df(
        spark,
        "x decimal(38,10), n long",
        [(Decimal(cents) / 100, n) for cents, n in cases],
    )
    actual = [
        row[0] * 100 for row in df.select(money.rounded_ratio(x, F.col("n"))).collect()
    ]
    expected = [
        math.copysign(int(abs(Fraction(cents, n)) + Fraction(1, 2)), cents)
        for cents, n in cases
    ]
    assert actual == expected


def test_seconds_between_ignores_session_time_zone_dst(spark, x):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    elapsed_seconds = dates.seconds_between(
        dates.timestamp_ntz_literal(date(2025, 3, 9)), x
    )
    assert evaluate(
        session, elapsed_seconds, "timestamp_ntz", [datetime(2025, 3, 10)]
    ) == [86_400]


def test_year_month_returns_zero_for_null(spark, x):
    assert_expression_results(
        spark, dates.year_month(x), "date", {date(2025, 12, 31): 202512, None: 0}
    )
