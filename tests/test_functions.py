from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR,
    DateRange,
    age_on,
    date_key,
    in_months,
    date_from_key,
    lead_times,
)
from starmart.functions.measures import gross_margin, integer_average, percent, ratio
from starmart.functions.parsing import strict_cast
from starmart.functions.text import (
    clean_text,
    full_name,
    normalize_key,
    standardize_gender,
    standardize_marital,
)
from starmart.plans.dimensions import build_date_spine, dim_time
from starmart.reports.standard import summarize_deliveries
from starmart.schema import MONEY_TYPE
from starmart.session import create_literal_df
from tests.support import collect_tuples


def assert_expression_results(spark, schema, expression, cases):
    """Assert that ``expression`` returns the expected value for each ``(*inputs, expected)`` case."""
    df = create_literal_df(spark, [case[:-1] for case in cases], schema)
    assert collect_tuples(df.select("*", expression.alias("result"))) == cases


def test_clean_text_trims_only_ascii_spaces(spark):
    cases = [(" a b ", "a b"), ("\ta ", "\ta "), ("  ", None), ("", None), (None, None)]
    assert_expression_results(spark, "text string", clean_text("text"), cases)


def test_normalize_key_uppercases_and_preserves_accents(spark):
    assert_expression_results(
        spark, "key string", normalize_key("key"), [(" ké-1 ", "KÉ-1"), (" ", None)]
    )


def test_gender_and_marital_codes_are_standardized(spark):
    gender_cases = [
        (" m", "Male"),
        ("FEMALE ", "Female"),
        ("x", None),
        ("", None),
        (None, None),
    ]
    assert_expression_results(
        spark, "code string", standardize_gender("code"), gender_cases
    )
    assert_expression_results(
        spark,
        "code string",
        standardize_marital("code"),
        [("m", "Married"), ("single", "Single"), ("D", None)],
    )


def test_full_name_is_null_if_either_part_is_null(spark):
    cases = [("Ana", "Vale", "Ana Vale"), (None, "Vale", None), ("Ana", None, None)]
    assert_expression_results(
        spark, "first string, last string", full_name("first", "last"), cases
    )


def test_in_months_includes_first_and_last_day(spark):
    inside = [date(2023, 12, 1), date(2024, 1, 31), date(2024, 2, 29), date(2024, 4, 1)]
    outside = [
        date(2023, 11, 30),
        date(2024, 3, 1),
        date(2024, 3, 31),
        date(2024, 5, 1),
        None,
    ]
    cases = [(day, day in inside) for day in inside + outside]
    assert_expression_results(
        spark, "day date", in_months("day", [202404, 202312, 202402, 202401]), cases
    )
    assert_expression_results(
        spark, "day date", in_months("day", []), [(day, False) for day, _ in cases]
    )


def test_default_calendar_has_one_row_per_day(spark):
    summary_df = dim_time(spark).agg(
        F.count("*"),
        F.count_distinct("date_id"),
        F.min("full_date"),
        F.max("full_date"),
    )
    assert collect_tuples(summary_df) == [(8401, 8401, CALENDAR.first, CALENDAR.last)]


def test_weeks_start_on_sunday_and_reset_each_year(spark):
    expected = [
        (20001231, 4, 1, "Sunday", "December", 54),
        (20030101, 1, 4, "Wednesday", "January", 1),
        (20030104, 1, 7, "Saturday", "January", 1),
        (20030105, 1, 1, "Sunday", "January", 2),
        (20050101, 1, 7, "Saturday", "January", 1),
        (20120229, 1, 4, "Wednesday", "February", 9),
        (20121231, 4, 2, "Monday", "December", 53),
    ]
    calendar_df = dim_time(spark, DateRange.parse("2000-01-01..2012-12-31"))
    filtered_df = calendar_df.filter(
        F.col("date_id").isin([row[0] for row in expected])
    )
    columns = [
        "date_id",
        "quarter",
        "day_of_week",
        "day_name",
        "month_name",
        "week_of_year",
    ]
    assert collect_tuples(filtered_df.select(*columns)) == expected


def test_date_spine_always_includes_start_date(spark):
    assert collect_tuples(
        build_date_spine(spark, date(2024, 3, 1), date(2024, 2, 1))
    ) == [(date(2024, 3, 1),)]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DateRange.parse("2024-03-01..2024-02-01")


def test_date_range_includes_bounds_and_excludes_null(spark):
    cases = [
        (CALENDAR.first, True),
        (CALENDAR.last, True),
        (date(2026, 1, 1), False),
        (None, False),
    ]
    assert_expression_results(spark, "day date", CALENDAR.holds("day"), cases)


def test_date_keys_round_trip(spark):
    cases = [(date(2024, 2, 29), 20240229), (date(1, 1, 1), 10101), (None, None)]
    assert_expression_results(spark, "day date", date_key("day"), cases)
    assert_expression_results(
        spark, "key int", date_from_key("key"), [case[::-1] for case in cases]
    )


def test_lead_times_are_signed(spark):
    lead_time_columns = lead_times("ordered", "shipped", "due")
    case = (date(2024, 3, 1), date(2024, 2, 28), date(2024, 3, 8), [-2, 7])
    assert_expression_results(
        spark,
        "ordered date, shipped date, due date",
        F.array(*lead_time_columns.values()),
        [case],
    )


def test_age_increments_on_birthday(spark):
    birth_date = date(2000, 2, 29)
    cases = [
        (date(2023, 2, 28), birth_date, 22),
        (date(2023, 3, 1), birth_date, 23),
        (date(2000, 2, 28), birth_date, -1),
    ]
    assert_expression_results(
        spark, "day date, born date", age_on("day", "born"), cases
    )


def test_gross_margin_is_null_when_cost_is_null(spark):
    cases = [
        (Decimal("50.00"), Decimal("10.25"), 2, Decimal("29.50")),
        (Decimal("5.00"), Decimal("8.00"), 1, Decimal("-3.00")),
        (Decimal("9.00"), None, 1, None),
    ]
    assert_expression_results(
        spark,
        f"sales_amount {MONEY_TYPE}, unit_cost {MONEY_TYPE}, quantity int",
        gross_margin(),
        cases,
    )


def test_integer_average_truncates_toward_zero(spark):
    average = integer_average(F.col("total"), F.col("count"))
    assert_expression_results(
        spark,
        "total bigint, count bigint",
        average,
        [(3, 2, 1), (-3, 2, -1), (None, 0, None)],
    )


def test_percent_rounds_half_up_and_stays_exact_for_large_counts(spark):
    raw_cases = [
        (23, 160, "14.38"),
        (1, 32, "3.13"),
        (0, 7, "0"),
        (7, 7, "100"),
        (10**17 - 1, 32 * 10**17, "3.12"),
    ]
    cases = [(part, whole, Decimal(expected)) for part, whole, expected in raw_cases]
    assert_expression_results(
        spark,
        "part bigint, whole bigint",
        percent(F.col("part"), F.col("whole")),
        cases,
    )


def test_ratio_is_null_for_zero_divisor(spark):
    assert_expression_results(
        spark,
        "a int, b int",
        ratio(F.col("a"), F.col("b")),
        [(1, 4, 0.25), (1, 0, None), (1, None, None)],
    )


def test_null_lead_times_are_excluded_from_averages_and_count_as_late(spark):
    lines = [("A", 3, 3), ("A", 3, 3), ("B", 8, 4), ("C", None, 5)]
    schema = "category string, region string, year int, order_id string, days_to_ship int, days_to_due int"
    report_df = summarize_deliveries(
        create_literal_df(spark, [("c", "r", 2024, *line) for line in lines], schema)
    )
    assert collect_tuples(report_df) == [("c", "r", 2024, 3, 4, 3, Decimal("50.00"))]


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "int",
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", " 1", "1.0", "1\n", "١", ""],
        ),
        (
            MONEY_TYPE,
            {"-0.5": Decimal("-0.50"), "12": Decimal(12)},
            ["1.234", "1.", ".5", "1e3", "1" + "0" * 16],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-01-01", "2024-1-01", "2024-01-01T"],
        ),
        ("string", {" ": " "}, [""]),
    ],
)
def test_strict_cast_returns_null_for_invalid_input(spark, data_type, valid, invalid):
    cases = [*valid.items(), *((text, None) for text in invalid)]
    assert_expression_results(
        spark, "text string", strict_cast(F.col("text"), data_type), cases
    )
