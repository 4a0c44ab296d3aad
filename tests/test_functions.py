"""Test the column functions against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from millrace.functions import dates, numbers, series, text, units

TODAY = date(2026, 1, 23)


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over the given values in column ``x``."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_clean_text_trims_only_leading_and_trailing_whitespace(apply):
    values = ["\N{NO-BREAK SPACE}\t a  b\r\n", None, " ", "à"]
    assert apply(text.clean_text("x"), values) == ["a  b", "", "", "à"]
    assert apply(text.clean_text(F.col("x")), values) == ["a  b", "", "", "à"]


def test_clean_code_strips_one_float_suffix_and_preserves_leading_zeros(apply):
    values = [" 9223.0 ", "00310", None, "1.0.0", "1.00"]
    assert apply(text.clean_code("x"), values) == ["9223", "00310", "", "1.0", "1.00"]


def test_split_fields_pads_missing_fields_and_optionally_keeps_remainder(apply):
    values = ["1 - A - B", "alone"]
    without_remainder = F.array(*text.split_fields("x", " - ", ["a", "b"]).values())
    with_remainder = F.array(
        *text.split_fields("x", " - ", ["a", "b"], keep_rest=True).values()
    )
    assert apply(without_remainder, values) == [["1", "A"], ["alone", ""]]
    assert apply(with_remainder, values) == [["1", "A - B"], ["alone", ""]]


def test_number_parsing_accepts_only_plain_decimal_notation(apply):
    parsed = apply(numbers.parse_number("x"), [" 1,200.5 ", "-0.00005", "+7", "9" * 15])
    assert parsed == [Decimal("1200.5"), Decimal("-0.0001"), 7, 10**15 - 1]
    invalid_values = ["n/a", "", None, "1e3", ".5", "5.", "1 0", "٣", "9" * 16]
    assert apply(numbers.parse_number("x"), invalid_values) == [None] * len(
        invalid_values
    )
    assert apply(numbers.parse_whole_number("x"), ["2,025.0", "1.5"]) == [2025, None]


def test_units_to_cover_rounds_up_on_any_remainder(apply):
    shortfalls = [
        Decimal(value)
        for value in ["-1", "0", "0.0000000001", "0.3", "0.3000000001", "0.2999999999"]
    ]
    unit_size = numbers.decimal_literal(0.1).cast(numbers.QUANTITY_TYPE)
    units_to_reach = numbers.units_to_cover(F.col("x"), unit_size)
    units_to_exceed = numbers.units_to_cover(F.col("x"), unit_size, exceed=True)
    assert apply(units_to_reach, shortfalls, "decimal(37,10)") == [0, 0, 1, 3, 4, 3]
    assert apply(units_to_exceed, shortfalls, "decimal(37,10)") == [0, 1, 1, 4, 4, 3]


def test_exact_product_and_yarn_weights_preserve_precision(apply):
    value = Decimal("1234.5679")
    assert apply(numbers.exact_product("x", "x"), [value], numbers.TOTAL_TYPE) == [
        value * value
    ]
    parts_expr = units.percent_of_parts(units.yarn_parts("x", "x", waste_pct=3.33), "x")
    expected_lbs = Fraction(value) ** 3 / 12 * Fraction("1.0333") / 100
    assert (
        Fraction(apply(parts_expr, [value], numbers.TOTAL_TYPE)[0])
        == expected_lbs * units.PARTS_PER_POUND
    )


def test_carpet_unit_conversions(apply):
    assert apply(units.linear_feet("x"), [100], "int") == [75]
    assert apply(units.carpet_pounds("x", "24"), [300], "int") == [600.0]
    assert apply(units.whole_square_yards("x"), [647, 648, -648], "int") == [0, 1, -1]


def test_converts_day_serials_to_dates(apply):
    serials = [45679, 1, 0, 100000, None]
    assert apply(dates.serial_to_date("x"), serials, "int") == [
        TODAY,
        date(1901, 1, 1),
        None,
        None,
        None,
    ]
    assert apply(dates.planner_serial_to_date("x"), [45679], "int") == [
        date(2026, 1, 24)
    ]


def test_weeks_until_due_and_plan_week_bucket_dates_differently(apply):
    due_dates = [
        date(2026, 1, 10),
        date(2026, 1, 24),
        date(2026, 1, 25),
        date(2026, 2, 1),
    ]
    due_dates += [date(2026, 2, 13), date(2026, 12, 31), None]
    assert apply(dates.weeks_until_due("x", TODAY), due_dates, "date") == [
        1,
        1,
        1,
        2,
        3,
        49,
        1,
    ]
    assert apply(dates.plan_week("x", TODAY), due_dates, "date") == [
        1,
        1,
        2,
        3,
        4,
        20,
        1,
    ]


def test_week_starts_on_sunday():
    assert (
        dates.get_week_start_date(date(2026, 1, 18))
        == dates.get_week_start_date(TODAY)
        == date(2026, 1, 18)
    )


def test_calendar_weeks_restart_on_new_years_day(apply):
    days = [date(2025, 12, 31), date(2026, 1, 1), date(2026, 1, 3), date(2026, 1, 4)]
    assert apply(dates.week_of_year("x"), days, "date") == [53, 1, 1, 2]


def test_parses_mmddyy_and_yyyymmdd_dates(apply):
    mmddyy_dates = apply(
        dates.parse_mmddyy("x"), ["10529", "123130", "22925", "1010250", "", "x"]
    )
    assert mmddyy_dates == [
        date(2029, 1, 5),
        date(1930, 12, 31),
        None,
        None,
        None,
        None,
    ]
    yyyymmdd_dates = apply(
        dates.parse_yyyymmdd("x"), ["20240229", "20250229", "18991231", "2025011"]
    )
    assert yyyymmdd_dates == [date(2024, 2, 29), None, None, None]


def test_hhmmss_conversion_ignores_daylight_saving(apply):
    dst_start_serial = dates.date_to_serial(date(2025, 3, 9))
    timestamp_expr = dates.seconds_to_timestamp(
        dates.serial_to_seconds(str(dst_start_serial), "x")
    )
    timestamps = apply(timestamp_expr, [404, 23000, 240000, 6000, 60, -1, None], "int")
    assert timestamps == [
        datetime(2025, 3, 9, 0, 4, 4),
        datetime(2025, 3, 9, 2, 30),
        *[None] * 5,
    ]


def test_scan_left_returns_all_accumulator_values(apply):
    scan_expr = series.scan_left("x", F.lit(10), lambda acc, value: acc - value)
    assert apply(scan_expr, [[1, 2, 3], []], "array<int>") == [[10, 9, 7, 4], [10]]
