from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    correlation,
    exact_difference,
    growth_rate,
    safe_divide,
    slope,
)
from martwright.functions.conversions import LogicalType, lenient_sql, strict_sql
from martwright.functions.dates import elapsed_days, utc_date
from martwright.functions.geography import great_circle_km
from martwright.operators.frames import create_literal_df
from tests.support import collect_sorted_rows, parse_utc

VALID_INPUTS = {
    LogicalType.TIMESTAMP: {
        "2023-04-20 16:33:55": parse_utc("2023-04-20 16:33:55"),
        "2023-04-20T16:33:55.25": parse_utc("2023-04-20 16:33:55.250"),
        " 2023-04-20 16:33:55 ": parse_utc("2023-04-20 16:33:55"),
        "\t2024-02-29 ": parse_utc("2024-02-29 00:00"),
        "1969-12-31": parse_utc("1969-12-31 00:00"),
        # This time falls in a daylight saving gap in the session time zone.
        "2023-03-12 02:30:00": parse_utc("2023-03-12 02:30"),
    },
    LogicalType.WHOLE: {
        "40.0": 40,
        "2.5": 3,
        "-2.5": -3,
        " +007 ": 7,
        "0.49999999999999999999": 0,
        "9223372036854775807": 2**63 - 1,
    },
    LogicalType.MONEY: {
        "129.9": Decimal("129.90"),
        "-0.0000000005": Decimal("-0.000000001"),
        "9999999999999999999.999999999": Decimal("9999999999999999999.999999999"),
    },
}
INVALID_INPUTS = {
    LogicalType.TIMESTAMP: [
        "",
        "2023",
        "16:33:55",
        "2023-02-29",
        "2023-04-20 24:00:00",
        "20/04/2023",
    ],
    LogicalType.WHOLE: ["", " ", "four", "1,5", "NaN", "9223372036854775808"],
    LogicalType.MONEY: ["", "$ 12,50", "Infinity", "1 000", "10000000000000000000"],
}


def make_text_df(spark, values):
    return create_literal_df(spark, [[value] for value in values], "text string")


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_strict_conversion_parses_valid_inputs_and_preserves_null(spark, kind):
    expected = {**VALID_INPUTS[kind], None: None}
    converted_df = make_text_df(spark, expected).selectExpr(
        "text", f"{strict_sql('text', kind)} AS value"
    )
    assert dict(collect_sorted_rows(converted_df)) == expected


@pytest.mark.parametrize("kind", INVALID_INPUTS)
def test_lenient_conversion_returns_null_for_invalid_inputs(spark, kind):
    converted_df = make_text_df(spark, INVALID_INPUTS[kind]).filter(
        f"{lenient_sql('text', kind)} IS NOT NULL"
    )
    assert collect_sorted_rows(converted_df) == []


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", INVALID_INPUTS)
def test_strict_conversion_raises_regardless_of_ansi_mode(spark, set_conf, kind, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        PySparkException, match=rf"cannot convert text to {kind}: \[soon\]"
    ):
        make_text_df(spark, ["soon"]).selectExpr(strict_sql("text", kind)).collect()


def test_elapsed_days_truncate_and_dates_use_utc(spark):
    start = parse_utc("2018-01-02 01:00")
    expected = {
        parse_utc("2018-01-03 00:59:59"): 0,
        parse_utc("2018-01-03 01:00"): 1,
        parse_utc("2018-01-01 01:00:01"): 0,
        parse_utc("2017-12-31 23:00"): -1,
        None: None,
    }
    intervals_df = create_literal_df(
        spark, [(start, end) for end in expected], "a timestamp, b timestamp"
    )
    assert (
        dict(collect_sorted_rows(intervals_df.select("b", elapsed_days("a", "b"))))
        == expected
    )
    assert intervals_df.select(utc_date("a")).first()[0] == date(2018, 1, 2)


def test_decimal_difference_preserves_scale_and_division_by_zero_returns_null(spark):
    row = (Decimal("5.000000002"), Decimal("0.000000001"), 0)
    amounts_df = create_literal_df(
        spark, [row], "a decimal(38, 9), b decimal(38, 9), zero int"
    )
    result_df = amounts_df.select(
        exact_difference("a", "b"), safe_divide("a", "zero"), growth_rate("a", "zero")
    )
    assert collect_sorted_rows(result_df) == [(Decimal("5.000000001"), None, None)]


def test_correlation_and_slope_handle_constant_columns(spark):
    points_df = create_literal_df(
        spark, [(1, 5, 0.1), (2, 3, 0.1), (3, 1, 0.1)], "x int, y int, c double"
    )
    column_pairs = [("x", "y"), ("x", "c"), ("c", "y")]
    result_df = points_df.agg(
        F.array(*(f(*pair) for f in (correlation, slope) for pair in column_pairs))
    )
    assert result_df.first()[0] == pytest.approx([-1, None, None, -2, 0, None])


def test_great_circle_distances(spark):
    coordinates = [
        (0, 10, 20, 10, 20),
        (1, 0, 0, 0, 90),
        (2, 10, 20, -10, -160),
        (3, 0, 0, None, 0),
    ]
    df = create_literal_df(
        spark, coordinates, "id int, a double, b double, c double, d double"
    )
    distances = dict(
        collect_sorted_rows(df.select("id", great_circle_km("a", "b", "c", "d")))
    )
    assert distances == pytest.approx({0: 0, 1: 10007.543, 2: 20015.087, 3: None})
