from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from brokerbook.functions.dates import (
    any_instant,
    compact_date,
    leading_date,
    parse_utc_timestamp,
    truncate_to_utc_hour,
)
from brokerbook.functions.money import (
    subtract_money,
    add_money,
    safe_divide,
    market_value,
)
from brokerbook.functions.trades import last_digit
from tests.building import create_dataframe, settings
from tests.comparing import assert_rows


def assert_parses(spark, parser, cases: dict) -> None:
    input_df = create_dataframe(spark, "text string", [(text,) for text in cases])
    assert_rows(input_df.withColumn("value", parser(F.col("text"))), cases.items())


def test_money_arithmetic_preserves_twelve_decimal_places_at_any_magnitude(spark):
    rows = [
        ("0.000001", "0.000001"),
        ("9999999999999.999999", "99.999999"),
        ("-123456789012345678.654321", "7.000003"),
    ]
    value = market_value(F.col("quantity"), F.col("price"))
    result_df = create_dataframe(
        spark, "quantity decimal(28,6), price decimal(18,6)", rows
    ).select(subtract_money(add_money(value, value), value))

    with localcontext(prec=50):
        assert_rows(
            result_df,
            [(Decimal(quantity) * Decimal(price),) for quantity, price in rows],
        )


def test_safe_divide_returns_null_for_zero_denominator_or_null_numerator(spark):
    input_df = create_dataframe(
        spark, "a decimal(38,12), b decimal(38,12)", [(1, 3), (1, 0), (None, 1)]
    )
    assert_rows(
        input_df.select(safe_divide(F.col("a"), F.col("b"))),
        [(1 / 3,), (None,), (None,)],
    )


def test_parses_only_valid_dates(spark):
    leap_day = date(2020, 2, 29)
    invalid_dates = [
        "2021-02-29",
        "2020-2-29 x",
        " 2020-02-29",
        "2020-02",
        "0000-01-01",
        "+2020-02-29",
        None,
    ]
    assert_parses(
        spark,
        leading_date,
        {"2020-02-29": leap_day, "2020-02-29999": leap_day}
        | dict.fromkeys(invalid_dates),
    )
    assert_parses(
        spark,
        compact_date,
        {"20200229": leap_day}
        | dict.fromkeys(["20200230", "202002", "20200229\n", ""]),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    new_york_dst_gap = datetime(2020, 3, 8, 2, 30)
    timestamp_strings = [
        "2020-03-08 02:30:00",
        "2020-03-08T02:30:00.0Z",
        "2020-03-07 21:00:00-05:30",
        "08.03.2020 02:30:00",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_parses(
            spark,
            any_instant,
            dict.fromkeys(timestamp_strings, new_york_dst_gap)
            | {"08.03.2020 02:30:00Z": None},
        )
        assert_parses(
            spark,
            lambda text: truncate_to_utc_hour(parse_utc_timestamp(text)),
            {
                "2020-03-08 02:59:59.999": datetime(2020, 3, 8, 2),
                "2020-03-08T02:59:59": None,
            },
        )


def test_last_digit_ignores_sign(spark):
    ids_df = create_dataframe(spark, "id bigint", [(-17,), (0,), (2**63 - 1,)])
    assert_rows(ids_df.select(last_digit(F.col("id"))), [("7",), ("0",), ("7",)])
