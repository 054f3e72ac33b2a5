"""Monthly customer statements, partitioned by month so that each month can be rerun independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.functions.dates import month_number, month_start, prefix_at_most
from brokerbook.functions.money import (
    subtract_money,
    zero_if_null,
    add_money,
    sum_where,
    market_value,
)
from brokerbook.functions.trades import is_buy, is_sell, notional, signed_size
from brokerbook.operators.series import (
    explode_steps,
    fill_forward,
    running_window,
    with_last_step,
)
from brokerbook.plans.basics import dated_trades, get_valid_quotes
from brokerbook.sources.outputs import overwrite_partitions
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import output_folder
from brokerbook.tables import FIRST_DAY, LAST_DAY, POSITION_KEY, PRICES, TRADES


def monthly_statements(
    trades: DataFrame, prices: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute each customer's monthly buys, sells, opening and closing value and gain, from their first trade onwards.

    Long positions are valued at the latest quote as of month end. All history before `first_month` is aggregated
    into one opening month, so a month produces the same rows whether it is computed alone or with others.
    """
    opening_month = month_number(first_month) - 1
    closing_month = month_number(last_month)
    trades = trades.filter(
        prefix_at_most(
            F.col("execution_time"), f"{last_month.year:04d}-{last_month.month:02d}"
        )
    )
    prices = prices.filter(
        prefix_at_most(F.col("date"), f"{last_month.year:04d}{last_month.month:02d}")
    )

    def assign_month(df: DataFrame, date_col: str) -> DataFrame:
        month = F.greatest(month_number(F.col(date_col)), opening_month)
        return df.withColumn("month", month).filter(F.col("month") <= closing_month)

    quotes_by_month = assign_month(get_valid_quotes(prices), "quote_date").groupBy(
        "instrument_id", "month"
    )
    month_end_prices = fill_forward(
        quotes_by_month.agg(F.max_by("price", "quote_date").alias("price")),
        ["instrument_id"],
        "month",
        opening_month,
        closing_month,
    )
    position_changes = (
        assign_month(dated_trades(trades), "trade_date")
        .groupBy(*POSITION_KEY, "month")
        .agg(
            F.sum(signed_size()).alias("change"),
            sum_where(is_buy(), notional()).alias("bought"),
            sum_where(is_sell(), notional()).alias("sold"),
        )
        .withColumns(
            {
                "quantity": F.sum("change").over(running_window(POSITION_KEY, "month")),
                "traded_in": F.col("month"),
            }
        )
    )
    traded_this_month = F.col("traded_in") == F.col("month")
    monthly_totals = (
        explode_steps(
            with_last_step(position_changes, POSITION_KEY, "month", closing_month),
            "month",
            opening_month,
        )
        .join(month_end_prices, ["instrument_id", "month"], "left")
        .groupBy("customer_id", "month")
        .agg(
            sum_where(traded_this_month, F.col("bought")).alias("bought"),
            sum_where(traded_this_month, F.col("sold")).alias("sold"),
            sum_where(
                F.col("quantity") > 0, market_value(F.col("quantity"), F.col("price"))
            ).alias("closing_value"),
        )
    )
    opening_value = zero_if_null(
        F.lag("closing_value").over(Window.partitionBy("customer_id").orderBy("month"))
    )
    gain = add_money(
        subtract_money(F.col("closing_value"), F.col("opening_value")),
        subtract_money(F.col("sold"), F.col("bought")),
    )
    return (
        monthly_totals.withColumn("opening_value", opening_value)
        .filter(F.col("month") > opening_month)
        .withColumns({"month_start": month_start(F.col("month")), "gain": gain})
        .select(
            "customer_id",
            "month_start",
            "opening_value",
            "bought",
            "sold",
            "closing_value",
            "gain",
        )
    )


def run_monthly_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = FIRST_DAY,
    last_month: date = LAST_DAY,
) -> DataFrame:
    """Write customer statements partitioned by month, overwriting only the requested partitions."""
    statements = monthly_statements(
        *read_tables(spark, data_dir, TRADES, PRICES), first_month, last_month
    )
    months = (
        date(year, month, 1)
        for year in range(first_month.year, last_month.year + 1)
        for month in range(1, 13)
    )
    target_months = [
        month for month in months if first_month.replace(day=1) <= month <= last_month
    ]
    return overwrite_partitions(
        output_folder(spark, output, "monthly-statements"),
        statements,
        "month_start",
        target_months,
    )
