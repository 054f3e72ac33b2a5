"""Pre-aggregated datasets for the overview dashboard, and the panel queries served entirely from them.

Every dataset has the three filter dimensions and only mergeable measures, such as sums, counts and customer sketches.
A panel can therefore apply any filter and re-aggregate without rereading the trades.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import zero_if_null, add_money, sum_where
from brokerbook.functions.trades import is_buy, is_sell, notional
from brokerbook.plans.activity.sketches import (
    customer_sketch,
    estimate_distinct_customers,
)
from brokerbook.plans.basics import dated_trades, with_instrument_labels
from brokerbook.plans.portfolio.positions import position_total_aggs, valued_positions
from brokerbook.plans.portfolio.report import summarize, with_return
from brokerbook.sources.location import Location
from brokerbook.sources.outputs import TableSet
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import INSTRUMENTS, PRICES, TRADES

FILTERS = ("instrument_type", "sector_name", "country_name")


@dataclass(frozen=True)
class Dashboard:
    """Three persisted datasets: monthly `activity`, `instruments` and `accounts`. Panels filter by column=value."""

    location: Location

    def refresh(
        self, trades: DataFrame, prices: DataFrame, instruments: DataFrame
    ) -> None:
        """Rebuild the datasets and replace them atomically, so that panels read a consistent snapshot."""
        positions = materialize(
            with_instrument_labels(
                valued_positions(trades, prices), instruments, *FILTERS
            )
        )
        holding_aggs = [
            F.count_if(F.col("current_qty") > 0).alias("n_open"),
            *position_total_aggs(),
            F.sum("current_value").alias("current_value"),
        ]
        month_start = F.trunc("trade_date", "month").alias("month_start")
        by_month = with_instrument_labels(
            dated_trades(trades), instruments, *FILTERS
        ).groupBy(month_start, *FILTERS)
        TableSet(self.location).replace(
            activity=by_month.agg(
                F.max("trade_date").alias("last_trade_date"),
                F.count("*").alias("n_trades"),
                sum_where(is_buy(), notional()).alias("bought"),
                sum_where(is_sell(), notional()).alias("sold"),
                customer_sketch().alias("customers"),
            ),
            instruments=positions.groupBy("instrument_id", *FILTERS).agg(*holding_aggs),
            accounts=positions.groupBy("customer_id", *FILTERS).agg(*holding_aggs),
        )

    def datasets(self, *names: str, **filters: str | None) -> list[DataFrame]:
        """Read the named datasets from the same snapshot, keeping the rows that match every filter."""
        predicate = F.lit(True)
        for col_name, value in filters.items():
            predicate &= F.col(col_name).eqNullSafe(value)
        return [df.filter(predicate) for df in TableSet(self.location).read(*names)]

    def overview(self, *group_cols: str, **filters: str | None) -> DataFrame:
        """Aggregate trading and holdings by any of the filter dimensions. `active_customers` is an estimate."""
        activity, instruments = self.datasets("activity", "instruments", **filters)
        return with_return(
            activity.unionByName(instruments, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                zero_if_null(F.sum("n_trades")).alias("n_trades"),
                estimate_distinct_customers(F.col("customers")).alias(
                    "active_customers"
                ),
                zero_if_null(F.sum(add_money(F.col("bought"), F.col("sold")))).alias(
                    "turnover"
                ),
                F.max("last_trade_date").alias("last_trade_date"),
                F.count("instrument_id").alias("n_instruments"),
                *(
                    zero_if_null(F.sum(name)).alias(name)
                    for name in ("n_open", "total_buys", "total_sells")
                ),
                F.sum("current_value").alias("current_value"),
            )
        )

    def monthly_activity(self, **filters: str | None) -> DataFrame:
        """Return the trade count, estimated active customers, and buy and sell notional per month."""
        [activity] = self.datasets("activity", **filters)
        return activity.groupBy("month_start").agg(
            estimate_distinct_customers(F.col("customers")).alias("active_customers"),
            *(F.sum(name).alias(name) for name in ("n_trades", "bought", "sold")),
        )

    def largest_accounts(self, top_n: int = 10, **filters: str | None) -> DataFrame:
        """Return the top accounts by market value, with their return and ROI."""
        [accounts] = self.datasets("accounts", **filters)
        return (
            summarize(accounts, "customer_id")
            .orderBy(F.desc("current_value"), "customer_id")
            .limit(top_n)
        )


def run_dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard's datasets, and return its overview by type, sector and country."""
    dashboard = Dashboard(output_folder(spark, output, "dashboard"))
    dashboard.refresh(*read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS))
    return dashboard.overview(*FILTERS)
