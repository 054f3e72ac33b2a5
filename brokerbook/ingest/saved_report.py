"""Incrementally update a saved portfolio report from new trades and prices without rescanning the trade history."""

from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.ingest.loading import load_feed
from brokerbook.operators.batches import id_ranges
from brokerbook.plans.basics import with_instrument_labels
from brokerbook.plans.portfolio.positions import (
    TOTALS,
    is_oversold,
    latest_prices,
    position_totals,
    with_market_value,
)
from brokerbook.plans.portfolio.report import REPORT_KEY, summarize
from brokerbook.session import run_concurrently
from brokerbook.sources.keyed_table import STATE_BUCKETS, MergedTable, SummedTable
from brokerbook.sources.location import Location
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import (
    INSTRUMENTS,
    POSITION_KEY,
    PRICE_FEED,
    PRICES,
    TRADE_FEED,
    TRADES,
)


def filter_newer_prices(candidates: DataFrame, current: DataFrame) -> DataFrame:
    """Keep candidates (one per instrument) newer than the current price, if any. Dates are compared as strings."""
    current_dates = current.select(
        "instrument_id", F.col("date").alias("current_price_date")
    )
    is_newer = F.isnull("current_price_date") | (
        F.col("date") > F.col("current_price_date")
    )
    return (
        candidates.join(current_dates, "instrument_id", "left")
        .filter(is_newer)
        .drop("current_price_date")
    )


@dataclass(frozen=True)
class SavedReport:
    """A materialized report and its state tables (position totals and latest prices), all merged incrementally.

    Oversold positions are saved too, since a later purchase can bring one back into the report.
    """

    location: Location

    def read(self) -> DataFrame:
        return self._report.read()

    def start(
        self, trades: DataFrame, prices: DataFrame, instruments: DataFrame
    ) -> None:
        """Initialize the report from the existing history as step 0. Does nothing if that step already exists."""
        if self._report.has_step(0):
            return
        totals, current_prices = run_concurrently(
            self.location.spark,
            lambda: self._positions.add(0, position_totals(trades)),
            lambda: self._prices.merge(0, latest_prices(prices)),
        )
        self._merge_rows(0, totals, current_prices, instruments)

    def apply(
        self,
        step: int,
        new_trades: DataFrame,
        new_prices: DataFrame | None,
        instruments: DataFrame,
    ) -> None:
        """Merge newly inserted rows. Steps are numbered from 1, and retrying a step only completes unfinished work.

        Only customers with new trades or a position in a repriced instrument are recomputed.
        """
        affected = self._positions.add(step, position_totals(new_trades))
        if new_prices is not None:
            repriced = self._prices.merge(
                step,
                filter_newer_prices(latest_prices(new_prices), self._prices.read()),
            )
            affected = affected.unionByName(
                self._positions.matching(repriced.select("instrument_id"))
            )
        customers = materialize(affected.select("customer_id").distinct())
        self._merge_rows(
            step, self._positions.matching(customers), self._prices.read(), instruments
        )

    def _merge_rows(
        self,
        step: int,
        totals: DataFrame,
        current_prices: DataFrame,
        instruments: DataFrame,
    ) -> None:
        """Upsert the report rows for these positions, and delete rows whose positions are now all oversold."""
        masked_totals = totals.withColumns(
            {name: F.when(~is_oversold(), F.col(name)) for name in TOTALS}
        )
        enriched = with_instrument_labels(
            with_market_value(masked_totals, current_prices),
            instruments,
            "instrument_type",
        )
        self._report.merge(
            step, summarize(enriched, *REPORT_KEY), delete=F.isnull("qty_buys")
        )

    @property
    def _positions(self) -> SummedTable:
        return SummedTable(
            self.location / "positions", POSITION_KEY, buckets=STATE_BUCKETS
        )

    @property
    def _prices(self) -> MergedTable:
        return MergedTable(self.location / "latest_prices", ["instrument_id"])

    @property
    def _report(self) -> MergedTable:
        return MergedTable(self.location / "report", REPORT_KEY)


def refresh_report(
    report: SavedReport,
    store: Store,
    step: int,
    trade_feed: DataFrame,
    price_feed: DataFrame,
) -> None:
    """Load one batch of each feed and merge the inserted rows into the report. Each step is idempotent."""
    batch_id = f"report-step-{step:06d}"
    trade_result, price_result = run_concurrently(
        store.spark,
        lambda: load_feed(store, TRADES, trade_feed, batch_id),
        lambda: load_feed(store, PRICES, price_feed, batch_id),
    )
    report.apply(
        step, trade_result.inserted, price_result.inserted, store.read(INSTRUMENTS)
    )


def run_refresh_portfolio_report(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Initialize the portfolio report, refresh it with each batch of the trade and price feeds, and return it."""
    store = Store.at(spark, data_dir).overlay(output_folder(spark, output, "store"))
    report = SavedReport(store.root / "saved_report")
    report.start(store.read(TRADES), store.read(PRICES), store.read(INSTRUMENTS))

    feeds = store.read(TRADE_FEED), store.read(PRICE_FEED)
    for step, ranges in enumerate(
        zip_longest(*(id_ranges(feed, batches) for feed in feeds)), start=1
    ):
        batch_dfs = (
            ids.of(feed) if ids else feed.filter(F.lit(False))
            for ids, feed in zip(ranges, feeds)
        )
        refresh_report(report, store, step, *batch_dfs)
    return report.read()
