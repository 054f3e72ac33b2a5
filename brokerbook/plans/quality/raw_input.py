"""Audits of raw CSV files and exchange rate responses as the loaders parse them, for reporting errors upstream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import zero_if_null
from brokerbook.sources.csv_records import (
    LINE,
    read_headers,
    read_records,
    read_table_files,
)
from brokerbook.sources.rate_responses import (
    BASE_CURRENCY,
    RateScope,
    decode_responses,
    flatten_rates,
)
from brokerbook.sources.store import read_tables
from brokerbook.tables import (
    CSV_LINES,
    FX_RESPONSES,
    INSTRUMENTS,
    MARKET_TABLES,
    PRICES,
    TRADES,
)


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """Return each file's total and malformed record counts, and the missing and extra columns in its header."""
    headers = read_headers(lines, MARKET_TABLES)
    records_by_file = read_records(lines, MARKET_TABLES, headers).groupBy("file_name")
    counts = records_by_file.agg(
        F.count("*").alias("n_records"), F.count_if("malformed").alias("n_malformed")
    )
    expected_cols = F.col("expected")
    actual_cols = F.coalesce("names", F.array())

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "table_name",
        zero_if_null(F.col("n_records")).alias("n_records"),
        zero_if_null(F.col("n_malformed")).alias("n_malformed"),
        format_difference(expected_cols, actual_cols).alias("missing_columns"),
        format_difference(actual_cols, expected_cols).alias("extra_columns"),
    )


def csv_parse_errors(lines: DataFrame) -> DataFrame:
    """Return one row per malformed record, and one per missing, unparseable or too-long field in the other records."""
    return (
        read_records(lines, MARKET_TABLES)
        .select(*LINE, F.inline_outer("faults"))
        .filter(F.isnotnull("fault"))
    )


def flatten_fx_responses(
    responses: DataFrame, scope: RateScope = RateScope()
) -> DataFrame:
    """Flatten the usable responses into one row per rate, with its status."""
    return (
        flatten_rates(responses, scope).filter(F.isnotnull("currency")).drop("as_sent")
    )


def fx_response_audit(
    responses: DataFrame, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return each response's status and, if it has rates, its counts, date range and base currency mismatch flag."""
    rates_per_day = F.transform(
        "days.value", lambda rates: F.size(F.array_distinct(F.json_object_keys(rates)))
    )
    n_rates = zero_if_null(
        F.aggregate(
            rates_per_day, F.lit(0).cast("bigint"), lambda total, count: total + count
        )
    )
    has_rates = F.col("n_rates") > 0
    return (
        decode_responses(responses)
        .withColumn("n_rates", n_rates)
        .select(
            "response_id",
            F.coalesce("defect", F.when(has_rates, "ok").otherwise("empty")).alias(
                "status"
            ),
            F.when(has_rates, F.size("days"))
            .otherwise(0)
            .cast("bigint")
            .alias("n_dates"),
            "n_rates",
            F.when(has_rates, F.array_min("days.key")).alias("first_date"),
            F.when(has_rates, F.array_max("days.key")).alias("last_date"),
            F.when(has_rates, F.col("stated_base")).alias("stated_base"),
            F.coalesce(
                has_rates & (F.col("stated_base") != base_currency), F.lit(False)
            ).alias("wrong_base"),
        )
    )


def run_read_instrument_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived instrument files into typed rows with their source file name and line number."""
    return read_table_files(*read_tables(spark, data_dir, CSV_LINES), INSTRUMENTS)


def run_read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived price files into typed rows with their source file name and line number."""
    return read_table_files(*read_tables(spark, data_dir, CSV_LINES), PRICES)


def run_read_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived trade files into typed rows with their source file name and line number."""
    return read_table_files(*read_tables(spark, data_dir, CSV_LINES), TRADES)


def run_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived CSV file's header and record structure against its table schema."""
    return csv_file_audit(*read_tables(spark, data_dir, CSV_LINES))


def run_csv_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every malformed record and invalid field in the archived CSV files."""
    return csv_parse_errors(*read_tables(spark, data_dir, CSV_LINES))


def run_flatten_fx_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived exchange rate responses, with a validation status for each rate."""
    return flatten_fx_responses(*read_tables(spark, data_dir, FX_RESPONSES))


def run_fx_response_audit(
    spark: SparkSession, data_dir: str, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Flag exchange rate responses that have no rates or an unexpected base currency."""
    return fx_response_audit(*read_tables(spark, data_dir, FX_RESPONSES), base_currency)
