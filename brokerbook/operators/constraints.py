"""Row-level validation of a table's constraints: required values, maximum lengths and instrument foreign keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.functions.money import zero_if_null, sum_where
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.keyed import has_null
from brokerbook.tables import Table

UNKNOWN_INSTRUMENT = "unknown_instrument"


@dataclass(frozen=True)
class Check:
    """A validation rule for one column, with the reason reported for rows that fail it."""

    column: str
    rule: str
    reason: str
    fails: Column


def build_value_checks(table: Table) -> list[Check]:
    """Build the checks that need no lookup. Empty strings pass required checks, and nulls pass length checks."""
    required_checks = [
        Check(name, "required", f"missing_{name}", F.isnull(name))
        for name in table.required
    ]
    length_checks = [
        Check(name, "max_length", f"too_long_{name}", F.length(name) > limit)
        for name, limit in table.max_lengths.items()
    ]
    return required_checks + length_checks


def validate(
    df: DataFrame, table: Table, instruments: DataFrame | None = None
) -> DataFrame:
    """Add `reasons`, a comma-separated list of the row's constraint violations, or '' for a valid row."""
    reasons = F.concat_ws(
        ",", *(F.when(check.fails, check.reason) for check in build_value_checks(table))
    )
    return validate_references(df.withColumn("reasons", reasons), table, instruments)


def validate_references(
    validated: DataFrame, table: Table, instruments: DataFrame | None
) -> DataFrame:
    """Append to `reasons` for rows that reference an unknown instrument, if the table requires a known one."""
    if not table.needs_known_instrument:
        return validated
    joined, check = _look_up_instruments(validated, instruments)
    return add_failure_reason(joined, check.fails, check.reason).select(
        *validated.columns
    )


def add_failure_reason(
    validated: DataFrame, is_invalid: Column, reason: str
) -> DataFrame:
    """Append `reason` to `reasons` for rows where `is_invalid` is true."""
    return validated.withColumn(
        "reasons",
        F.concat_ws(",", F.nullif("reasons", F.lit("")), F.when(is_invalid, reason)),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reasons") == "").drop("reasons")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reasons") != "")


def count_failures(
    df: DataFrame, table: Table, instruments: DataFrame, id_col: str | None = None
) -> DataFrame:
    """Compute `n_rows` and `n_failed` per check in one pass, plus the minimum failing `id_col` value if given."""
    checks = build_value_checks(table)
    if table.needs_known_instrument:
        df, reference_check = _look_up_instruments(df, instruments)
        checks.append(reference_check)

    def build_summary(check: Check) -> Column:
        first_failure = (
            [F.min(F.when(check.fails, F.col(id_col))).alias(f"first_{id_col}")]
            if id_col
            else []
        )
        return F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.rule).alias("rule"),
            F.count("*").alias("n_rows"),
            F.count_if(check.fails).alias("n_failed"),
            *first_failure,
        )

    return df.agg(F.array(*map(build_summary, checks)).alias("checks")).select(
        F.inline("checks")
    )


def count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count unique-key violations in the format of `count_failures`. All but one row per key without nulls fail."""
    duplicate_count = sum_where(~has_null(key), F.col("count") - 1)
    return (
        df.groupBy(*key)
        .count()
        .agg(
            F.lit(",".join(key)).alias("column_name"),
            F.lit("unique").alias("rule"),
            zero_if_null(F.sum("count")).alias("n_rows"),
            duplicate_count.alias("n_failed"),
        )
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return duplicate keys with their row and distinct version counts, ignoring keys that contain a null."""
    first_col = f"first_{id_col}"
    last_col = f"last_{id_col}"
    versions = (
        df.dropna(subset=list(key))
        .groupBy(*key, *value_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(id_col).alias(first_col),
            F.max(id_col).alias(last_col),
        )
    )
    key_stats = versions.groupBy(*key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    )
    return key_stats.filter(F.col("n_rows") > 1)


def _look_up_instruments(
    df: DataFrame, instruments: DataFrame
) -> tuple[DataFrame, Check]:
    lookup = instruments.select("instrument_id", F.lit(True).alias("_known"))
    is_unknown = F.isnotnull("instrument_id") & F.isnull("_known")
    return join_lookup(df, lookup, "instrument_id"), Check(
        "instrument_id", "reference", UNKNOWN_INSTRUMENT, is_unknown
    )
