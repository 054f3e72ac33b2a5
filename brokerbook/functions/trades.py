"""Column expressions for trades. Only directions that exactly match BUY or SELL affect a position."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_buy() -> Column:
    return F.col("direction") == "BUY"


def is_sell() -> Column:
    return F.col("direction") == "SELL"


def is_buy_or_sell() -> Column:
    return F.col("direction").isin("BUY", "SELL")


def notional() -> Column:
    """Return the trade's exact notional value (size * price)."""
    return F.col("execution_size") * F.col("execution_price")


def signed_size() -> Column:
    """Return the position change: the size for a buy, the negated size for a sell, and null otherwise."""
    return F.when(is_buy(), F.col("execution_size")).when(
        is_sell(), -F.col("execution_size")
    )


def cash_paid() -> Column:
    """Return the cash paid by the customer, which is negative for a sell."""
    return signed_size() * F.col("execution_price")


def last_digit(customer_id: Column) -> Column:
    """Return the last decimal digit of an id as a string, ignoring its sign."""
    return F.right(customer_id.cast("string"), F.lit(1))
