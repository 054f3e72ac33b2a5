"""Exact decimal arithmetic on quantities and monetary amounts.

Spark silently reduces the scale when a result's precision would exceed 38 digits. These helpers cast their operands to
a lower precision first, preserving all twelve decimal places of size * price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(18, 6)  # a single size or price
RATE = DecimalType(18, 8)  # a single exchange rate
QUANTITY = DecimalType(28, 6)  # a sum of sizes
MONEY = DecimalType(38, 12)  # a sum of size * price

_ADDEND = DecimalType(37, 12)
_FACTOR = DecimalType(19, 6)


def add_money(left: Column, right: Column) -> Column:
    """Add two monetary amounts without precision loss."""
    return left.cast(_ADDEND) + right.cast(_ADDEND)


def subtract_money(left: Column, right: Column) -> Column:
    """Subtract `right` from `left` without precision loss."""
    return left.cast(_ADDEND) - right.cast(_ADDEND)


def market_value(quantity: Column, price: Column) -> Column:
    """Return the exact product of an aggregated quantity and a price, or null if either is null.

    A quantity with too many digits for a single multiplication is split into its integer and fractional parts.
    """
    downcast_quantity = quantity.try_cast(_FACTOR)
    fraction = quantity % 1
    split_product = add_money(
        (quantity - fraction).cast(DecimalType(22, 0)) * price, fraction * price
    )
    return F.when(downcast_quantity.isNotNull(), downcast_quantity * price).otherwise(
        split_product
    )


def convert_currency(amount: Column, rate: Column) -> Column:
    """Multiply an amount by an exchange rate as doubles, since the exact product would need more than 38 digits."""
    return amount.cast("double") * rate.cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero. Decimal division would keep only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, value)))
