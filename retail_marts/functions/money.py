"""The money cast shared by cleaning and validation.

money(x) rounds the double x * 100 to the nearest integer (halves away from
zero), divides by 100 and stores the result as decimal(10,2). Spark's plain
double-to-decimal cast rounds the binary value's decimal expansion instead and
turns NaN into null, so the cast is spelled out. Amounts that cannot be stored
(NaN, infinite, or 10^8 and above in magnitude) stop the job with an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
SUM_OF_MONEY = DecimalType(38, 2)

# decimal(10,2) holds magnitudes below 10^8, that is below 10^10 cents.
CENTS_LIMIT = 1e10


def _cents(amount: Column) -> Column:
    return F.round(amount * F.lit(100.0), 0)


def money_is_invalid(amount: Column) -> Column:
    """True when the money cast of ``amount`` would fail; null for a null amount."""
    cents = _cents(amount)
    return F.isnan(cents) | (F.abs(cents) >= F.lit(CENTS_LIMIT))


def to_money(amount: Column, label: str) -> Column:
    """The money cast of a double column; raises on amounts it cannot store."""
    cents = _cents(amount)
    invalid = F.isnan(cents) | (F.abs(cents) >= F.lit(CENTS_LIMIT))
    exact = (cents.cast(DecimalType(10, 0)) * F.lit(Decimal("0.01"))).cast(MONEY)
    message = F.concat(F.lit(f"amount {label} cannot be stored as money: "), amount.cast("string"))
    return F.when(invalid, F.raise_error(message)).otherwise(exact)


def sum_money(amount: Column) -> Column:
    """Exact sum of money as decimal(38,2)."""
    return F.sum(amount).cast(SUM_OF_MONEY)
