"""Exact fixed-point aggregation of money and exposure.

Spark stores a running sum of 18-digit decimals as a byte array that it decodes and encodes for
every row, which takes longer than reading the ledger. Amounts are therefore summed as integer
multiples of their smallest unit. The high and low bits are summed separately, so a group can hold
5 * 10^11 rows and 10^26 units before a 64-bit sum overflows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

_LOW_BITS = 24
_LOW_MASK = (1 << _LOW_BITS) - 1


@dataclass(frozen=True)
class FixedPointAmount:
    """An amount type with a fixed decimal scale and a precision of at most 18 digits."""

    places: int

    @property
    def total_type(self) -> str:
        """The Spark SQL data type of aggregated totals."""
        return f"decimal(38,{self.places})"

    def units(self, column: str) -> Column:
        """Convert the amount to an integer count of its smallest unit."""
        return (col(column) * 10**self.places).cast("long")

    def total(self, units: Column) -> Column:
        """Aggregate ``units`` into a decimal total, ignoring nulls. Null if there are no values."""
        return self.from_sums(*partial_sums(units))

    def from_sums(self, high: Column, low: Column) -> Column:
        """Combine the two :func:`partial_sums` into a decimal total."""
        total_units = (high.cast("decimal(19,0)") * (1 << _LOW_BITS) + low).cast(
            "decimal(28,0)"
        )
        return (total_units * lit(Decimal(1).scaleb(-self.places))).cast(
            self.total_type
        )


MONEY = FixedPointAmount(places=2)
EXPOSURE = FixedPointAmount(places=9)


def sign_of_total(units: Column) -> Column:
    """Aggregate ``units`` into a number with the sign of their sum, or 0 if there are no values.

    This lets a query filter out groups before computing their more expensive decimal totals.
    """
    return sign_of_partial_sums(*partial_sums(units))


def sign_of_partial_sums(high: Column, low: Column) -> Column:
    """Return a number with the same sign as the total represented by two :func:`partial_sums`."""
    high_with_carry = high + shiftright(low, _LOW_BITS)
    return coalesce(
        when(high_with_carry != 0, high_with_carry), low.bitwiseAND(_LOW_MASK), lit(0)
    )


def exact_product(rate: Column, exposure: Column) -> Column:
    """Multiply a monetary rate by an exposure total, preserving all 11 decimal places.

    Direct multiplication needs more than 38 digits, so Spark would reduce the scale to 6.
    Multiplying the exposure's integer and fractional parts separately stays within the limit.
    """
    integer_part = exposure.cast("decimal(19,0)")
    fractional_part = (exposure.cast("decimal(28,9)") - integer_part).cast(
        "decimal(10,9)"
    )
    return (rate * integer_part).cast("decimal(37,11)") + rate * fractional_part


def partial_sums(units: Column) -> tuple[Column, Column]:
    """Return aggregate expressions that sum the high and low bits of ``units`` separately."""
    return F.sum(shiftright(units, _LOW_BITS)), F.sum(units.bitwiseAND(_LOW_MASK))
