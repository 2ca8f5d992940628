"""Signed amounts, totals and rates. Money stays decimal throughout; only ratios use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

CREDIT = "CREDIT"
DEBIT = "DEBIT"

_SKETCH_INDEX_BITS = 14


def signed_amount(direction: Column, amount: Column) -> Column:
    """Return the amount for a credit, the negated amount for a debit, and null otherwise."""
    return F.when(direction == CREDIT, amount).when(direction == DEBIT, -amount)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to exact integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a monetary amount. Inverse of ``to_cents``."""
    return (cents.cast("decimal(14,0)") / 100).cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return coalesce_zero(total(amount))


def coalesce_zero(amount: Column | str, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Cast the value to ``data_type``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0).cast(data_type)).cast(data_type)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rate_per_thousand(count: Column, population: Column) -> Column:
    """Return the rate per 1,000, or null if the population is null or zero.

    Rounds half away from zero to one decimal place. Uses decimal division because floating-point
    error could round an exact tie in either direction.
    """
    rate = F.try_divide(count.cast("decimal(14,4)") * 1000, population)
    return F.round(rate, 1).cast("double")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch with about 0.8% error.

    Values are hashed first because the sketch ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_INDEX_BITS
    )
