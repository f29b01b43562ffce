"""Exact decimal differences, sums and means of reported measurements.

In binary floating point, a mean such as 1.0005 can fall on either side of the rounding midpoint
depending on summation order, so the rounded result could vary with partitioning. This module
interprets each double as its shortest decimal representation and rounds half away from zero.
Values too large to have a fractional part are handled separately in floating point.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

# Component names of a ``DecimalParts`` value.
DECIMAL_PART_NAMES = ("billions", "units", "nanos", "attos", "rontos", "huge")

_BILLION = 10**9
_FRACTION_TYPE = "decimal(28,27)"
_OVERFLOW_THRESHOLD = 1e18
# Scaling by a power of two is lossless and prevents overflow when summing the largest doubles.
_OVERFLOW_UNIT = 2.0**64


def _to_decimal(value: ColumnOrName) -> Column:
    return as_column(value).try_cast("decimal(37,22)")


def rounded_difference(left: ColumnOrName, right: ColumnOrName, scale: int) -> Column:
    """Compute ``left - right`` in decimal arithmetic, rounded to ``scale`` decimal places."""
    exact = F.round(_to_decimal(left) - _to_decimal(right), scale).cast("double")
    return F.coalesce(exact, as_column(left) - as_column(right))


def rounded_range(value: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the rounded decimal difference between the max and min."""
    return rounded_difference(F.max(value), F.min(value), scale)


def exceeds_by(value: ColumnOrName, other: ColumnOrName, margin: float) -> Column:
    """Check whether ``value`` exceeds ``other`` by more than a positive ``margin``.

    The comparison uses decimal arithmetic, so 32.2 does not exceed 12.2 by more than 20.
    """
    # A cheap floating-point check short-circuits the decimal comparison for nearly every row.
    may_exceed = as_column(value) - as_column(other) > margin / 2
    return may_exceed & (
        _to_decimal(value) - _to_decimal(other) > _to_decimal(F.lit(margin))
    )


@dataclass(frozen=True, eq=False)
class DecimalParts:
    """A decimal number split into nine-digit integer parts, covering 1e-27 up to 1e18.

    Up to nine billion values can be summed exactly, and faster than with Spark's wide decimals.
    Magnitudes of 1e18 or more go into the separate floating-point part ``huge``, so they cannot
    cause precision loss in the smaller values.
    """

    parts: dict[str, Column]

    @classmethod
    def of(cls, value: ColumnOrName) -> DecimalParts:
        """Split a double into its decimal parts."""
        value = as_column(value)
        # Fast path: typical sensor values have few enough digits to split without a decimal cast.
        nanos = F.rint(value * _BILLION)
        is_short = (F.abs(value) < 10**6) & (nanos / _BILLION == value)
        is_overflow = F.abs(value) >= _OVERFLOW_THRESHOLD
        exact = F.when(is_overflow, 0.0).otherwise(value).cast("decimal(36,18)")
        integer_part = exact.cast("long")
        # Only magnitudes below 1 can have more than 18 decimal places.
        fraction = F.when(F.abs(value) < 1, value.cast(_FRACTION_TYPE))
        fraction = fraction.otherwise((exact % 1).cast(_FRACTION_TYPE)) * _BILLION
        sub_nanos = ((fraction % 1).cast("decimal(18,18)") * _BILLION**2).cast("long")
        branches = {
            "billions": (0, _integer_divide(integer_part, _BILLION)),
            "units": (value.cast("long"), integer_part % _BILLION),
            "nanos": (nanos.cast("long") % _BILLION, fraction.cast("long")),
            "attos": (0, _integer_divide(sub_nanos, _BILLION)),
            "rontos": (0, sub_nanos % _BILLION),
        }
        parts = {
            name: F.when(is_short, fast).otherwise(slow)
            for name, (fast, slow) in branches.items()
        }
        return cls(
            {
                **parts,
                "huge": F.when(is_overflow, value / _OVERFLOW_UNIT).otherwise(0.0),
            }
        )

    @classmethod
    def in_columns(cls) -> DecimalParts:
        """Build an instance from the columns named in ``DECIMAL_PART_NAMES``."""
        return cls({name: F.col(name) for name in DECIMAL_PART_NAMES})

    def __sub__(self, other: DecimalParts) -> DecimalParts:
        return DecimalParts(
            {name: part - other.parts[name] for name, part in self.parts.items()}
        )

    def sum(self) -> DecimalParts:
        """Aggregate function: sum each part over a group."""
        return DecimalParts({name: F.sum(part) for name, part in self.parts.items()})

    def rounded(self, scale: int, divided_by: Column | int = 1) -> Column:
        """Divide by a count and round to ``scale`` places (at most 6). A zero count yields null."""
        billions, units, nanos, attos, rontos, huge = (
            self.parts[name] for name in DECIMAL_PART_NAMES
        )
        attos += _integer_divide(rontos, _BILLION)
        count = F.nullif(F.lit(divided_by), F.lit(0))
        integer_part = billions.cast("decimal(19,0)") * _BILLION + units
        total = integer_part * _BILLION + (nanos + _integer_divide(attos, _BILLION))
        # Truncating towards zero, here and in the division, never crosses a rounding midpoint.
        remainder_sign = F.signum(attos % _BILLION * _BILLION + rontos % _BILLION).cast(
            "int"
        )
        total += F.when(F.signum(total) == -remainder_sign, remainder_sign).otherwise(0)
        exact = F.round((total - total % count) / count, scale - 9) * F.lit(
            Decimal("1e-9")
        )
        return exact.cast("double") + huge / count * _OVERFLOW_UNIT


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the rounded decimal mean of non-null values, or null if none."""
    return DecimalParts.of(value).sum().rounded(scale, divided_by=F.count(value))
