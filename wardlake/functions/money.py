"""Decimal arithmetic that keeps totals independent of the summation order across tasks.

Amounts of any magnitude are supported. Those below 10^16 are summed as exact decimals. Larger
doubles have no fractional part, so they are summed as doubles in the same aggregation.
Final results are doubles, which preserve cent precision up to 7 * 10^13.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DECIMAL_LIMIT = 10**16
# Summing widens this to Spark's maximum of 38 digits, enough for 10^12 values below `DECIMAL_LIMIT`.
EXACT_DECIMAL_TYPE = DecimalType(28, 10)
# Large values are scaled down by this factor, so a mean stays finite even if the sum overflows.
OVERFLOW_SCALE = 2.0**64


def _to_column(number: Column | str) -> Column:
    return F.col(number) if isinstance(number, str) else number


def exact(number: Column | str) -> Column:
    """Cast to decimal (0.1 stays exactly 0.1); null if the magnitude reaches `DECIMAL_LIMIT`."""
    return F.when(
        F.abs(number) < DECIMAL_LIMIT, _to_column(number).cast(EXACT_DECIMAL_TYPE)
    )


def huge(number: Column | str) -> Column:
    """Divide a number too large for `exact` by `OVERFLOW_SCALE`; null for all other values."""
    return F.when(F.abs(number) >= DECIMAL_LIMIT, _to_column(number) / OVERFLOW_SCALE)


def apply_as_decimal(formula: Callable[..., Column], *numbers: Column | str) -> Column:
    """Apply a formula to the numbers as decimals, or in their original types if any is too large."""
    all_exact = reduce(and_, [F.abs(number) < DECIMAL_LIMIT for number in numbers])
    fallback = formula(*map(_to_column, numbers))
    return F.when(all_exact, formula(*map(exact, numbers))).otherwise(fallback)


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column without casting it, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """Divide a decimal total by a count, rounding half up; null if the count is 0.

    Decimal division itself rounds, which can push a mean over many rows up to a half cent.
    Truncating the quotient to one extra digit makes the division exact and avoids double rounding.
    """
    divisor = F.when(count != 0, count)
    step = divisor * F.lit(Decimal(1).scaleb(-places - 1))
    return F.round((total - total % step) / divisor, places)


class Total(NamedTuple):
    """A sum split into decimal and scaled overflow parts, each of which can be re-aggregated."""

    exact: Column
    huge: Column

    @classmethod
    def of(cls, number: Column | str, over: WindowSpec | None = None) -> "Total":
        """Sum a column within a group or `over` a window."""
        sums = [F.sum(convert(number)) for convert in (exact, huge)]
        return cls(
            *[F.coalesce(part.over(over) if over else part, F.lit(0)) for part in sums]
        )

    def value(self, places: int | None = None) -> Column:
        """Return the combined sum, rounded half up if `places` is given."""
        decimal_part = self.exact if places is None else F.round(self.exact, places)
        return decimal_part.cast("double") + self.huge * OVERFLOW_SCALE

    def mean(self, count: Column, places: int = 2) -> Column:
        """Divide the sum by a count, rounding half up; null if the count is 0."""
        decimal_part = rounded_ratio(self.exact, count, places)
        return (
            decimal_part.cast("double")
            + F.try_divide(self.huge, count) * OVERFLOW_SCALE
        )


def exact_sum(number: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the exact sum of a group or window, or 0 if there are no non-null values."""
    return Total.of(number, over).value()


def rounded_sum(number: Column | str, places: int = 2) -> Column:
    """Return the exact sum of a group, rounded half up."""
    return Total.of(number).value(places)


def rounded_mean(number: Column | str, places: int = 2) -> Column:
    """Return the exact mean of a group, rounded half up; null if there are no non-null values."""
    return Total.of(number).mean(F.count(number), places)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all calculations are done."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in names})
