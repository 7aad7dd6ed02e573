"""Validation and rounding for doubles that represent decimal amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point tolerance for detecting rounding ties, in units of the last retained decimal place: an
# absolute term, a relative term, and a cap that avoids distorting very large values.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-14
_MAX_TOLERANCE = 1e-3


def is_finite(col_name: str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark sorts NaN above infinity."""
    return F.abs(col_name) < math.inf


def is_positive(col_name: str) -> Column:
    """Return true for finite values above zero, and null for null."""
    value = F.col(col_name)
    return (value > 0) & (value < math.inf)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round with ties away from zero, matching decimal arithmetic.

    The mean of 1.00 and 1.01 is slightly below 1.005 in floating point, and the built-in ``round`` does
    not allow for such error. Here a value within tolerance of a tie is treated as a tie. Using doubles
    is also several times faster than the ``BigDecimal`` arithmetic in ``round``.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    tolerance = F.least(
        scaled * _RELATIVE_TOLERANCE + _ABSOLUTE_TOLERANCE, F.lit(_MAX_TOLERANCE)
    )
    return _normalize_negative_zero(
        F.signum(value) * F.rint(scaled + tolerance) / scale
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round with ties to even, after pre-rounding to remove floating-point error."""
    return _normalize_negative_zero(F.bround(F.bround(value, decimals + 7), decimals))


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return round_half_up(F.try_divide(part, total) * 100, decimals)


def percent_change(new: Column, old: Column, decimals: int = 4) -> Column:
    return percent(new - old, old, decimals)


def has_variation(col_name: str) -> Column:
    """Return an aggregate that is true if a group's values differ. Exact, unlike a variance check."""
    return F.min(col_name) < F.max(col_name)


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
