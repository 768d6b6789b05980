"""Order-independent sums and means, and rounding.

Summing doubles depends on the order rows arrive in, so two runs over differently
partitioned input can disagree in the last bit and flip a rounded value or a threshold
test.  Every sum and mean here adds values as exact decimals and converts once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact accumulator type: 28 integer digits and 10 decimals, enough for money with up to
# 8 decimals, for per-line ratios and for mistyped amounts of many digits.
EXACT = "decimal(38,10)"


def as_exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def mean_of(decimal_sum: Column, count: Column) -> Column:
    """A mean from an exact decimal sum and a count; NULL when the count is 0."""
    return F.try_divide(decimal_sum.cast("double"), count)


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(col, places)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division that gives NULL instead of failing on a zero denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n, d)
