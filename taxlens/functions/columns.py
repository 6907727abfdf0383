"""Column expressions shared by the audit plans; all stay inside the JVM."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double when ``den > 0``, else 0 (never an error)."""
    num, den = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(den > 0, F.try_divide(num, den)).otherwise(F.lit(0.0))


def pct(num, den) -> Column:
    """100 times :func:`ratio`."""
    return F.lit(100.0) * ratio(num, den)


def period(year, month) -> Column:
    """Period key ``yyyy-mm`` with the month padded to two digits, e.g. ``2023-04``."""
    return F.format_string("%d-%02d", col_of(year), col_of(month))


def zero_if_null(c, dtype: str) -> Column:
    return F.coalesce(col_of(c), F.lit(0).cast(dtype))


def dec(value: str) -> Column:
    """An exact decimal literal, so comparisons with money stay exact."""
    return F.lit(Decimal(value))


def finite_or_zero(c) -> Column:
    """Null, NaN and infinities become 0.0; other values pass as doubles."""
    x = col_of(c).cast("double")
    return (F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0))
            .otherwise(x))


def round_half_away(c, places: int) -> Column:
    """Round half away from zero (Spark's HALF_UP on the decimal value)."""
    return F.round(col_of(c).cast("double"), places)


def sum_or_zero(c, dtype: str) -> Column:
    """Sum skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0).cast(dtype))


def all_equal(pairs: dict[str, str]) -> Column:
    """Whether the columns of every pair are equal, null equalling null."""
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in pairs.items()))
