"""Brazilian Portuguese report formatting as column expressions.

'.' groups thousands and ',' marks decimals. Values are rounded half up on
their exact decimal value first, then laid out with ``format_number`` and the
two separators swapped, so everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxlens.functions.columns import col_of


def br_number(c, places: int) -> Column:
    """``1234.5`` -> ``'1.234,50'`` (2 places); null stays null."""
    x = F.round(col_of(c).cast("decimal(38,10)"), places)
    return F.translate(F.format_number(x, places), ",.", ".,")


def money(c, places: int = 2) -> Column:
    """``'R$ 1.234,50'``; negative ``'R$ -1.234,50'``; null ``'R$ 0'``."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit("R$ 0")).otherwise(F.concat(F.lit("R$ "), br_number(x, places)))


def _in_units(x: Column, zeros: int, places: int, unit: str) -> Column:
    # Rounded once, at the last place shown; the division is exact then.
    return F.concat(br_number(F.round(x, places - zeros) / F.lit(10 ** zeros), places), F.lit(unit))


def money_abbreviated(c) -> Column:
    """By absolute value: Bi and Mi with 2 places, mil with 1, else full money."""
    x = col_of(c).cast("decimal(38,10)")
    a = F.abs(x)
    return (F.when(x.isNull(), F.lit("R$ 0"))
            .when(a >= 1_000_000_000, F.concat(F.lit("R$ "), _in_units(x, 9, 2, " Bi")))
            .when(a >= 1_000_000, F.concat(F.lit("R$ "), _in_units(x, 6, 2, " Mi")))
            .when(a >= 1_000, F.concat(F.lit("R$ "), _in_units(x, 3, 1, " mil")))
            .otherwise(money(x)))


def count_abbreviated(c) -> Column:
    """``'12,3 mil'`` from a thousand, ``'1,2 Mi'`` from a million, else the integer; ``'0'`` for null."""
    x = col_of(c).cast("decimal(38,10)")
    return (F.when(x >= 1_000_000, _in_units(x, 6, 1, " Mi")).when(x >= 1_000, _in_units(x, 3, 1, " mil"))
            .otherwise(count_text(c)))


def quantity_text(c) -> Column:
    """A whole number without decimals, any other with two; ``'0'`` for null."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit("0")).when(x == F.floor(x), br_number(x, 0)).otherwise(br_number(x, 2))


def count_text(c) -> Column:
    """Integer with thousands dots; ``'0'`` for null."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit("0")).otherwise(br_number(x.cast("bigint"), 0))


def percent_text(c, places: int = 1) -> Column:
    """``'1.234,5%'``; null ``'0,0%'``."""
    x = col_of(c)
    zero = "0," + "0" * places + "%" if places else "0%"
    return F.when(x.isNull(), F.lit(zero)).otherwise(F.concat(br_number(x, places), F.lit("%")))
