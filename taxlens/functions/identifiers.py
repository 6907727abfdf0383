"""CNPJ cleaning, group root and display format as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxlens.functions.columns import col_of


def clean_cnpj(c) -> Column:
    """Remove '.', '/', '-' and all white space; null stays null."""
    return F.regexp_replace(col_of(c), r"[./\-\s]", "")


def cnpj_root(c) -> Column:
    """The first 8 characters of the cleaned CNPJ: the company group."""
    return F.substring(clean_cnpj(c), 1, 8)


def format_cnpj(c) -> Column:
    """``XX.XXX.XXX/XXXX-XX`` from the first 14 cleaned characters.

    Shorter values are returned cleaned but unchanged; null gives ``''``.
    """
    x = clean_cnpj(c)
    formatted = F.concat(F.substring(x, 1, 2), F.lit("."), F.substring(x, 3, 3), F.lit("."),
                         F.substring(x, 6, 3), F.lit("/"), F.substring(x, 9, 4), F.lit("-"),
                         F.substring(x, 13, 2))
    return (F.when(x.isNull(), F.lit("")).when(F.length(x) >= 14, formatted).otherwise(x))
