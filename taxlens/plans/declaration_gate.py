"""Checks of raw monthly declarations before they enter any total.

Faulty rows are set aside with their reason, never dropped. Equal rows are
counted before they are compared, so a load repeated very often is no burden
for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID_CNPJ, INVALID_PERIOD, REPEATED = "CNPJ_INVALIDO", "PERIODO_INVALIDO", "REPETIDA"
REASON = "motivo"

# Copies written out by one task at a time.
COPIES_AT_ONCE = 100_000


def fault() -> Column:
    """Why a single declaration cannot be used; null if it can."""
    def unless(ok: Column, reason: str) -> Column:
        return F.when(~F.coalesce(ok, F.lit(False)), reason)

    period = F.col("nu_ano_ref").rlike(r"\A[0-9]{4}\z") & F.col("nu_per_ref").between(1, 12)
    return F.coalesce(unless(F.col("nu_cnpj").rlike(r"\A[0-9]{14}\z"), INVALID_CNPJ), unless(period, INVALID_PERIOD))


def count_equal(declarations: DataFrame) -> DataFrame:
    """Distinct declarations with their fault (``motivo``) and how often each occurs (``_n``)."""
    return declarations.groupBy(*declarations.columns).agg(F.count("*").alias("_n")).withColumn(REASON, fault())


def accepted(counted: DataFrame) -> DataFrame:
    """One row for each distinct declaration without a fault."""
    return counted.where(f"{REASON} is null").drop(REASON, "_n")


def set_aside(counted: DataFrame) -> DataFrame:
    """Every faulty row, and all but one of equal rows, with the reason."""
    surplus = F.when(F.col(REASON).isNull(), F.col("_n") - 1).otherwise(F.col("_n"))
    rows = counted.withColumn("_n", surplus).where("_n > 0").withColumn(REASON, F.coalesce(REASON, F.lit(REPEATED)))
    blocks = rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES_AT_ONCE))))
    copies = F.least(F.col("_n") - F.col("_block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_n", "_block", "_copy")
