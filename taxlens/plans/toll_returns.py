"""How long goods sent out for processing stay away.

Returns settle the shipments of the same filing, partner and item oldest
first. Both sides are laid end to end by quantity, each line covering a
stretch as long as its quantity; a return settles the shipments whose
stretches it overlaps. No pairs are searched: every line's start is put in one
order, and at each start the shipment and the return that are current there
overlap up to the nearer of their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.cfop import RETURN, SHIPMENT, is_return
from taxlens.operators.running import in_slices, last_known, sum_before
from taxlens.plans.toll_balance import TRIPLE


def partner_return_lag(fluxo: DataFrame) -> DataFrame:
    """One row per shipment line and return line that settles some of it, with the days between them.

    Only lines with a positive quantity take part. ``dias`` is negative where
    the return is dated before the shipment; what never came back, or came
    back in excess, gives no row.
    """
    lines = (fluxo.where(F.col("cfop").isin(SHIPMENT + RETURN) & (F.col("qtd") > 0))
             .select(*TRIPLE, is_return().alias("_back"), "chv_nfe", "dt_doc", "qtd"))
    side, oldest_first = [*TRIPLE, "_back"], [F.col("dt_doc").asc(), F.col("chv_nfe").asc_nulls_last(), F.col("qtd").asc()]
    laid = sum_before(in_slices(lines, side, oldest_first), side, oldest_first, "qtd", "_from")
    line = F.struct("chv_nfe", "dt_doc", "qtd", (F.col("_from") + F.col("qtd")).alias("end"))
    starts = laid.select(*TRIPLE, "_from", F.when(~F.col("_back"), line).alias("shipment"), F.when(F.col("_back"), line).alias("back"))
    current = last_known(in_slices(starts, TRIPLE, ["_from"]), TRIPLE, "_from", ["shipment", "back"])
    # Of two lines that start at one place, the first row still sees the other side's preceding line, which ends there.
    settled = F.least("shipment.end", "back.end") - F.col("_from")
    return (current.where("shipment is not null and back is not null").withColumn("_settled", settled).where("_settled > 0")
            .select(*TRIPLE, F.col("shipment.chv_nfe").alias("chv_remessa"), F.col("shipment.dt_doc").alias("dt_remessa"),
                    F.col("shipment.qtd").alias("qtd_remetida"), F.col("back.chv_nfe").alias("chv_retorno"),
                    F.col("back.dt_doc").alias("dt_retorno"), F.col("_settled").cast("decimal(18,3)").alias("qtd_baixada"),
                    F.date_diff("back.dt_doc", "shipment.dt_doc").alias("dias")))
