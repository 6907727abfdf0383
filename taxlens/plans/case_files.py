"""Sources of an audit file side by side.

All sources are stacked and summed once by their common key. That is one
shuffle in place of a chain of full joins, and no source multiplies another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.functions.cfop import RETURN, SHIPMENT, is_return, is_shipment


def _side_by_side(keys: list[str], sources: list[tuple[DataFrame, dict[str, Column]]], results: dict[str, Column]) -> DataFrame:
    """Stack the measures of every source and reduce them per key; a source has null for the others' measures."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [df.select(*keys, *[c.alias(name) for name, c in measures.items()]) for df, measures in sources])
    return stacked.groupBy(*keys).agg(*[c.alias(name) for name, c in results.items()])


def group_case_file(annual: DataFrame, books: DataFrame, credits: DataFrame, inflows: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per company group and year found in any source; a source without it gives null, no rule hit 0."""
    declared = ["faturamento_total", "debitos_total", "creditos_total", "icms_recolher_total"]
    yearly = ["vl_entradas", "vl_entradas_comerciais", "vl_producao_propria"]
    booked = {"efd_debitos": "vl_tot_debitos", "efd_creditos": "vl_tot_creditos", "efd_icms": "vl_icms_recolher"}
    sums = [*declared, *booked, "vl_credito"]
    return _side_by_side(["cnpj_raiz", "ano"], [
        (annual, {c: F.col(c) for c in declared}), (books, {name: F.col(c) for name, c in booked.items()}),
        (credits, {"vl_credito": F.col("vl_credito_presumido")}), (inflows, {c: F.col(c) for c in yearly}),
        (flags, {"flag": F.col("flag")}),
    ], {c: F.sum(c).cast("decimal(28,2)") for c in sums} | {c: F.max(c) for c in yearly} | {"qtd_indicios": F.count("flag")})


def filing_case_file(lines: DataFrame, production: DataFrame, inventory: DataFrame, held: DataFrame) -> DataFrame:
    """One row per toll filing and item found in any source; a source without it gives 0.

    Stock held for others is that of the latest month the filing reports.
    """
    latest = held.groupBy("identificadorarquivo").agg(F.max("mes_referencia").alias("_latest"))
    held = held.join(latest, "identificadorarquivo")
    sums = {"qtd_remetida": 3, "qtd_retornada": 3, "qtd_consumida": 3, "vl_inventario": 2, "qtd_terceiros": 3}
    return _side_by_side(["identificadorarquivo", "cod_item"], [
        (lines.where(F.col("cfop").isin(SHIPMENT + RETURN)),
         {"qtd_remetida": F.when(is_shipment(), F.col("qtd")), "qtd_retornada": F.when(is_return(), F.col("qtd"))}),
        (production.where("cod_insumo is not null").withColumn("cod_item", F.col("cod_insumo")), {"qtd_consumida": F.col("qtd_consumida")}),
        (inventory, {"vl_inventario": F.col("vl_item")}),
        (held, {"qtd_terceiros": F.when(F.col("mes_referencia") == F.col("_latest"), F.col("qtd"))}),
    ], {c: F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal(28,{places})") for c, places in sums.items()})
