"""Toll balances and assessments held against what other books say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.cfop import RETURN, SHIPMENT, is_shipment
from taxlens.plans.toll_balance import TRIPLE
from taxlens.plans.toll_production import assessment_series


def stock_vs_balance(lines: DataFrame, stock: DataFrame, month: int) -> DataFrame:
    """Per filing, partner and item: goods still out at the end of ``month`` against the stock its processor reports.

    A positive ``diferenca`` is missing from the processor's books, a negative
    one lies there without an open balance.
    """
    shipped = F.when(is_shipment(), F.col("qtd")).otherwise(-F.col("qtd"))
    out = lines.where(F.col("cfop").isin(SHIPMENT + RETURN) & (F.col("mes_referencia") <= month)).select(*TRIPLE, shipped.alias("out"))
    held = stock.where(F.col("mes_referencia") == month).select(*TRIPLE, F.col("qtd").alias("held"))
    sums = out.unionByName(held, allowMissingColumns=True).groupBy(*TRIPLE).agg(
        F.coalesce(F.sum("out"), F.lit(0)).cast("decimal(29,3)").alias("saldo_qtd"),
        F.coalesce(F.sum("held"), F.lit(0)).cast("decimal(28,3)").alias("qtd_estoque"))
    return sums.where("saldo_qtd > 0 or qtd_estoque > 0").withColumn("diferenca", F.col("saldo_qtd") - F.col("qtd_estoque"))


def assessment_vs_declaration(adjustments: DataFrame, declarations: DataFrame) -> DataFrame:
    """Per taxpayer and month: digital-book assessment beside what its group declared; a missing side is null."""
    month, group = ["codigocnpj", "ano", "mes"], F.substring("codigocnpj", 1, 8).alias("_group")
    measures = {"efd_debitos": "vl_debitos", "efd_creditos": "vl_creditos", "efd_icms": "vl_recolher"}
    booked = (assessment_series(adjustments)
              .groupBy("codigocnpj", F.col("ano_referencia").alias("ano"), F.col("mes_referencia").alias("mes"))
              .agg(*[F.sum(c).alias(name) for name, c in measures.items()]))
    totals = {"debitos_total": "vl_tot_deb", "creditos_total": "vl_tot_cred", "icms_recolher_total": "vl_deb_recolher"}
    year = F.expr("try_cast(nu_ano_ref AS INT)")
    declared = (declarations.where((F.col("sn_cancelada") == 0) & year.isNotNull())
                .groupBy(F.substring("nu_cnpj", 1, 8).alias("_group"), year.alias("ano"), F.col("nu_per_ref").alias("mes"))
                .agg(*[F.sum(F.coalesce(c, F.lit(0))).cast("decimal(28,2)").alias(name) for name, c in totals.items()]))
    of_taxpayer = adjustments.select("codigocnpj", group).distinct().join(declared, "_group").drop("_group")
    pairs = dict(zip(["dif_debitos", "dif_creditos", "dif_icms"], zip(totals, measures)))
    return of_taxpayer.join(booked, month, "full").select(
        *month, *totals, *measures, *[(F.col(a) - F.col(b)).alias(name) for name, (a, b) in pairs.items()])


STOCK_VS_BALANCE_SQL = """
WITH m AS (SELECT MAX(mes_referencia) AS m FROM estoque_industrializador),
     a AS (SELECT identificadorarquivo, cod_part, cod_item, CASE WHEN cfop IN (5901, 6901) THEN qtd ELSE -qtd END AS b, NULL AS s
           FROM fluxo_completo, m WHERE cfop IN (5901, 6901, 5902, 6902, 5903, 6903) AND mes_referencia <= m
           UNION ALL SELECT identificadorarquivo, cod_part, cod_item, NULL, qtd FROM estoque_industrializador, m WHERE mes_referencia = m)
SELECT *, saldo_qtd - qtd_estoque AS diferenca
FROM (SELECT identificadorarquivo, cod_part, cod_item, COALESCE(SUM(b), 0) AS saldo_qtd, COALESCE(SUM(s), 0) AS qtd_estoque FROM a GROUP BY ALL)
WHERE saldo_qtd > 0 OR qtd_estoque > 0
"""

ASSESSMENT_VS_DECLARATION_SQL = """
WITH e AS (SELECT codigocnpj, ano_referencia AS ano, mes_referencia AS mes, SUM(vl_debitos) AS efd_debitos,
                  SUM(vl_creditos) AS efd_creditos, SUM(vl_recolher) AS efd_icms
           FROM series GROUP BY ALL),
     d AS (SELECT substr(nu_cnpj, 1, 8) AS g, TRY_CAST(nu_ano_ref AS INTEGER) AS ano, nu_per_ref AS mes, SUM(COALESCE(vl_tot_deb, 0)) AS debitos_total,
                  SUM(COALESCE(vl_tot_cred, 0)) AS creditos_total, SUM(COALESCE(vl_deb_recolher, 0)) AS icms_recolher_total
           FROM dime_encomenda WHERE sn_cancelada = 0 AND TRY_CAST(nu_ano_ref AS INTEGER) IS NOT NULL GROUP BY ALL),
     t AS (SELECT codigocnpj, d.* EXCLUDE g FROM (SELECT DISTINCT codigocnpj FROM ajustes_e111) JOIN d ON g = substr(codigocnpj, 1, 8))
SELECT *, debitos_total - efd_debitos AS dif_debitos, creditos_total - efd_creditos AS dif_creditos, icms_recolher_total - efd_icms AS dif_icms
FROM t FULL JOIN e USING (codigocnpj, ano, mes)
"""
