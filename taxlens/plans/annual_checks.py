"""Further annual cross-checks: late filings and presumed credit against book adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.plans.warehouse import YEARS, registered_roots


def late_filings(raw: DataFrame, cadastro: DataFrame, years=YEARS) -> DataFrame:
    """Per group and year: valid filings, those received late, the longest delay and the late share.

    A filing is late when it was received after the last day of the month
    following its reference month. Only valid (not cancelled) filings of
    registered groups in ``years`` count, as in the monthly table. A filing
    whose reference month is not 1 to 12 has no due date and is left out.
    """
    lo, hi = years
    year = F.expr("try_cast(nu_ano_ref AS INT)")
    period_start = F.make_date(year, F.col("nu_per_ref"), F.lit(1))
    due = F.last_day(F.add_months(period_start, 1))
    received = F.to_date("dt_recepcao")
    rows = (raw.where((F.col("sn_cancelada") == 0) & year.between(lo, hi) & F.col("nu_per_ref").between(1, 12))
            .select(F.substring("nu_cnpj", 1, 8).alias("cnpj_raiz"), year.alias("ano"),
                    F.datediff(received, due).alias("_atraso"))
            .join(registered_roots(cadastro), "cnpj_raiz", "left_semi"))
    late = F.col("_atraso") > 0
    g = rows.groupBy("cnpj_raiz", "ano").agg(
        F.count(F.lit(1)).alias("qtd_declaracoes"), F.count_if(late).alias("qtd_atrasadas"),
        F.max(F.when(late, F.col("_atraso"))).alias("max_atraso_dias"))
    return g.withColumn("pct_atrasadas",
                        F.lit(100.0) * F.col("qtd_atrasadas") / F.col("qtd_declaracoes"))


def credit_vs_book_adjustments(dcip: DataFrame, efd: DataFrame) -> DataFrame:
    """Presumed credit claimed per group and year against the credit adjustments booked in the books.

    Presumed credit enters the digital books as a credit adjustment, so the
    two should move together; a missing side gives nulls and no difference.
    """
    claimed = dcip.groupBy("cnpj_raiz", "ano").agg(F.sum("vl_credito_presumido").alias("dcip_credito"))
    booked = efd.groupBy("cnpj_raiz", "ano").agg(F.sum("vl_tot_aj_creditos").alias("efd_ajustes_credito"))
    j = claimed.join(booked, ["cnpj_raiz", "ano"], "full")
    return j.select("cnpj_raiz", "ano", "dcip_credito", "efd_ajustes_credito",
                    (F.col("dcip_credito") - F.col("efd_ajustes_credito")).alias("diferenca"))


def credit_without_production_months(credits: DataFrame, production: DataFrame) -> DataFrame:
    """Months in which a group books TTD47 or TTD372 credit while no establishment of it produces anything."""
    month = ["cnpj_raiz", "ano", "mes"]
    booked = (credits.where(F.col("tipo_beneficio").isin("TTD47", "TTD372")).groupBy(*month)
              .agg(F.sum("vl_credito_presumido").alias("vl_credito")).where("vl_credito > 0"))
    return booked.join(production.where("vl_producao_propria > 0"), month, "left_anti")



# Equivalent DuckDB SQL, for the tests.
LATE_FILINGS_SQL = """
WITH r AS (SELECT substr(nu_cnpj, 1, 8) AS cnpj_raiz, TRY_CAST(nu_ano_ref AS INTEGER) AS ano,
                  date_diff('day', last_day(make_date(TRY_CAST(nu_ano_ref AS INTEGER), nu_per_ref, 1) + INTERVAL 1 MONTH),
                            CAST(dt_recepcao AS DATE)) AS atraso
           FROM dime_declaracoes
           WHERE sn_cancelada = 0 AND TRY_CAST(nu_ano_ref AS INTEGER) BETWEEN 2020 AND 2024 AND nu_per_ref BETWEEN 1 AND 12
             AND substr(nu_cnpj, 1, 8) IN (SELECT cnpj_raiz FROM cadastro WHERE cnpj_raiz IS NOT NULL))
SELECT cnpj_raiz, ano, COUNT(*) AS qtd_declaracoes, COUNT(*) FILTER (WHERE atraso > 0) AS qtd_atrasadas,
       MAX(atraso) FILTER (WHERE atraso > 0) AS max_atraso_dias,
       100.0 * COUNT(*) FILTER (WHERE atraso > 0) / COUNT(*) AS pct_atrasadas
FROM r GROUP BY cnpj_raiz, ano
"""

CREDIT_VS_BOOK_ADJUSTMENTS_SQL = """
WITH c AS (SELECT cnpj_raiz, ano, SUM(vl_credito_presumido) AS dcip_credito FROM dcip GROUP BY 1, 2),
     b AS (SELECT cnpj_raiz, ano, SUM(vl_tot_aj_creditos) AS efd_ajustes_credito FROM efd_e110 GROUP BY 1, 2)
SELECT COALESCE(c.cnpj_raiz, b.cnpj_raiz) AS cnpj_raiz, COALESCE(c.ano, b.ano) AS ano, c.dcip_credito,
       b.efd_ajustes_credito, c.dcip_credito - b.efd_ajustes_credito AS diferenca
FROM c FULL OUTER JOIN b ON c.cnpj_raiz = b.cnpj_raiz AND c.ano = b.ano
"""

CREDIT_WITHOUT_PRODUCTION_MONTHS_SQL = """
SELECT cnpj_raiz, ano, mes, SUM(vl_credito_presumido) AS vl_credito
FROM dcip d
WHERE tipo_beneficio IN ('TTD47', 'TTD372')
  AND NOT EXISTS (FROM producao_mensal p WHERE p.cnpj_raiz = d.cnpj_raiz AND p.ano = d.ano AND p.mes = d.mes AND p.vl_producao_propria > 0)
GROUP BY ALL HAVING SUM(vl_credito_presumido) > 0
"""
