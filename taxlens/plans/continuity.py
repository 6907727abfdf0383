"""Checks along the months of a taxpayer: credit carried from one to the next, and months without a declaration.

Rows are summed by month first. What is then put in time order is at most one
row for each month of the audit window, however many rows a taxpayer has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens.plans.warehouse import YEARS

MONEY = "decimal(28,2)"


def _month() -> Column:
    """Calendar months counted without a gap at the turn of the year."""
    return F.col("ano") * 12 + F.col("mes") - 1


def credit_carryover_breaks(monthly: DataFrame) -> DataFrame:
    """Months that bring forward another tax credit than the month before carried over.

    ``monthly`` are clean monthly declarations. Equal ones are a repeated load
    and count once; different ones of a month are added up. A positive
    ``diferenca`` is credit without cover, a negative one was dropped. The first
    month of an establishment and a month after a gap have nothing to be
    compared with; a reference month outside 1 to 12 is no calendar month.
    """
    totals = (monthly.where(F.col("mes").between(1, 12)).distinct().groupBy("cnpj_raiz", "cnpj", "ano", "mes")
              .agg(F.sum("vl_cred_mes_anterior").alias("vl_recebido"), F.sum("vl_cred_mes_seguinte").alias("_seguinte")))
    earlier = Window.partitionBy("cnpj").orderBy("_month")
    before = totals.withColumn("_month", _month()).select(
        "*", F.lag("_month").over(earlier).alias("_before"), F.lag("_seguinte").over(earlier).alias("vl_transportado"))
    return (before.where("_before = _month - 1 and vl_recebido != vl_transportado")
            .select("cnpj_raiz", "cnpj", "ano", "mes", "vl_recebido", "vl_transportado",
                    (F.col("vl_recebido") - F.col("vl_transportado")).alias("diferenca")))


def undeclared_activity(declarations: DataFrame, efd: DataFrame, credits: DataFrame, production: DataFrame,
                        years=YEARS) -> DataFrame:
    """Unbroken periods in which a group was active but no establishment of it filed a valid declaration.

    Debits in the digital books, presumed credit or own production make a month
    active. The sums cover all rows of a period's months, corrections included;
    a repeated row adds up. ``declarations`` are the raw ones, so that groups
    missing from the registry are found too.
    """
    def part(rows: DataFrame, sign: str, **sums: str) -> DataFrame:
        values = [F.col(sums[c]).cast("decimal(18,2)").alias(c) if c in sums else F.lit(None).cast("decimal(18,2)").alias(c)
                  for c in ("efd_icms", "vl_credito", "vl_producao")]
        return rows.select("cnpj_raiz", "ano", "mes", F.coalesce(F.col(sign) > 0, F.lit(False)).alias("_active"), *values)

    month = ["cnpj_raiz", "ano", "mes"]
    rows = reduce(DataFrame.unionByName, [
        part(efd, "vl_tot_debitos", efd_icms="vl_icms_recolher"),
        part(credits, "vl_credito_presumido", vl_credito="vl_credito_presumido"),
        part(production, "vl_producao_propria", vl_producao="vl_producao_propria")])
    values = ["efd_icms", "vl_credito", "vl_producao"]
    active = (rows.where(F.col("ano").between(*years) & F.col("mes").between(1, 12)).groupBy(*month)
              .agg(F.max("_active").alias("_active"), *(F.sum(v).alias(v) for v in values)).where("_active"))
    declared = declarations.where("sn_cancelada = 0").select(
        F.substring("nu_cnpj", 1, 8).alias("cnpj_raiz"), F.expr("try_cast(nu_ano_ref AS INT)").alias("ano"),
        F.col("nu_per_ref").alias("mes")).distinct()
    missing = active.join(declared, month, "left_anti").withColumn("_month", _month())
    # Months without a gap between them are equally far from their running number.
    period = F.col("_month") - F.row_number().over(Window.partitionBy("cnpj_raiz").orderBy("_month"))
    text = F.format_string("%04d-%02d", "ano", "mes")
    return (missing.select("*", period.alias("_period"), text.alias("_text")).groupBy("cnpj_raiz", "_period")
            .agg(F.min("_text").alias("periodo_inicio"), F.max("_text").alias("periodo_fim"), F.count("*").cast("int").alias("qtd_meses"),
                 *(F.coalesce(F.sum(v), F.lit(0)).cast(MONEY).alias(v) for v in values)).drop("_period"))


# Equivalent DuckDB SQL, for the tests.
CREDIT_CARRYOVER_BREAKS_SQL = """
WITH rows AS (SELECT DISTINCT nu_ie, nu_cnpj, TRY_CAST(nu_ano_ref AS INTEGER) AS ano, nu_per_ref, qt_funcionarios,
                     COALESCE(COLUMNS('^vl_'), 0) AS '\\0'
              FROM dime_declaracoes
              WHERE sn_cancelada = 0 AND TRY_CAST(nu_ano_ref AS INTEGER) BETWEEN 2020 AND 2024 AND nu_per_ref BETWEEN 1 AND 12
                AND substr(nu_cnpj, 1, 8) IN (SELECT cnpj_raiz FROM cadastro WHERE cnpj_raiz IS NOT NULL)),
     m AS (SELECT nu_cnpj AS cnpj, make_date(ano, nu_per_ref, 1) AS month, SUM(vl_cred_mes_anterior) AS received, SUM(vl_cred_mes_seguinte) AS carried
           FROM rows GROUP BY ALL)
SELECT substr(m.cnpj, 1, 8) AS cnpj_raiz, m.cnpj, CAST(year(m.month) AS INTEGER) AS ano, CAST(month(m.month) AS INTEGER) AS mes,
       m.received AS vl_recebido, b.carried AS vl_transportado, m.received - b.carried AS diferenca
FROM m JOIN m b ON b.cnpj = m.cnpj AND b.month + INTERVAL 1 MONTH = m.month WHERE m.received <> b.carried
"""

UNDECLARED_ACTIVITY_SQL = """
WITH months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
     e AS (SELECT cnpj_raiz, ano, mes, MAX(vl_tot_debitos) AS most, SUM(vl_icms_recolher) AS total FROM efd_e110 GROUP BY ALL),
     c AS (SELECT cnpj_raiz, ano, mes, MAX(vl_credito_presumido) AS most, SUM(vl_credito_presumido) AS total FROM dcip GROUP BY ALL),
     p AS (SELECT cnpj_raiz, ano, mes, MAX(vl_producao_propria) AS most, SUM(vl_producao_propria) AS total FROM producao_mensal GROUP BY ALL),
     d AS (SELECT DISTINCT substr(nu_cnpj, 1, 8) AS cnpj_raiz, TRY_CAST(nu_ano_ref AS INTEGER) AS ano, nu_per_ref AS mes
           FROM dime_declaracoes WHERE sn_cancelada = 0),
     g AS (SELECT cnpj_raiz FROM e UNION SELECT cnpj_raiz FROM c UNION SELECT cnpj_raiz FROM p),
     every AS (SELECT g.cnpj_raiz, month, e.total AS e, c.total AS c, p.total AS p,
                      COALESCE(GREATEST(e.most, c.most, p.most) > 0, FALSE) AND d.mes IS NULL AS missing
               FROM g CROSS JOIN months
               LEFT JOIN e ON (e.cnpj_raiz, e.ano, e.mes) = (g.cnpj_raiz, year(month), month(month))
               LEFT JOIN c ON (c.cnpj_raiz, c.ano, c.mes) = (g.cnpj_raiz, year(month), month(month))
               LEFT JOIN p ON (p.cnpj_raiz, p.ano, p.mes) = (g.cnpj_raiz, year(month), month(month))
               LEFT JOIN d ON (d.cnpj_raiz, d.ano, d.mes) = (g.cnpj_raiz, year(month), month(month))),
     runs AS (SELECT *, COUNT(*) FILTER (WHERE NOT missing) OVER (PARTITION BY cnpj_raiz ORDER BY month) AS run FROM every)
SELECT cnpj_raiz, strftime(MIN(month), '%Y-%m') AS periodo_inicio, strftime(MAX(month), '%Y-%m') AS periodo_fim,
       CAST(COUNT(*) AS INTEGER) AS qtd_meses, COALESCE(SUM(e), 0) AS efd_icms, COALESCE(SUM(c), 0) AS vl_credito, COALESCE(SUM(p), 0) AS vl_producao
FROM runs WHERE missing GROUP BY cnpj_raiz, run
"""
