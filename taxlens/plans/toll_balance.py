"""Shipment/return reconciliation of toll manufacturing.

A *triple* is (filing, partner code, item): goods of one item sent to one
processor under one filing. The balance panel sums shipped, returned and
serviced quantity and value per triple. The unreturned lines allocate each
triple's returns to its shipments oldest first and keep the shipment lines
still waiting for goods.

Scale notes. The panel is a single conditional aggregate (map-side partial
aggregation, one shuffle on the triple). The oldest-first allocation needs,
for every shipment line, the quantity shipped before it in its triple. A
plain running sum over the triple would sort a hot triple in one task, so
the prefix is split in two: shipments are pre-aggregated per (triple, day),
a running sum over those day totals gives what earlier days shipped (at
most a few hundred rows per triple), and a running sum inside each
(triple, day) gives the rest. Null partner or item codes are values of
their own, so triples are joined null-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.functions.cfop import TOLL_CODES, is_return, is_service, is_shipment
from taxlens.operators.ranking import top_k_per_group

TRIPLE = ["identificadorarquivo", "cod_part", "cod_item"]

# Balance status labels: pending, settled, excess, unknown.
PENDENTE, OK, EXCESSO, ND = "Pendente", "OK", "Excesso", "N/D"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.select(*[left[k] for k in keys],
                         *[left[c] for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def shipment_balance(fluxo: DataFrame) -> DataFrame:
    """Per triple with toll lines: shipped, returned and serviced sums and balances."""
    q, v = F.col("qtd"), F.col("vl_item")
    z3, z2 = F.lit(0).cast("decimal(28,3)"), F.lit(0).cast("decimal(28,2)")

    def total(cond, col, zero):
        return F.coalesce(F.sum(F.when(cond, col)), zero)

    g = (fluxo.where(F.col("cfop").isin(TOLL_CODES)).groupBy(*TRIPLE)
         .agg(total(is_shipment(), q, z3).alias("qtd_remetida"),
              total(is_return(), q, z3).alias("qtd_retornada"),
              total(is_service(), q, z3).alias("qtd_industrializada"),
              total(is_shipment(), v, z2).alias("vl_remetido"),
              total(is_return(), v, z2).alias("vl_retornado"),
              total(is_service(), v, z2).alias("vl_industrializacao")))
    return g.select(*TRIPLE, "qtd_remetida", "qtd_retornada", "qtd_industrializada",
                    (F.col("qtd_remetida") - F.col("qtd_retornada")).alias("saldo_qtd"),
                    "vl_remetido", "vl_retornado", "vl_industrializacao",
                    (F.col("vl_remetido") - F.col("vl_retornado")).alias("saldo_valor"))


def status_of(saldo="saldo_qtd"):
    s = F.col(saldo)
    return (F.when(s.isNull(), F.lit(ND)).when(s == 0, F.lit(OK))
            .when(s > 0, F.lit(PENDENTE)).otherwise(F.lit(EXCESSO)))


def balance_status(balance: DataFrame) -> DataFrame:
    """The panel with its status: N/D (null), OK (0), Pendente (>0), Excesso (<0)."""
    return balance.withColumn("status", status_of())


def unreturned_shipments(fluxo: DataFrame) -> DataFrame:
    """Shipment lines with quantity still pending after oldest-first return allocation."""
    returned = (fluxo.where(is_return()).groupBy(*TRIPLE)
                .agg(F.coalesce(F.sum("qtd"), F.lit(0).cast("decimal(28,3)")).alias("_r")))
    ships = (fluxo.where(is_shipment())
             .select(*TRIPLE, "chv_nfe", "dt_doc", "qtd", "vl_item",
                     F.coalesce(F.col("qtd"), F.lit(0).cast("decimal(18,3)")).alias("_q")))
    zero = F.lit(0).cast("decimal(28,3)")
    # What earlier days shipped, from per-day totals.
    days = ships.groupBy(*TRIPLE, "dt_doc").agg(F.sum("_q").alias("_day"))
    before = Window.partitionBy(*TRIPLE).orderBy("dt_doc").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*TRIPLE, "dt_doc", F.coalesce(F.sum("_day").over(before), zero).alias("_c_days"))
    # What earlier lines of the same day shipped.
    in_day = (Window.partitionBy(*TRIPLE, "dt_doc")
              .orderBy(F.col("chv_nfe").asc_nulls_last(), F.col("qtd").asc_nulls_last(),
                       F.col("vl_item").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ships = ships.withColumn("_c_day", F.coalesce(F.sum("_q").over(in_day), zero))
    lines = _null_safe_join(ships, days, TRIPLE + ["dt_doc"])
    lines = _null_safe_join(lines, returned, TRIPLE, "left")
    shipped_before = F.col("_c_days") + F.col("_c_day")
    left_to_cover = F.greatest(F.coalesce(F.col("_r"), zero) - shipped_before, zero)
    pending = (F.col("_q") - F.least(F.col("_q"), left_to_cover)).cast("decimal(29,3)")
    return (lines.withColumn("qtd_pendente", pending).where(F.col("qtd_pendente") > 0)
            .select(*TRIPLE, "chv_nfe", "dt_doc", F.col("qtd").alias("qtd_remetida"), "qtd_pendente",
                    F.col("vl_item").alias("vl_remetido")))


def balance_by_declarant(balance: DataFrame) -> DataFrame:
    """Per filing: partners, items, balance sums and pending/settled/excess item counts."""
    s = F.col("saldo_qtd")

    def total(c, dtype):
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast(dtype)

    return balance.groupBy("identificadorarquivo").agg(
        F.countDistinct("cod_part").alias("parceiros"), F.countDistinct("cod_item").alias("itens"),
        total("qtd_remetida", "decimal(38,3)").alias("total_qtd_remetida"),
        total("vl_remetido", "decimal(38,2)").alias("total_vl_remetido"),
        total("qtd_retornada", "decimal(38,3)").alias("total_qtd_retornada"),
        total("vl_retornado", "decimal(38,2)").alias("total_vl_retornado"),
        total("vl_industrializacao", "decimal(38,2)").alias("total_vl_industrializacao"),
        total("saldo_qtd", "decimal(38,3)").alias("total_saldo_qtd"),
        total("saldo_valor", "decimal(38,2)").alias("total_saldo_valor"),
        F.count_if(s > 0).alias("itens_pendentes"), F.count_if(s == 0).alias("itens_ok"),
        F.count_if(s < 0).alias("itens_excesso"))


def filing_balance_totals(balance: DataFrame, filing: int) -> DataFrame:
    """Balance totals and status counts of one filing; a single row of zeros if unknown."""
    rows = balance.where(F.col("identificadorarquivo") == F.lit(filing).cast("bigint"))
    s = F.col("saldo_qtd")

    def total(c):
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast("decimal(38,2)")

    return rows.agg(total("vl_remetido").alias("vl_remetido"), total("vl_retornado").alias("vl_retornado"),
                    total("vl_industrializacao").alias("vl_industrializacao"),
                    total("saldo_valor").alias("saldo_valor"),
                    F.count_if(s > 0).alias("pendentes"), F.count_if(s == 0).alias("ok"),
                    F.count_if(s < 0).alias("excesso"))


def top_partner_balances(balance: DataFrame, k: int = 15) -> DataFrame:
    """Per filing, the ``k`` partner codes with the most shipped value."""
    g = (balance.where(F.col("cod_part").isNotNull()).groupBy("identificadorarquivo", "cod_part")
         .agg(F.sum("vl_remetido").alias("remetido"), F.sum("vl_retornado").alias("retornado"),
              F.sum("vl_industrializacao").alias("industrializado"), F.sum("saldo_valor").alias("saldo")))
    top = top_k_per_group(g, ["identificadorarquivo"], [F.col("remetido").desc_nulls_last(), "cod_part"], k)
    return top.select("identificadorarquivo", "posicao", "cod_part", "remetido", "retornado",
                      "industrializado", "saldo")


def unreturned_by_partner(unreturned: DataFrame) -> DataFrame:
    """Unreturned lines per partner code, largest shipped value first."""
    return (unreturned.groupBy("cod_part")
            .agg(F.count(F.lit(1)).alias("qtd_anomalias"), F.sum("qtd_remetida").alias("total_qtd_remetida"),
                 F.sum("vl_remetido").alias("total_vl_remetido"), F.sum("qtd_pendente").alias("total_qtd_pendente"),
                 F.countDistinct("cod_item").alias("itens_pendentes"),
                 F.countDistinct("chv_nfe").alias("notas_pendentes"),
                 F.min("dt_doc").alias("primeira_remessa"), F.max("dt_doc").alias("ultima_remessa"))
            .orderBy(F.col("total_vl_remetido").desc_nulls_last(), F.col("cod_part").asc_nulls_last()))


def filter_unreturned(unreturned: DataFrame, partners=None, min_value=0, min_qty=0) -> DataFrame:
    """Unreturned lines of the listed partners (all when empty) above active thresholds."""
    rows = unreturned
    if partners:
        rows = rows.where(F.col("cod_part").isin(list(partners)))
    if min_value and float(min_value) > 0:
        rows = rows.where(F.col("vl_remetido") >= F.lit(min_value))
    if min_qty and float(min_qty) > 0:
        rows = rows.where(F.col("qtd_pendente") >= F.lit(min_qty))
    return rows


def unreturned_kpis(selected: DataFrame) -> DataFrame:
    """Shipped value (not the pending part), line count and partners of selected lines."""
    return selected.agg(
        F.coalesce(F.sum("vl_remetido"), F.lit(0)).cast("decimal(38,2)").alias("vl_remetido"),
        F.count(F.lit(1)).alias("qtd_linhas"), F.countDistinct("cod_part").alias("qtd_parceiros"))


_TOLL = ", ".join(str(c) for c in TOLL_CODES)

SHIPMENT_BALANCE_SQL = f"""
SELECT identificadorarquivo, cod_part, cod_item, qtd_remetida, qtd_retornada, qtd_industrializada,
       qtd_remetida - qtd_retornada AS saldo_qtd, vl_remetido, vl_retornado, vl_industrializacao,
       vl_remetido - vl_retornado AS saldo_valor
FROM (SELECT identificadorarquivo, cod_part, cod_item,
        COALESCE(SUM(CASE WHEN cfop IN (5901, 6901) THEN qtd END), 0) AS qtd_remetida,
        COALESCE(SUM(CASE WHEN cfop IN (5902, 6902, 5903, 6903) THEN qtd END), 0) AS qtd_retornada,
        COALESCE(SUM(CASE WHEN cfop IN (5124, 6124, 5125, 6125) THEN qtd END), 0) AS qtd_industrializada,
        COALESCE(SUM(CASE WHEN cfop IN (5901, 6901) THEN vl_item END), 0) AS vl_remetido,
        COALESCE(SUM(CASE WHEN cfop IN (5902, 6902, 5903, 6903) THEN vl_item END), 0) AS vl_retornado,
        COALESCE(SUM(CASE WHEN cfop IN (5124, 6124, 5125, 6125) THEN vl_item END), 0) AS vl_industrializacao
      FROM fluxo_completo WHERE cfop IN ({_TOLL})
      GROUP BY identificadorarquivo, cod_part, cod_item)
"""

BALANCE_STATUS_SQL = f"""
SELECT *, CASE WHEN saldo_qtd IS NULL THEN 'N/D' WHEN saldo_qtd = 0 THEN 'OK'
               WHEN saldo_qtd > 0 THEN 'Pendente' ELSE 'Excesso' END AS status
FROM ({SHIPMENT_BALANCE_SQL})
"""

UNRETURNED_SHIPMENTS_SQL = """
WITH r AS (SELECT identificadorarquivo, cod_part, cod_item, COALESCE(SUM(qtd), 0) AS r
           FROM fluxo_completo WHERE cfop IN (5902, 6902, 5903, 6903)
           GROUP BY identificadorarquivo, cod_part, cod_item),
     s AS (SELECT identificadorarquivo, cod_part, cod_item, chv_nfe, dt_doc, qtd, vl_item,
                  COALESCE(qtd, 0) AS q,
                  COALESCE(SUM(COALESCE(qtd, 0)) OVER (
                    PARTITION BY identificadorarquivo, cod_part, cod_item
                    ORDER BY dt_doc, chv_nfe NULLS LAST, qtd NULLS LAST, vl_item NULLS LAST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c
           FROM fluxo_completo WHERE cfop IN (5901, 6901))
SELECT * FROM (
  SELECT s.identificadorarquivo, s.cod_part, s.cod_item, s.chv_nfe, s.dt_doc, s.qtd AS qtd_remetida,
         s.q - LEAST(s.q, GREATEST(0, COALESCE(r.r, 0) - s.c)) AS qtd_pendente, s.vl_item AS vl_remetido
  FROM s LEFT JOIN r ON s.identificadorarquivo = r.identificadorarquivo
    AND s.cod_part IS NOT DISTINCT FROM r.cod_part AND s.cod_item IS NOT DISTINCT FROM r.cod_item)
WHERE qtd_pendente > 0
"""

TOP_PARTNER_BALANCES_SQL = f"""
SELECT identificadorarquivo, posicao, cod_part, remetido, retornado, industrializado, saldo FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY identificadorarquivo
                               ORDER BY remetido DESC NULLS LAST, cod_part) AS posicao
  FROM (SELECT identificadorarquivo, cod_part, SUM(vl_remetido) AS remetido, SUM(vl_retornado) AS retornado,
               SUM(vl_industrializacao) AS industrializado, SUM(saldo_valor) AS saldo
        FROM ({SHIPMENT_BALANCE_SQL}) WHERE cod_part IS NOT NULL
        GROUP BY identificadorarquivo, cod_part))
WHERE posicao <= 15
"""

UNRETURNED_KPIS_SQL = f"""
SELECT COALESCE(SUM(vl_remetido), 0) AS vl_remetido, COUNT(*) AS qtd_linhas,
       COUNT(DISTINCT cod_part) AS qtd_parceiros
FROM ({UNRETURNED_SHIPMENTS_SQL})
"""

FILING_BALANCE_TOTALS_SQL = f"""
WITH b AS ({SHIPMENT_BALANCE_SQL}),
     f AS (SELECT identificadorarquivo FROM b GROUP BY 1 ORDER BY SUM(vl_remetido) DESC, identificadorarquivo LIMIT 1)
SELECT COALESCE(SUM(COALESCE(vl_remetido, 0)), 0) AS vl_remetido, COALESCE(SUM(COALESCE(vl_retornado, 0)), 0) AS vl_retornado,
       COALESCE(SUM(COALESCE(vl_industrializacao, 0)), 0) AS vl_industrializacao,
       COALESCE(SUM(COALESCE(saldo_valor, 0)), 0) AS saldo_valor,
       COUNT(*) FILTER (WHERE saldo_qtd > 0) AS pendentes, COUNT(*) FILTER (WHERE saldo_qtd = 0) AS ok,
       COUNT(*) FILTER (WHERE saldo_qtd < 0) AS excesso
FROM b WHERE identificadorarquivo IN (SELECT identificadorarquivo FROM f)
"""
