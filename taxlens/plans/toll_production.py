"""Production orders, inventory, third-party stock and monthly assessments of toll filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.cfop import is_shipment
from taxlens.operators.ranking import top_k_per_group

# Status of a consumed input: shipped out for toll processing or not.
COM_REMESSA, SEM_REMESSA = "COM_REMESSA", "SEM_REMESSA"


def production_without_shipment(producao: DataFrame, fluxo: DataFrame) -> DataFrame:
    """Per filing and consumed input: consumption and whether the filing ever shipped it."""
    consumed = (producao.where(F.col("cod_insumo").isNotNull())
                .groupBy("identificadorarquivo", "cod_insumo")
                .agg(F.sum("qtd_consumida").alias("qtd_consumida")))
    shipped = (fluxo.where(is_shipment()).select("identificadorarquivo", F.col("cod_item").alias("cod_insumo"))
               .distinct().withColumn("_s", F.lit(True)))
    return (consumed.join(shipped, ["identificadorarquivo", "cod_insumo"], "left")
            .select("identificadorarquivo", "cod_insumo", "qtd_consumida",
                    F.when(F.col("_s"), F.lit(COM_REMESSA)).otherwise(F.lit(SEM_REMESSA)).alias("status")))


def unshipped_production_kpis(statuses_df: DataFrame, statuses=None) -> DataFrame:
    """Per filing: rows and distinct inputs among inputs with the chosen statuses."""
    rows = statuses_df.where(F.col("status").isin(list(statuses))) if statuses else statuses_df
    return rows.groupBy("identificadorarquivo").agg(F.count(F.lit(1)).alias("registros"),
                                                    F.countDistinct("cod_insumo").alias("insumos"))


def production_kpis(producao: DataFrame) -> DataFrame:
    """Per filing: distinct production orders, products and inputs."""
    return producao.groupBy("identificadorarquivo").agg(
        F.countDistinct("cod_doc_op").alias("ordens"), F.countDistinct("cod_produzido").alias("produtos"),
        F.countDistinct("cod_insumo").alias("insumos"))


BOM_KEY = ["identificadorarquivo", "desc_produzido", "cod_insumo", "desc_insumo"]


def bill_of_materials(producao: DataFrame) -> DataFrame:
    """Per filing, product and input: consumption, output (each order once) and their ratio.

    An order's output repeats on each of its input rows, so output is taken
    once per order (its largest value) before summing over the orders.
    """
    rows = producao.where(F.col("desc_produzido").isNotNull() & F.col("cod_insumo").isNotNull())
    per_order = (rows.groupBy(*BOM_KEY, "cod_doc_op")
                 .agg(F.sum("qtd_consumida").alias("_c"), F.max("qtd_produzida").alias("_p")))
    g = per_order.groupBy(*BOM_KEY).agg(
        F.coalesce(F.sum("_c"), F.lit(0).cast("decimal(28,3)")).cast("decimal(28,3)")
        .alias("total_insumo_consumido"),
        F.sum("_p").cast("decimal(28,3)").alias("produzido"))
    p = F.col("produzido")
    return g.select(*BOM_KEY, "total_insumo_consumido", "produzido",
                    F.when(p > 0, F.col("total_insumo_consumido").cast("double") / p.cast("double"))
                    .alias("razao_insumo_por_produto"))


def top_inputs(bom: DataFrame, product: str | None = None, k: int = 20) -> DataFrame:
    """Per filing, the ``k`` inputs with the highest consumption (ratio shown alongside)."""
    rows = bom if product is None else bom.where(F.col("desc_produzido") == product)
    top = top_k_per_group(rows, ["identificadorarquivo"],
                          [F.col("total_insumo_consumido").desc_nulls_last(), "desc_produzido", "cod_insumo",
                           "desc_insumo"], k)
    return top.select("identificadorarquivo", "posicao", "desc_produzido", "cod_insumo", "desc_insumo",
                      "total_insumo_consumido", "razao_insumo_por_produto")


def top_products(producao: DataFrame, k: int = 15) -> DataFrame:
    """Per filing, the ``k`` products with the largest summed output (summed as stored)."""
    g = (producao.where(F.col("cod_produzido").isNotNull() & F.col("desc_produzido").isNotNull())
         .groupBy("identificadorarquivo", "cod_produzido", "desc_produzido")
         .agg(F.sum("qtd_produzida").alias("total_produzido")))
    top = top_k_per_group(g, ["identificadorarquivo"],
                          [F.col("total_produzido").desc_nulls_last(), "cod_produzido", "desc_produzido"], k)
    return top.select("identificadorarquivo", "posicao", "cod_produzido", "desc_produzido", "total_produzido")


def inventory_summary(inventario: DataFrame) -> DataFrame:
    """Per filing and ownership type: distinct items, total value and distinct partners."""
    return (inventario.groupBy("identificadorarquivo", F.col("propriedade_desc").alias("propriedade"))
            .agg(F.countDistinct("cod_item").alias("qtd_itens"), F.sum("vl_item").alias("vl_total"),
                 F.countDistinct("cod_part").alias("qtd_parceiros")))


def inventory_by_ownership(inventario: DataFrame) -> DataFrame:
    """Per filing and ownership description: distinct items, value and priced lines."""
    return (inventario.where(F.col("propriedade_desc").isNotNull())
            .groupBy("identificadorarquivo", "propriedade_desc")
            .agg(F.countDistinct("cod_item").alias("qtd_itens"),
                 F.coalesce(F.sum("vl_item"), F.lit(0).cast("decimal(28,2)")).alias("valor_total"),
                 F.count("vl_item").alias("qtd_registros")))


def sector_inventory(summary: DataFrame) -> DataFrame:
    """Per ownership type over all filings: items, value, partners and filings."""
    return summary.groupBy("propriedade").agg(
        F.sum("qtd_itens").alias("qtd_itens"), F.sum("vl_total").alias("vl_total"),
        F.sum("qtd_parceiros").alias("qtd_parceiros"),
        F.countDistinct("identificadorarquivo").alias("contribuintes"))


def stock_summary(estoque: DataFrame) -> DataFrame:
    """Per filing and month: distinct items, total quantity and distinct owners."""
    return (estoque.groupBy("identificadorarquivo", "mes_referencia")
            .agg(F.countDistinct("cod_item").alias("qtd_itens"), F.sum("qtd").alias("qtd_total"),
                 F.countDistinct("cod_part").alias("qtd_parceiros")))


def sector_stock(summary: DataFrame) -> DataFrame:
    """Per month over all filings: items, quantity, owners and filings."""
    return (summary.groupBy("mes_referencia")
            .agg(F.sum("qtd_itens").alias("qtd_itens"), F.sum("qtd_total").alias("qtd_total"),
                 F.sum("qtd_parceiros").alias("qtd_parceiros"),
                 F.countDistinct("identificadorarquivo").alias("contribuintes"))
            .orderBy("mes_referencia"))


def top_stock_owners(estoque: DataFrame, k: int = 10) -> DataFrame:
    """Per filing, the ``k`` owners of third-party stock with the largest summed quantity."""
    g = (estoque.where(F.col("cod_part").isNotNull() & F.col("nome_proprietario").isNotNull())
         .groupBy("identificadorarquivo", "cod_part", "nome_proprietario")
         .agg(F.coalesce(F.sum("qtd"), F.lit(0).cast("decimal(28,3)")).alias("qtd_total"),
              F.countDistinct("cod_item").alias("itens")))
    top = top_k_per_group(g, ["identificadorarquivo"], [F.col("qtd_total").desc(), "cod_part",
                                                        "nome_proprietario"], k)
    return top.select("identificadorarquivo", "posicao", "cod_part", "nome_proprietario", "qtd_total", "itens")


ASSESSMENT_TOTALS = ["vl_debitos", "vl_creditos", "vl_aj_debitos", "vl_aj_creditos", "vl_sld_credor"]


def assessment_series(e111: DataFrame) -> DataFrame:
    """Monthly assessment totals per taxpayer and year, counted once per month and tax due."""
    keys = []
    for c in ASSESSMENT_TOTALS:
        keys += [F.col(c).isNull(), F.col(c)]
    first = F.min_by(F.struct(*ASSESSMENT_TOTALS), F.struct(*keys))
    return (e111.groupBy("codigocnpj", "ano_referencia", "mes_referencia", "vl_recolher")
            .agg(first.alias("r"))
            .select("codigocnpj", "ano_referencia", "mes_referencia", "vl_recolher",
                    *[F.col(f"r.{c}").alias(c) for c in ASSESSMENT_TOTALS]))


def top_adjustments(e111: DataFrame, k: int = 50) -> DataFrame:
    """Per taxpayer, the ``k`` adjustment codes with the largest total value."""
    g = (e111.where(F.col("cod_aj_apur").isNotNull() & F.col("descr_compl_aj").isNotNull())
         .groupBy("codigocnpj", "cod_aj_apur", "descr_compl_aj")
         .agg(F.coalesce(F.sum("vl_aj_apur"), F.lit(0).cast("decimal(28,2)")).alias("valor_total"),
              F.count("vl_aj_apur").alias("ocorrencias")))
    top = top_k_per_group(g, ["codigocnpj"], [F.col("valor_total").desc(), "cod_aj_apur", "descr_compl_aj"], k)
    return top.select("codigocnpj", "posicao", "cod_aj_apur", "descr_compl_aj", "valor_total", "ocorrencias")


PRODUCTION_WITHOUT_SHIPMENT_SQL = """
SELECT p.identificadorarquivo, p.cod_insumo, SUM(p.qtd_consumida) AS qtd_consumida,
       CASE WHEN EXISTS (SELECT 1 FROM fluxo_completo f WHERE f.identificadorarquivo = p.identificadorarquivo
                         AND f.cfop IN (5901, 6901) AND f.cod_item = p.cod_insumo)
            THEN 'COM_REMESSA' ELSE 'SEM_REMESSA' END AS status
FROM producao_descrita p WHERE p.cod_insumo IS NOT NULL
GROUP BY p.identificadorarquivo, p.cod_insumo
"""

PRODUCTION_KPIS_SQL = """
SELECT identificadorarquivo, COUNT(DISTINCT cod_doc_op) AS ordens, COUNT(DISTINCT cod_produzido) AS produtos,
       COUNT(DISTINCT cod_insumo) AS insumos FROM producao_descrita GROUP BY identificadorarquivo
"""

BILL_OF_MATERIALS_SQL = """
WITH o AS (SELECT identificadorarquivo, desc_produzido, cod_insumo, desc_insumo, cod_doc_op,
                  SUM(qtd_consumida) AS c, MAX(qtd_produzida) AS p
           FROM producao_descrita WHERE desc_produzido IS NOT NULL AND cod_insumo IS NOT NULL
           GROUP BY ALL)
SELECT identificadorarquivo, desc_produzido, cod_insumo, desc_insumo, COALESCE(SUM(c), 0) AS total_insumo_consumido,
       SUM(p) AS produzido,
       CASE WHEN SUM(p) > 0 THEN CAST(COALESCE(SUM(c), 0) AS DOUBLE) / CAST(SUM(p) AS DOUBLE) END
         AS razao_insumo_por_produto
FROM o GROUP BY identificadorarquivo, desc_produzido, cod_insumo, desc_insumo
"""

INVENTORY_SUMMARY_SQL = """
SELECT identificadorarquivo, propriedade_desc AS propriedade, COUNT(DISTINCT cod_item) AS qtd_itens,
       SUM(vl_item) AS vl_total, COUNT(DISTINCT cod_part) AS qtd_parceiros
FROM inventario GROUP BY identificadorarquivo, propriedade_desc
"""

INVENTORY_BY_OWNERSHIP_SQL = """
SELECT identificadorarquivo, propriedade_desc, COUNT(DISTINCT cod_item) AS qtd_itens,
       COALESCE(SUM(vl_item), 0) AS valor_total, COUNT(vl_item) AS qtd_registros
FROM inventario WHERE propriedade_desc IS NOT NULL GROUP BY identificadorarquivo, propriedade_desc
"""

SECTOR_INVENTORY_SQL = f"""
SELECT propriedade, SUM(qtd_itens) AS qtd_itens, SUM(vl_total) AS vl_total, SUM(qtd_parceiros) AS qtd_parceiros,
       COUNT(DISTINCT identificadorarquivo) AS contribuintes
FROM ({INVENTORY_SUMMARY_SQL}) GROUP BY propriedade
"""

STOCK_SUMMARY_SQL = """
SELECT identificadorarquivo, mes_referencia, COUNT(DISTINCT cod_item) AS qtd_itens, SUM(qtd) AS qtd_total,
       COUNT(DISTINCT cod_part) AS qtd_parceiros
FROM estoque_terceiros GROUP BY identificadorarquivo, mes_referencia
"""

SECTOR_STOCK_SQL = f"""
SELECT mes_referencia, SUM(qtd_itens) AS qtd_itens, SUM(qtd_total) AS qtd_total, SUM(qtd_parceiros) AS qtd_parceiros,
       COUNT(DISTINCT identificadorarquivo) AS contribuintes
FROM ({STOCK_SUMMARY_SQL}) GROUP BY mes_referencia
"""

ASSESSMENT_SERIES_SQL = """
SELECT codigocnpj, ano_referencia, mes_referencia, vl_recolher, vl_debitos, vl_creditos, vl_aj_debitos,
       vl_aj_creditos, vl_sld_credor FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY codigocnpj, ano_referencia, mes_referencia, vl_recolher
    ORDER BY vl_debitos NULLS LAST, vl_creditos NULLS LAST, vl_aj_debitos NULLS LAST, vl_aj_creditos NULLS LAST,
             vl_sld_credor NULLS LAST) AS rn FROM ajustes_e111) WHERE rn = 1
"""

UNSHIPPED_PRODUCTION_KPIS_SQL = f"""
SELECT identificadorarquivo, COUNT(*) AS registros, COUNT(DISTINCT cod_insumo) AS insumos
FROM ({PRODUCTION_WITHOUT_SHIPMENT_SQL}) GROUP BY identificadorarquivo
"""


def _top_sql(inner: str, part: str, order: str, k: int, columns: str) -> str:
    return f"""
SELECT {columns} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {part} ORDER BY {order}) AS posicao FROM ({inner}))
WHERE posicao <= {k}
"""


TOP_INPUTS_SQL = _top_sql(BILL_OF_MATERIALS_SQL, "identificadorarquivo",
                          "total_insumo_consumido DESC NULLS LAST, desc_produzido, cod_insumo, desc_insumo NULLS LAST",
                          20, "identificadorarquivo, posicao, desc_produzido, cod_insumo, desc_insumo, "
                              "total_insumo_consumido, razao_insumo_por_produto")

TOP_PRODUCTS_SQL = _top_sql("""SELECT identificadorarquivo, cod_produzido, desc_produzido,
                                      SUM(qtd_produzida) AS total_produzido FROM producao_descrita
                               WHERE cod_produzido IS NOT NULL AND desc_produzido IS NOT NULL GROUP BY 1, 2, 3""",
                            "identificadorarquivo", "total_produzido DESC NULLS LAST, cod_produzido, desc_produzido",
                            15, "identificadorarquivo, posicao, cod_produzido, desc_produzido, total_produzido")

TOP_STOCK_OWNERS_SQL = _top_sql("""SELECT identificadorarquivo, cod_part, nome_proprietario,
                                          COALESCE(SUM(qtd), 0) AS qtd_total, COUNT(DISTINCT cod_item) AS itens
                                   FROM estoque_terceiros WHERE cod_part IS NOT NULL AND nome_proprietario IS NOT NULL
                                   GROUP BY 1, 2, 3""",
                                "identificadorarquivo", "qtd_total DESC, cod_part, nome_proprietario", 10,
                                "identificadorarquivo, posicao, cod_part, nome_proprietario, qtd_total, itens")

TOP_ADJUSTMENTS_SQL = _top_sql("""SELECT codigocnpj, cod_aj_apur, descr_compl_aj, COALESCE(SUM(vl_aj_apur), 0) AS valor_total,
                                         COUNT(vl_aj_apur) AS ocorrencias FROM ajustes_e111
                                  WHERE cod_aj_apur IS NOT NULL AND descr_compl_aj IS NOT NULL GROUP BY 1, 2, 3""",
                               "codigocnpj", "valor_total DESC, cod_aj_apur, descr_compl_aj", 50,
                               "codigocnpj, posicao, cod_aj_apur, descr_compl_aj, valor_total, ocorrencias")
