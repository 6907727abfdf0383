"""Per-taxpayer toll views: a taxpayer's lines as declarant or as participant.

A party is a CNPJ of the toll registry; its filings are the registry's filing
ids for it. A line belongs to a party through its filing (declarant), its
participant CNPJ (participant), or both. The lines are read once: each gets
the list of its parties by two equi-joins with the registry (AQE broadcasts
that side when its measured size allows, and splits a skewed partner key
otherwise) and is then repeated for each party of the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.cfop import cfop_label, is_return, is_shipment
from taxlens.operators.ranking import top_k_per_group
from taxlens.plans.toll_balance import SHIPMENT_BALANCE_SQL, UNRETURNED_SHIPMENTS_SQL

LINE_COLUMNS = ["identificadorarquivo", "chv_nfe", "cod_part", "cnpj_participante", "cod_item", "cfop",
                "mes_referencia", "dt_doc", "qtd", "vl_item", "vl_icms"]
PARTY_FLOW_COLUMNS = ["party_cnpj", "papel"] + LINE_COLUMNS


def party_filings(mapa: DataFrame) -> DataFrame:
    return mapa.select(F.col("codigocnpj").alias("party_cnpj"), "identificadorarquivo").distinct()


def parties(mapa: DataFrame) -> DataFrame:
    return mapa.select(F.col("codigocnpj").alias("party_cnpj")).distinct()


def for_each_party(rows: DataFrame, partner: str, mapa: DataFrame) -> DataFrame:
    """``rows`` once for every party: the taxpayers of the row's filing and, if registered, the one in ``partner``.

    ``party_cnpj`` names the party and ``papel`` its part in the row: declarante, participante or ambos.
    """
    declarants = (party_filings(mapa).groupBy(F.col("identificadorarquivo").alias("_filing"))
                  .agg(F.collect_set("party_cnpj").alias("_declarants")))
    registered = parties(mapa).withColumnRenamed("party_cnpj", "_registered")
    linked = (rows.join(declarants, rows["identificadorarquivo"] == F.col("_filing"), "left")
              .join(registered, rows[partner] == F.col("_registered"), "left")
              .withColumn("_declarants", F.coalesce("_declarants", F.array().cast("array<string>"))))
    everyone = F.array_compact(F.array_union("_declarants", F.array("_registered")))
    declares = F.array_contains("_declarants", F.col("party_cnpj"))
    return (linked.withColumn("party_cnpj", F.explode(everyone))
            .withColumn("papel", F.when(~declares, "participante").when(F.col(partner) == F.col("party_cnpj"), "ambos").otherwise("declarante"))
            .drop("_filing", "_declarants", "_registered"))


def party_flows_with_names(fluxo: DataFrame, mapa: DataFrame) -> DataFrame:
    """Party flows carrying the line's partner name as well."""
    lines = fluxo.select(*LINE_COLUMNS, "nome_participante")
    return for_each_party(lines, "cnpj_participante", mapa).select(*PARTY_FLOW_COLUMNS, "nome_participante")


def party_flows(fluxo: DataFrame, mapa: DataFrame) -> DataFrame:
    """Each registered taxpayer's lines as declarant, participant or both, once per taxpayer."""
    return party_flows_with_names(fluxo, mapa).select(*PARTY_FLOW_COLUMNS)


def party_anomalies(flows: DataFrame, unreturned: DataFrame, mapa: DataFrame) -> DataFrame:
    """Per party: unreturned lines whose invoice key occurs among the party's flows."""
    invoices = flows.where(F.col("chv_nfe").isNotNull()).select("party_cnpj", "chv_nfe").distinct()
    hits = (unreturned.where(F.col("chv_nfe").isNotNull()).select("chv_nfe")
            .join(invoices, "chv_nfe", "inner").groupBy("party_cnpj")
            .agg(F.count(F.lit(1)).alias("qtd_anomalias")))
    return parties(mapa).join(hits, "party_cnpj", "left").select(
        "party_cnpj", F.coalesce(F.col("qtd_anomalias"), F.lit(0)).cast("bigint").alias("qtd_anomalias"))


def party_balance(balance: DataFrame, mapa: DataFrame) -> DataFrame:
    """Per party: pending balance value of panel rows of its filings or of its partner code.

    A panel row matching both ways counts once.
    """
    return for_each_party(balance, "cod_part", mapa).groupBy("party_cnpj").agg(F.sum("saldo_valor").alias("saldo_pendente"))


def party_kpis(flows: DataFrame, balance: DataFrame, anomalies: DataFrame, mapa: DataFrame) -> DataFrame:
    """Per party: lines, shipped/returned value, pending balance, partners, items, invoices, anomalies."""
    z = F.lit(0).cast("decimal(28,2)")
    f = flows.groupBy("party_cnpj").agg(
        F.count(F.lit(1)).alias("total_operacoes"),
        F.coalesce(F.sum(F.when(is_shipment(), F.col("vl_item"))), z).alias("vl_remessas"),
        F.coalesce(F.sum(F.when(is_return(), F.col("vl_item"))), z).alias("vl_retornos"),
        F.countDistinct("cod_part").alias("qtd_parceiros"), F.countDistinct("cod_item").alias("qtd_itens"),
        F.countDistinct("chv_nfe").alias("qtd_notas"))
    out = (parties(mapa).join(f, "party_cnpj", "left").join(party_balance(balance, mapa), "party_cnpj", "left")
           .join(anomalies, "party_cnpj", "left"))
    return out.select(
        "party_cnpj", F.coalesce(F.col("total_operacoes"), F.lit(0)).cast("bigint").alias("total_operacoes"),
        F.coalesce(F.col("vl_remessas"), z).alias("vl_remessas"),
        F.coalesce(F.col("vl_retornos"), z).alias("vl_retornos"),
        F.coalesce(F.col("saldo_pendente"), F.lit(0)).cast("decimal(38,2)").alias("saldo_pendente"),
        F.coalesce(F.col("qtd_parceiros"), F.lit(0)).cast("bigint").alias("qtd_parceiros"),
        F.coalesce(F.col("qtd_itens"), F.lit(0)).cast("bigint").alias("qtd_itens"),
        F.coalesce(F.col("qtd_notas"), F.lit(0)).cast("bigint").alias("qtd_notas"),
        F.coalesce(F.col("qtd_anomalias"), F.lit(0)).cast("bigint").alias("qtd_anomalias"))


def flow_breakdown(flows: DataFrame) -> DataFrame:
    """Per party: value and priced-line count by operation-code label and by booked month."""
    z = F.lit(0).cast("decimal(28,2)")

    def by(dim: str, key, pos: int):
        return (flows.groupBy("party_cnpj", key.alias("chave"))
                .agg(F.coalesce(F.sum("vl_item"), z).alias("valor"), F.count("vl_item").alias("qtd"))
                .select("party_cnpj", F.lit(dim).alias("dimensao"), "chave", "valor", "qtd",
                        F.lit(pos).alias("_p")))

    cfop_rows = by("cfop", cfop_label(), 0).withColumn("_o", -F.col("valor").cast("double"))
    month_rows = by("mes", F.col("mes_referencia").cast("string"), 1).withColumn(
        "_o", F.col("chave").cast("double"))
    return (cfop_rows.unionByName(month_rows).orderBy("party_cnpj", "_p", "_o", "chave")
            .select("party_cnpj", "dimensao", "chave", "valor", "qtd"))


def top_partners(flows_with_names: DataFrame, k: int = 15) -> DataFrame:
    """Per party, the ``k`` trading partners with the highest line value."""
    key = ["party_cnpj", "cod_part", "nome_participante", "cnpj_participante"]
    rows = flows_with_names.where(F.col("cod_part").isNotNull() & F.col("nome_participante").isNotNull()
                                  & F.col("cnpj_participante").isNotNull())
    g = rows.groupBy(*key).agg(
        F.coalesce(F.sum("vl_item"), F.lit(0).cast("decimal(28,2)")).alias("valor_total"),
        F.count("vl_item").alias("qtd_operacoes"), F.countDistinct("cod_item").alias("qtd_itens"))
    top = top_k_per_group(g, ["party_cnpj"], [F.col("valor_total").desc(), "cod_part", "nome_participante",
                                              "cnpj_participante"], k)
    return top.select("party_cnpj", "posicao", "cod_part", "nome_participante", "cnpj_participante",
                      "valor_total", "qtd_operacoes", "qtd_itens")


_PARTY_FLOWS_TEMPLATE = """
WITH f AS (SELECT DISTINCT codigocnpj AS party_cnpj, identificadorarquivo FROM mapa_contribuintes),
     p AS (SELECT DISTINCT codigocnpj AS party_cnpj FROM mapa_contribuintes)
SELECT f.party_cnpj, CASE WHEN l.cnpj_participante = f.party_cnpj THEN 'ambos' ELSE 'declarante' END AS papel,
       l.identificadorarquivo, l.chv_nfe, l.cod_part, l.cnpj_participante, l.cod_item, l.cfop, l.mes_referencia,
       l.dt_doc, l.qtd, l.vl_item, l.vl_icms{extra}
FROM fluxo_completo l JOIN f ON l.identificadorarquivo = f.identificadorarquivo
UNION ALL
SELECT p.party_cnpj, 'participante', l.identificadorarquivo, l.chv_nfe, l.cod_part, l.cnpj_participante,
       l.cod_item, l.cfop, l.mes_referencia, l.dt_doc, l.qtd, l.vl_item, l.vl_icms{extra}
FROM fluxo_completo l JOIN p ON l.cnpj_participante = p.party_cnpj
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.party_cnpj = p.party_cnpj
                  AND f.identificadorarquivo = l.identificadorarquivo)
"""
PARTY_FLOWS_SQL = _PARTY_FLOWS_TEMPLATE.format(extra="")
PARTY_FLOWS_WITH_NAMES_SQL = _PARTY_FLOWS_TEMPLATE.format(extra=", l.nome_participante")

_SHIP, _RET = "cfop IN (5901, 6901)", "cfop IN (5902, 6902, 5903, 6903)"

PARTY_ANOMALIES_SQL = f"""
WITH pf AS ({PARTY_FLOWS_SQL}), u AS ({UNRETURNED_SHIPMENTS_SQL}),
     inv AS (SELECT DISTINCT party_cnpj, chv_nfe FROM pf WHERE chv_nfe IS NOT NULL),
     h AS (SELECT inv.party_cnpj, COUNT(*) AS n FROM u JOIN inv ON u.chv_nfe = inv.chv_nfe GROUP BY 1)
SELECT p.party_cnpj, COALESCE(h.n, 0) AS qtd_anomalias
FROM (SELECT DISTINCT codigocnpj AS party_cnpj FROM mapa_contribuintes) p LEFT JOIN h ON h.party_cnpj = p.party_cnpj
"""

PARTY_KPIS_SQL = f"""
WITH pf AS ({PARTY_FLOWS_SQL}), b AS ({SHIPMENT_BALANCE_SQL}), a AS ({PARTY_ANOMALIES_SQL}),
     f AS (SELECT DISTINCT codigocnpj AS party_cnpj, identificadorarquivo FROM mapa_contribuintes),
     p AS (SELECT DISTINCT codigocnpj AS party_cnpj FROM mapa_contribuintes),
     fl AS (SELECT party_cnpj, COUNT(*) AS total_operacoes,
                   COALESCE(SUM(CASE WHEN {_SHIP} THEN vl_item END), 0) AS vl_remessas,
                   COALESCE(SUM(CASE WHEN {_RET} THEN vl_item END), 0) AS vl_retornos,
                   COUNT(DISTINCT cod_part) AS qtd_parceiros, COUNT(DISTINCT cod_item) AS qtd_itens,
                   COUNT(DISTINCT chv_nfe) AS qtd_notas FROM pf GROUP BY 1),
     bal AS (SELECT p.party_cnpj, SUM(b.saldo_valor) AS s FROM p JOIN b
               ON b.cod_part = p.party_cnpj OR EXISTS (SELECT 1 FROM f WHERE f.party_cnpj = p.party_cnpj
                                                        AND f.identificadorarquivo = b.identificadorarquivo)
             GROUP BY 1)
SELECT p.party_cnpj, COALESCE(fl.total_operacoes, 0) AS total_operacoes, COALESCE(fl.vl_remessas, 0) AS vl_remessas,
       COALESCE(fl.vl_retornos, 0) AS vl_retornos, COALESCE(bal.s, 0) AS saldo_pendente,
       COALESCE(fl.qtd_parceiros, 0) AS qtd_parceiros, COALESCE(fl.qtd_itens, 0) AS qtd_itens,
       COALESCE(fl.qtd_notas, 0) AS qtd_notas, a.qtd_anomalias
FROM p LEFT JOIN fl ON fl.party_cnpj = p.party_cnpj LEFT JOIN bal ON bal.party_cnpj = p.party_cnpj
LEFT JOIN a ON a.party_cnpj = p.party_cnpj
"""

FLOW_BREAKDOWN_SQL = f"""
WITH pf AS ({PARTY_FLOWS_SQL}), labels AS (SELECT DISTINCT cfop, cfop_desc FROM classify_operations)
SELECT party_cnpj, 'cfop' AS dimensao, cfop_desc AS chave, COALESCE(SUM(vl_item), 0) AS valor,
       COUNT(vl_item) AS qtd FROM pf LEFT JOIN labels ON labels.cfop = pf.cfop GROUP BY 1, 3
UNION ALL
SELECT party_cnpj, 'mes', CAST(mes_referencia AS VARCHAR), COALESCE(SUM(vl_item), 0), COUNT(vl_item)
FROM pf GROUP BY 1, 3
"""

TOP_PARTNERS_SQL = f"""
WITH pf AS ({PARTY_FLOWS_WITH_NAMES_SQL})
SELECT party_cnpj, posicao, cod_part, nome_participante, cnpj_participante, valor_total, qtd_operacoes, qtd_itens
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY party_cnpj ORDER BY valor_total DESC, cod_part, nome_participante,
                                   cnpj_participante) AS posicao
      FROM (SELECT party_cnpj, cod_part, nome_participante, cnpj_participante,
                   COALESCE(SUM(vl_item), 0) AS valor_total, COUNT(vl_item) AS qtd_operacoes,
                   COUNT(DISTINCT cod_item) AS qtd_itens
            FROM pf WHERE cod_part IS NOT NULL AND nome_participante IS NOT NULL AND cnpj_participante IS NOT NULL
            GROUP BY 1, 2, 3, 4))
WHERE posicao <= 15
"""
