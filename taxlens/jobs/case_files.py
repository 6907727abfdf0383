"""Audit files of chosen taxpayers, and the gate that raw declarations pass first.

Each job stores the rows behind its result for drill-down, below the shared
folder of stored tables. The list of chosen taxpayers is applied to the raw
tables, so it reaches every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.plans import annual_rules as R
from taxlens.plans import case_files as C
from taxlens.plans import declaration_gate as G
from taxlens.plans import toll_production as P
from taxlens.plans import warehouse as W
from taxlens.sources.sinks import Warehouse, cut_lineage
from taxlens.sources.tables import Tables


def declaration_quality_gate(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store usable and faulty raw declarations apart; return the faulty ones with their reason."""
    wh = Warehouse.of_session(spark, warehouse)
    counted = cut_lineage(G.count_equal(Tables(spark, root).dime_declaracoes))
    wh.replace(G.accepted(counted), "declarations_accepted")
    aside = wh.replace(G.set_aside(counted), "declarations_set_aside")
    return aside.select("nu_ie", "nu_cnpj", "nu_ano_ref", "nu_per_ref", "sn_cancelada", "dt_recepcao", G.REASON)


def group_case_file(spark: SparkSession, root: str, roots=None, share=R.DEFAULT_SHARE, tolerance=R.DEFAULT_TOLERANCE,
                    warehouse: str | None = None) -> DataFrame:
    """Per company group and year, all sources side by side; the rows behind them are stored.

    ``roots`` lists the groups (all when empty). Audit rules look at one group
    at a time, so a group's rows do not depend on the others chosen.
    """
    wh = Warehouse.of_session(spark, warehouse)
    t = Tables(spark, root)

    def of_groups(name: str, group=F.col("cnpj_raiz")) -> DataFrame:
        return t.read(name).where(group.isin(list(roots))) if roots else t.read(name)

    def store(df: DataFrame, name: str) -> DataFrame:
        return wh.replace(df, f"group_case_{name}")

    cadastro = of_groups("cadastro")
    raw = of_groups("dime_declaracoes", F.substring("nu_cnpj", 1, 8))
    annual = store(W.annual_declarations(store(W.monthly_declarations(raw, cadastro), "monthly_declarations")), "annual_declarations")
    books, credits, inflows = (store(of_groups(name), name) for name in ("efd_e110", "dcip", "cfop_sumarizada"))
    base = store(W.analytic_base(annual, cadastro, store(W.annual_credits(credits), "annual_credits")), "analytic_base")
    hits = R.run_rules(base, cadastro, inflows, of_groups("dime_quadros"), share, tolerance)
    return C.group_case_file(annual, books, credits, inflows, store(R.tag_union(hits), "all_flags"))


def filing_case_file(spark: SparkSession, root: str, filings=None, warehouse: str | None = None) -> DataFrame:
    """Per toll filing and item, what was shipped, returned, consumed, inventoried and held for others.

    ``filings`` lists the filing ids (all when empty); the rows behind the
    result are stored, with the assessment adjustments of the filings' taxpayers.
    """
    wh = Warehouse.of_session(spark, warehouse)
    t = Tables(spark, root)

    def of_filings(name: str) -> DataFrame:
        return t.read(name).where(F.col("identificadorarquivo").isin(list(filings))) if filings else t.read(name)

    def store(df: DataFrame, name: str) -> DataFrame:
        return wh.replace(df, f"filing_case_{name}")

    lines = of_filings("fluxo_completo")
    production, inventory, held = (store(of_filings(name), name) for name in ("producao_descrita", "inventario", "estoque_terceiros"))
    store(P.bill_of_materials(production), "bill_of_materials")
    store(P.production_without_shipment(production, lines), "production_without_shipment")
    store(t.ajustes_e111.join(of_filings("mapa_contribuintes"), "codigocnpj", "left_semi"), "adjustments")
    return C.filing_case_file(lines, production, inventory, held)
