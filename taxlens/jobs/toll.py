"""Toll-area queries over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(plus its own parameters) and returns a lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.plans import toll_balance as B
from taxlens.plans import toll_checks as CK
from taxlens.plans import toll_overview as O
from taxlens.plans import toll_party as PT
from taxlens.plans import toll_production as PR
from taxlens.plans import toll_returns as RT
from taxlens.sources.tables import Tables


class TollInputs:
    """The toll tables of one root folder and the views derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.t = Tables(spark, root)

    @property
    def fluxo(self) -> DataFrame:
        return self.t.fluxo_completo

    @property
    def mapa(self) -> DataFrame:
        return self.t.mapa_contribuintes

    def balance(self) -> DataFrame:
        return B.shipment_balance(self.fluxo)

    def unreturned(self) -> DataFrame:
        return B.unreturned_shipments(self.fluxo)

    def overview(self) -> DataFrame:
        return O.declarant_overview(self.fluxo, self.mapa)

    def participants(self) -> DataFrame:
        return O.participant_overview(self.fluxo)

    def party_flows(self) -> DataFrame:
        return PT.party_flows(self.fluxo, self.mapa)


# --- reconciliation --------------------------------------------------------------------------

def shipment_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per filing, partner and item: shipped, returned and serviced sums and balances."""
    return TollInputs(spark, root).balance()


def unreturned_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment lines with quantity still pending after oldest-first return allocation."""
    return TollInputs(spark, root).unreturned()


def balance_status(spark: SparkSession, root: str) -> DataFrame:
    """The panel with its status: N/D (null), OK (0), Pendente (>0), Excesso (<0)."""
    return B.balance_status(TollInputs(spark, root).balance())


def balance_by_declarant(spark: SparkSession, root: str) -> DataFrame:
    """Per filing: partners, items, balance sums and pending/settled/excess item counts."""
    return B.balance_by_declarant(TollInputs(spark, root).balance())


def filing_balance_totals(spark: SparkSession, root: str, filing: int | None = None) -> DataFrame:
    """Totals of ``filing``; by default the filing with the largest shipped value."""
    x = TollInputs(spark, root)
    balance = x.balance()
    if filing is None:
        top = (balance.groupBy("identificadorarquivo").agg(F.sum("vl_remetido").alias("v"))
               .orderBy(F.col("v").desc(), "identificadorarquivo").limit(1).collect())
        filing = top[0][0] if top else -1
    return B.filing_balance_totals(balance, filing)


def top_partner_balances(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per filing, the ``k`` partner codes with the most shipped value."""
    return B.top_partner_balances(TollInputs(spark, root).balance(), k)


def unreturned_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """Unreturned lines per partner code, largest shipped value first."""
    return B.unreturned_by_partner(TollInputs(spark, root).unreturned())


def filter_unreturned(spark: SparkSession, root: str, partners=None, min_value=0, min_qty=0) -> DataFrame:
    """Unreturned lines of the listed partners (all when empty) above active thresholds."""
    return B.filter_unreturned(TollInputs(spark, root).unreturned(), partners, min_value, min_qty)


def unreturned_kpis(spark: SparkSession, root: str, partners=None, min_value=0, min_qty=0) -> DataFrame:
    """Shipped value (not the pending part), line count and partners of selected lines."""
    return B.unreturned_kpis(filter_unreturned(spark, root, partners, min_value, min_qty))


def partner_return_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days between each shipment line and the return lines that settle it, oldest first."""
    return RT.partner_return_lag(TollInputs(spark, root).fluxo)


# --- overviews -------------------------------------------------------------------------------

def classify_operations(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its operation class and readable operation-code label."""
    return O.classify_operations(TollInputs(spark, root).fluxo)


def declarant_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per filing: counts, class values, tax, active months, dates and registry data."""
    return TollInputs(spark, root).overview()


def participant_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per partner CNPJ, name and town as stored."""
    return TollInputs(spark, root).participants()


def monthly_operations(spark: SparkSession, root: str) -> DataFrame:
    """Per booked month and operation class: lines, value, quantity, tax, filings, invoices."""
    return O.monthly_operations(TollInputs(spark, root).fluxo)


def monthly_tax(spark: SparkSession, root: str) -> DataFrame:
    """Tax on all lines per booked month (0 when every amount is null)."""
    return O.monthly_tax(TollInputs(spark, root).fluxo)


def toll_sector_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Filings, lines, shipped, returned and service value and tax of the sector."""
    return O.toll_sector_kpis(TollInputs(spark, root).overview())


def participant_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows, value moved (shipments plus returns) and mean declarants per partner."""
    return O.participant_kpis(TollInputs(spark, root).participants())


def top_ncm(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` product classes and descriptions with the highest line value."""
    return O.top_ncm(TollInputs(spark, root).fluxo, k)


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    """Leading filings by shipped value and leading partners by shipped value and declarants."""
    x = TollInputs(spark, root)
    return O.top_entities(x.overview(), x.participants())


def registration_versions(spark: SparkSession, root: str) -> DataFrame:
    """History of each taxpayer's registration: one row per version, with the months it held."""
    return O.registration_versions(TollInputs(spark, root).mapa)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-null values of the month, CFOP and partner filter columns."""
    return O.facet_values(TollInputs(spark, root).fluxo)


def filter_flows(spark: SparkSession, root: str, months=None, cfops=None, partners=None,
                 items=None) -> DataFrame:
    """Lines matching every non-empty list; a null never matches a non-empty list."""
    return O.filter_flows(TollInputs(spark, root).fluxo, months, cfops, partners, items)


def latest_registration(spark: SparkSession, root: str) -> DataFrame:
    """Newest registry data per CNPJ (greatest month; ties by name, IE, town, trade name)."""
    return O.latest_registration(TollInputs(spark, root).mapa)


def resolve_filings(spark: SparkSession, root: str, cnpj: str | None = None) -> DataFrame:
    """Filings of ``cnpj``; by default of the taxpayer with the most filings, punctuated as typed."""
    x = TollInputs(spark, root)
    if cnpj is None:
        top = (x.mapa.groupBy("codigocnpj").agg(F.countDistinct("identificadorarquivo").alias("n"))
               .orderBy(F.col("n").desc(), "codigocnpj").limit(1).collect())
        raw = top[0][0] if top else ""
        cnpj = f"{raw[:2]}.{raw[2:5]}.{raw[5:8]}/{raw[8:12]}-{raw[12:]}" if len(raw) == 14 else raw
    return O.resolve_filings(x.mapa, cnpj)


def shipment_histogram(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Positive shipped value per filing in ``n`` exact equal-width bins."""
    return O.shipment_histogram(TollInputs(spark, root).overview(), n)


def shipments_vs_returns_points(spark: SparkSession, root: str) -> DataFrame:
    """Shipped against returned value per filing; ``abaixo`` when returns fall short."""
    return O.shipments_vs_returns_points(TollInputs(spark, root).overview())


# --- per taxpayer ----------------------------------------------------------------------------

def party_flows(spark: SparkSession, root: str) -> DataFrame:
    """Each registered taxpayer's lines as declarant, participant or both, once per taxpayer."""
    return TollInputs(spark, root).party_flows()


def party_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per party: unreturned lines whose invoice key occurs among the party's flows."""
    x = TollInputs(spark, root)
    return PT.party_anomalies(x.party_flows(), x.unreturned(), x.mapa)


def party_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per party: lines, shipped/returned value, pending balance, partners, items, invoices, anomalies."""
    x = TollInputs(spark, root)
    flows = x.party_flows()
    return PT.party_kpis(flows, x.balance(), PT.party_anomalies(flows, x.unreturned(), x.mapa), x.mapa)


def flow_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per party: value and priced-line count by operation-code label and by booked month."""
    return PT.flow_breakdown(TollInputs(spark, root).party_flows())


def top_partners(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per party, the ``k`` trading partners with the highest line value."""
    x = TollInputs(spark, root)
    return PT.top_partners(PT.party_flows_with_names(x.fluxo, x.mapa), k)


# --- production, inventory, stock, assessments -----------------------------------------------

def production_without_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Per filing and consumed input: consumption and whether the filing ever shipped it."""
    t = Tables(spark, root)
    return PR.production_without_shipment(t.producao_descrita, t.fluxo_completo)


def unshipped_production_kpis(spark: SparkSession, root: str, statuses=None) -> DataFrame:
    """Per filing: rows and distinct inputs among inputs with the chosen statuses."""
    return PR.unshipped_production_kpis(production_without_shipment(spark, root), statuses)


def production_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per filing: distinct production orders, products and inputs."""
    return PR.production_kpis(Tables(spark, root).producao_descrita)


def bill_of_materials(spark: SparkSession, root: str) -> DataFrame:
    """Per filing, product and input: consumption, output (each order once) and their ratio."""
    return PR.bill_of_materials(Tables(spark, root).producao_descrita)


def top_inputs(spark: SparkSession, root: str, product: str | None = None, k: int = 20) -> DataFrame:
    """Per filing, the ``k`` inputs with the highest consumption (ratio shown alongside)."""
    return PR.top_inputs(bill_of_materials(spark, root), product, k)


def top_products(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per filing, the ``k`` products with the largest summed output (summed as stored)."""
    return PR.top_products(Tables(spark, root).producao_descrita, k)


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per filing and ownership type: distinct items, total value and distinct partners."""
    return PR.inventory_summary(Tables(spark, root).inventario)


def inventory_by_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Per filing and ownership description: distinct items, value and priced lines."""
    return PR.inventory_by_ownership(Tables(spark, root).inventario)


def sector_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per ownership type over all filings: items, value, partners and filings."""
    return PR.sector_inventory(inventory_summary(spark, root))


def stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per filing and month: distinct items, total quantity and distinct owners."""
    return PR.stock_summary(Tables(spark, root).estoque_terceiros)


def sector_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per month over all filings: items, quantity, owners and filings."""
    return PR.sector_stock(stock_summary(spark, root))


def top_stock_owners(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per filing, the ``k`` owners of third-party stock with the largest summed quantity."""
    return PR.top_stock_owners(Tables(spark, root).estoque_terceiros, k)


def assessment_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly assessment totals per taxpayer and year, counted once per month and tax due."""
    return PR.assessment_series(Tables(spark, root).ajustes_e111)


def top_adjustments(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Per taxpayer, the ``k`` adjustment codes with the largest total value."""
    return PR.top_adjustments(Tables(spark, root).ajustes_e111, k)


def stock_vs_balance(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Goods still out at the end of ``month`` against the processors' stock; by default the newest month reported."""
    t = Tables(spark, root)
    stock = t.estoque_industrializador
    if month is None:
        month = stock.agg(F.max("mes_referencia")).first()[0] or 0
    return CK.stock_vs_balance(t.fluxo_completo, stock, month)


def assessment_vs_declaration(spark: SparkSession, root: str) -> DataFrame:
    """Each toll taxpayer's monthly digital-book assessment beside the declaration totals of its group."""
    t = Tables(spark, root)
    return CK.assessment_vs_declaration(t.ajustes_e111, t.dime_encomenda)
