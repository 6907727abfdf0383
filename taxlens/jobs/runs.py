"""Jobs that store tables: warehouse rebuild, rule tables, reconciliation,
CSV exports and the two end-to-end audit runs.

Every stored table is replaced as a whole on each run (see
:mod:`taxlens.sources.sinks`), so a plain rerun after a stop at any stage
leaves the same tables. Each stage reads what the previous stage stored.
Output folders default to a ``taxlens_warehouse`` folder below the
session's ``spark.checkpoint.dir``; pass ``warehouse`` to choose another
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxlens.jobs.annual import AnnualInputs
from taxlens.jobs.toll import TollInputs
from taxlens.plans import annual_rules as R
from taxlens.plans import annual_scoring as AS
from taxlens.plans import toll_balance as B
from taxlens.plans import toll_overview as O
from taxlens.plans import toll_scoring as TS
from taxlens.plans import warehouse as W
from taxlens.plans import reports as RP
from taxlens.sources.sinks import Warehouse, cut_lineage
from taxlens.sources.tables import Tables

ANNUAL_INPUTS = ["dime_declaracoes", "cadastro", "dcip"]
RULE_INPUTS = ANNUAL_INPUTS + ["cfop_sumarizada", "dime_quadros"]


def _validate_inputs(t: Tables, names: list[str]) -> None:
    for name in names:
        t.read(name)


def rebuild_warehouse(spark: SparkSession, root: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Monthly, annual (by year) and analytic-base (by year) tables, in order."""
    t = Tables(spark, root)
    _validate_inputs(t, ANNUAL_INPUTS)
    # All three tables are partitioned by year, so year-scoped reads prune whole folders.
    monthly = wh.replace(W.monthly_declarations(t.dime_declaracoes, t.cadastro), "monthly_declarations", ["ano"])
    annual = wh.replace(W.annual_declarations(monthly), "annual_declarations", ["ano"])
    base = wh.replace(W.analytic_base(annual, t.cadastro, W.annual_credits(t.dcip)), "analytic_base", ["ano"])
    return {"monthly": monthly, "annual": annual, "base": base}


def annual_warehouse_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the three declaration tables; returns the stored analytic base."""
    return rebuild_warehouse(spark, root, Warehouse.of_session(spark, warehouse))["base"]


def store_rule_tables(base: DataFrame, t: Tables, wh: Warehouse, share=R.DEFAULT_SHARE,
                      tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
    """Run the five rules on ``base``, store each rule's hits, return the stored union."""
    hits = R.run_rules(base, t.cadastro, t.cfop_sumarizada, t.dime_quadros, share, tolerance)
    stored = {flag: wh.replace(df, R.RULE_TABLES[flag]) for flag, df in hits.items()}
    return R.tag_union(stored)


def all_flags(spark: SparkSession, root: str, share=R.DEFAULT_SHARE, tolerance=R.DEFAULT_TOLERANCE,
              warehouse: str | None = None) -> DataFrame:
    """The five audit rules over the analytic base; each rule's hits stored as a table."""
    t = Tables(spark, root)
    _validate_inputs(t, RULE_INPUTS)
    base = cut_lineage(AnnualInputs(spark, root).base())
    return store_rule_tables(base, t, Warehouse.of_session(spark, warehouse), share, tolerance)


def annual_audit_run(spark: SparkSession, root: str, warehouse: str | None = None, share=R.DEFAULT_SHARE,
                     tolerance=R.DEFAULT_TOLERANCE, teams=None, bands=("Crítico", "Alto"), k: int = 30,
                     trees: int = 200, seed: int = 42) -> DataFrame:
    """Warehouse rebuild, rule tables, scoring table and the exported audit shortlist."""
    wh = Warehouse.of_session(spark, warehouse)
    t = Tables(spark, root)
    _validate_inputs(t, RULE_INPUTS)
    stored = rebuild_warehouse(spark, root, wh)
    flags = store_rule_tables(stored["base"], t, wh, share, tolerance)
    inputs = AnnualInputs(spark, root).use_stored(stored["annual"], stored["base"], flags, share, tolerance)
    features = cut_lineage(inputs.features(share, tolerance))
    table = wh.replace(AS.scoring_table(features, trees=trees, seed=seed), "annual_risk_scoring")
    shortlist = AS.audit_shortlist(table, features, teams, bands, k)
    wh.export(shortlist, "audit_shortlist_csv")
    return wh.replace(shortlist, "audit_shortlist")


def toll_reconciliation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the balance panel with status and the unreturned lines; return the panel."""
    wh = Warehouse.of_session(spark, warehouse)
    t = Tables(spark, root)
    _validate_inputs(t, ["fluxo_completo"])
    panel = wh.replace(B.balance_status(B.shipment_balance(t.fluxo_completo)), "painel_consolidado")
    wh.replace(B.unreturned_shipments(t.fluxo_completo), "anomalia_sem_retorno")
    return panel


def toll_audit_run(spark: SparkSession, root: str, warehouse: str | None = None, ml_weight: float = 0.6,
                   contamination: float = 0.15, k: int = 4, top: int = 50) -> DataFrame:
    """Reconciliation, scoring of eligible filings and the exported top list."""
    wh = Warehouse.of_session(spark, warehouse)
    panel = toll_reconciliation(spark, root, warehouse=wh.base)
    x = TollInputs(spark, root)
    _validate_inputs(x.t, ["mapa_contribuintes"])
    overview = cut_lineage(x.overview())
    features = cut_lineage(TS.toll_features(overview, B.balance_by_declarant(panel)))
    table = wh.replace(TS.scoring_table(features, overview, ml_weight, contamination, k), "toll_risk_scoring")
    result = TS.top_scored(table, top)
    wh.export(result, "toll_top_csv")
    return wh.replace(result, "toll_audit_top")


def declarant_report_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the filing overview as a ';'-separated, decimal-comma CSV folder; return it as read back."""
    return Warehouse.of_session(spark).export(TollInputs(spark, root).overview(), "declarant_report_csv", path)


def formatted_declarant_report(spark: SparkSession, root: str) -> DataFrame:
    """Filing overview with money, counts and return share written pt-BR style."""
    return RP.formatted_declarant_report(TollInputs(spark, root).overview())


def formatted_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly toll operations with short counts and values and plain quantities, pt-BR style."""
    return RP.formatted_monthly_report(O.monthly_operations(TollInputs(spark, root).fluxo))


def normalize_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Every registry row with its cleaned CNPJ, group root and display format."""
    return RP.normalize_identifiers(Tables(spark, root).cadastro)
