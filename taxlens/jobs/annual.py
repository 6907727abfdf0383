"""Annual-area queries over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(plus its own parameters) and returns a lazy ``DataFrame``. The warehouse
chain is composed in the plan; jobs that store tables say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.plans import annual_checks as C
from taxlens.plans import annual_panels as P
from taxlens.plans import annual_rules as R
from taxlens.plans import continuity as K
from taxlens.plans import warehouse as W
from taxlens.sources.tables import Tables

# The last year of the audit window; year-scoped views default to it.
DEFAULT_YEAR = 2024


class AnnualInputs:
    """The annual tables of one root folder, derived lazily from the raw ones.

    With ``staged=True`` the group-year tables that feed several later plans
    (annual totals, analytic base, rule hits) are cached once when first
    used, so a job that fans out over them does not re-plan and re-run the
    warehouse chain for each consumer. They are small next to the monthly
    declarations they summarise; a lost cached block is recomputed from its
    plan. Call :meth:`release` once the job's result is written.
    """

    def __init__(self, spark: SparkSession, root: str, staged: bool = False):
        self.t = Tables(spark, root)
        self.staged = staged
        self._memo: dict = {}

    def _once(self, key, build, stage: bool = False):
        # Each derived table is planned once per instance and shared by the
        # plans that use it.
        if key not in self._memo:
            df = build()
            self._memo[key] = df.persist() if stage and self.staged else df
        return self._memo[key]

    def release(self) -> None:
        """Drop the cached staging tables of this instance."""
        if self.staged:
            for df in self._memo.values():
                if isinstance(df, DataFrame) and df.is_cached:
                    df.unpersist()

    def use_stored(self, annual: DataFrame | None = None, base: DataFrame | None = None,
                   flags: DataFrame | None = None, share=R.DEFAULT_SHARE,
                   tolerance=R.DEFAULT_TOLERANCE) -> "AnnualInputs":
        """Build later tables from already stored ones instead of the raw chain."""
        for key, df in (("annual", annual), ("base", base), (("flags", share, tolerance), flags)):
            if df is not None:
                self._memo[key] = df
        return self

    @property
    def cadastro(self) -> DataFrame:
        return self.t.cadastro

    def monthly(self) -> DataFrame:
        return self._once("monthly", lambda: W.monthly_declarations(self.t.dime_declaracoes, self.cadastro))

    def annual(self) -> DataFrame:
        return self._once("annual", lambda: W.annual_declarations(self.monthly()), stage=True)

    def credits(self) -> DataFrame:
        return self._once("credits", lambda: W.annual_credits(self.t.dcip))

    def base(self) -> DataFrame:
        return self._once("base", lambda: W.analytic_base(self.annual(), self.cadastro, self.credits()),
                          stage=True)

    def panel(self) -> DataFrame:
        return self._once("panel", lambda: W.sector_panel(self.annual(), self.cadastro))

    def rule_hits(self, share=R.DEFAULT_SHARE, tolerance=R.DEFAULT_TOLERANCE) -> dict[str, DataFrame]:
        return self._once(("hits", share, tolerance), lambda: R.run_rules(
            self.base(), self.cadastro, self.t.cfop_sumarizada, self.t.dime_quadros, share, tolerance))

    def flags(self, share=R.DEFAULT_SHARE, tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
        return self._once(("flags", share, tolerance), lambda: R.tag_union(self.rule_hits(share, tolerance)),
                          stage=True)

    def features(self, share=R.DEFAULT_SHARE, tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
        return self._once(("features", share, tolerance), lambda: P.annual_features(
            self.panel(), self.credits(), self.flags(share, tolerance), R.FLAGS))


# --- warehouse -------------------------------------------------------------------------------

def monthly_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Valid monthly filings of every establishment of a registered group, 2020 to 2024."""
    return AnnualInputs(spark, root).monthly()


def annual_declarations(spark: SparkSession, root: str) -> DataFrame:
    """One row per group root and year: distinct establishments and 14 sums."""
    return AnnualInputs(spark, root).annual()


def group_representative(spark: SparkSession, root: str) -> DataFrame:
    """One registry row per group root: the one with the lowest ``ie`` text."""
    return W.group_representative(Tables(spark, root).cadastro)


def annual_credits(spark: SparkSession, root: str) -> DataFrame:
    """Presumed credit per group root, benefit type (exact text) and year."""
    return AnnualInputs(spark, root).credits()


def analytic_base(spark: SparkSession, root: str) -> DataFrame:
    """Registered group-years using TTD47 or TTD372, with representative and credits."""
    return AnnualInputs(spark, root).base()


def sector_panel(spark: SparkSession, root: str) -> DataFrame:
    """Annual totals of registered groups with their aggregated registry attributes."""
    return AnnualInputs(spark, root).panel()


def reconcile_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Declared debits, credits and tax against the digital books, full outer join."""
    a = AnnualInputs(spark, root)
    return P.reconcile_declarations(a.annual(), a.t.efd_e110)


def registry_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registry entries over the 12 attributes, by company name."""
    return P.registry_listing(Tables(spark, root).cadastro)


# --- rules -----------------------------------------------------------------------------------

def flag_low_tax(spark: SparkSession, root: str, limit=0.02) -> DataFrame:
    """Tax due at most ``limit`` of a positive outflow tax base (exact decimals)."""
    return R.flag_low_tax(AnnualInputs(spark, root).base(), limit)


def flag_resale_inflows(spark: SparkSession, root: str, share=R.DEFAULT_SHARE) -> DataFrame:
    """Resale purchases above ``share`` (0..1) of all inflows; rows without a summary pass."""
    a = AnnualInputs(spark, root)
    return R.flag_resale_inflows(a.base(), a.t.cfop_sumarizada, share)


def flag_credit_without_production(spark: SparkSession, root: str) -> DataFrame:
    """Presumed credit claimed in a year with no positive own production."""
    a = AnnualInputs(spark, root)
    return R.flag_credit_without_production(a.base(), a.t.cfop_sumarizada)


def flag_cumulative_credit(spark: SparkSession, root: str) -> DataFrame:
    """TTD47/TTD372 credit while under the simplified regime or with late credit."""
    a = AnnualInputs(spark, root)
    return R.flag_cumulative_credit(a.base(), a.cadastro)


def flag_box_mismatch(spark: SparkSession, root: str, tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
    """TTD47 group-years whose boxes break ``Q9070 + 3% x returns base = Q14031``."""
    a = AnnualInputs(spark, root)
    return R.flag_box_mismatch(a.base(), a.t.dime_quadros, tolerance)


def flag_severity(spark: SparkSession, root: str, share=R.DEFAULT_SHARE,
                  tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
    """Per registered root: sorted distinct rules hit in any year, their count and grade."""
    a = AnnualInputs(spark, root)
    return R.flag_severity(a.flags(share, tolerance), a.cadastro)


def flag_totals(spark: SparkSession, root: str, share=R.DEFAULT_SHARE,
                tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
    """Rows per rule, zeros included: exactly five rows."""
    return R.flag_totals(AnnualInputs(spark, root).flags(share, tolerance))


# --- panels ----------------------------------------------------------------------------------

def credit_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per group with credit records: total, types, late credit and share of base revenue."""
    a = AnnualInputs(spark, root)
    return P.credit_kpis(a.credits(), a.base())


def credit_series(spark: SparkSession, root: str) -> DataFrame:
    """Presumed credit per group, period and benefit type."""
    return P.credit_series(Tables(spark, root).dcip)


def taxpayer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """All-year revenue, tax due, credits and presumed credit; most establishments."""
    return P.taxpayer_kpis(AnnualInputs(spark, root).annual())


def monthly_series(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Per group and ``yyyy-mm`` period: revenue, debits, credits, tax and splits."""
    return P.monthly_series(AnnualInputs(spark, root).monthly(), years)


def efd_series(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Per group and period: digital-book assessment sums (establishments add up)."""
    return P.efd_series(Tables(spark, root).efd_e110, years)


def registry_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Row counts by activity code (top ``top_cnae``), by audit team and by regime."""
    return P.registry_distribution(Tables(spark, root).cadastro)


def sector_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Per year: groups, twelve sector sums and mean revenue and tax per group."""
    return P.sector_evolution(AnnualInputs(spark, root).annual())


def sector_kpis(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Distinct groups and total revenue, tax due and presumed credit."""
    return P.sector_kpis(AnnualInputs(spark, root).panel(), year)


def top_revenue(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` registered groups with the highest revenue in ``year``."""
    a = AnnualInputs(spark, root)
    return P.top_revenue(a.annual(), a.cadastro, year, k)


def top_credit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` group-years of ``year`` with the largest positive TTD47+TTD372 credit."""
    return P.top_credit(AnnualInputs(spark, root).base(), year, k)


# A registry search as a team would type it: part of a company name.
DEFAULT_SEARCH_TERM = "malharia"


def search_taxpayers(spark: SparkSession, root: str, term: str = DEFAULT_SEARCH_TERM,
                     limit: int = 20) -> DataFrame:
    """Registry entries whose CNPJ, IE or name contains ``term`` (literal match)."""
    return P.search_taxpayers(Tables(spark, root).cadastro, term, limit)


def taxpayer_history(spark: SparkSession, root: str, cnpj_raiz: str | None = None) -> DataFrame:
    """Clean monthly declarations in time order; one group when ``cnpj_raiz`` is given.

    For one group the raw filings are first narrowed to CNPJs starting with
    the root, a prefix filter Parquet evaluates in the scan.
    """
    a = AnnualInputs(spark, root)
    if cnpj_raiz is None:
        return P.taxpayer_history(a.monthly())
    raw = a.t.dime_declaracoes.where(F.col("nu_cnpj").startswith(cnpj_raiz))
    return P.taxpayer_history(W.monthly_declarations(raw, a.cadastro), cnpj_raiz)


def revenue_histogram(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, n: int = 50) -> DataFrame:
    """Positive group revenue of ``year`` in ``n`` exact equal-width bins."""
    return P.revenue_histogram(AnnualInputs(spark, root).panel(), year, n)


def tax_burden_distribution(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                            n: int = 50) -> DataFrame:
    """Effective tax rate of groups in ``year`` within 0..30 percent, in ``n`` bins."""
    return P.tax_burden_distribution(AnnualInputs(spark, root).panel(), year, n)


def revenue_concentration(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """Revenue of the ``k`` largest groups of ``year`` against all others."""
    return P.revenue_concentration(AnnualInputs(spark, root).panel(), year, k)


def revenue_boxplot(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """Box statistics of group revenue for the ``k`` audit teams with most revenue."""
    return P.revenue_boxplot(AnnualInputs(spark, root).panel(), year, k)


def correlation_matrix(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pearson correlation of every ordered pair of the 13 annual measures in ``year``."""
    return P.correlation_matrix(AnnualInputs(spark, root).panel(), year)


def revenue_vs_tax_points(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue against tax per group in ``year``, sized by non-negative presumed credit."""
    return P.revenue_vs_tax_points(AnnualInputs(spark, root).panel(), year)


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each group's first and last year with revenue, and the change in %."""
    return P.revenue_growth(AnnualInputs(spark, root).panel())


def credit_features(spark: SparkSession, root: str) -> DataFrame:
    """Per panel group: total presumed credit, benefit types and any late credit (0 if none)."""
    a = AnnualInputs(spark, root)
    return P.credit_features(a.panel(), a.credits())


def flag_features(spark: SparkSession, root: str, share=R.DEFAULT_SHARE,
                  tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
    """Per panel group: distinct rules hit and one 0/1 column per rule in ``names``."""
    a = AnnualInputs(spark, root)
    return P.flag_features(a.panel(), a.flags(share, tolerance), R.FLAGS)


def annual_features(spark: SparkSession, root: str, share=R.DEFAULT_SHARE,
                    tolerance=R.DEFAULT_TOLERANCE) -> DataFrame:
    """One feature row per group: attributes, sums, means, volatility, ratios, growth, credit, flags."""
    return AnnualInputs(spark, root).features(share, tolerance)


# --- further cross-checks --------------------------------------------------------------------

def late_filings(spark: SparkSession, root: str) -> DataFrame:
    """Per group and year: valid filings, those received late, the longest delay and the late share."""
    t = Tables(spark, root)
    return C.late_filings(t.dime_declaracoes, t.cadastro)


def credit_vs_book_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Presumed credit claimed per group and year against the credit adjustments booked in the books."""
    t = Tables(spark, root)
    return C.credit_vs_book_adjustments(t.dcip, t.efd_e110)


def credit_without_production_months(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a group books presumed credit without any own production."""
    t = Tables(spark, root)
    return C.credit_without_production_months(t.dcip, t.producao_mensal)


def credit_carryover_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months that bring forward another tax credit than the month before carried over."""
    return K.credit_carryover_breaks(AnnualInputs(spark, root).monthly())


def undeclared_activity(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a group was active without a valid monthly declaration."""
    t = Tables(spark, root)
    return K.undeclared_activity(t.dime_declaracoes, t.efd_e110, t.dcip, t.producao_mensal)
