"""Report views: cleaned identifiers and the pt-BR formatted filing overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.formatting import count_abbreviated, count_text, money, money_abbreviated, percent_text, quantity_text
from taxlens.functions.identifiers import clean_cnpj, format_cnpj


def normalize_identifiers(cadastro: DataFrame) -> DataFrame:
    """Every registry row with its cleaned CNPJ, group root and display format."""
    limpo = clean_cnpj("cnpj")
    return cadastro.select("ie", "cnpj", limpo.alias("cnpj_limpo"), F.substring(limpo, 1, 8).alias("raiz"),
                           format_cnpj("cnpj").alias("cnpj_formatado"))


def formatted_declarant_report(overview: DataFrame) -> DataFrame:
    """Filing overview with money, counts and return share written pt-BR style."""
    # Tenths of a percent by integer division, so the exact share is rounded half up once.
    tenths = F.expr("sign(vl_retornos) * ((2000 * abs(vl_retornos) + vl_remessas) div (2 * vl_remessas))")
    share = F.when(F.col("vl_remessas") > 0, tenths / 10).otherwise(F.lit(0))
    return overview.select(
        "identificadorarquivo", money("vl_remessas").alias("vl_remessas_fmt"),
        money_abbreviated("vl_retornos").alias("vl_retornos_abrev"),
        count_text("total_operacoes").alias("operacoes_fmt"),
        percent_text(share, 1).alias("pct_retorno_fmt"))


def formatted_monthly_report(monthly: DataFrame) -> DataFrame:
    """Monthly toll operations with short counts and values and plain quantities, pt-BR style."""
    return monthly.select("mes_referencia", "tipo_operacao", count_abbreviated("qtd_operacoes").alias("operacoes_abrev"),
                          quantity_text("qtd_total").alias("qtd_fmt"), money_abbreviated("valor_total").alias("valor_abrev"))


NORMALIZE_IDENTIFIERS_SQL = """
SELECT ie, cnpj, regexp_replace(cnpj, '[./\\-\\s]', '', 'g') AS cnpj_limpo,
       substr(regexp_replace(cnpj, '[./\\-\\s]', '', 'g'), 1, 8) AS raiz,
       CASE WHEN cnpj IS NULL THEN ''
            WHEN length(regexp_replace(cnpj, '[./\\-\\s]', '', 'g')) >= 14 THEN
              substr(c, 1, 2) || '.' || substr(c, 3, 3) || '.' || substr(c, 6, 3) || '/' || substr(c, 9, 4) || '-'
              || substr(c, 13, 2)
            ELSE regexp_replace(cnpj, '[./\\-\\s]', '', 'g') END AS cnpj_formatado
FROM (SELECT *, regexp_replace(cnpj, '[./\\-\\s]', '', 'g') AS c FROM cadastro)
"""
