"""Typed access to the raw audit tables.

Each table has a declared set of required columns with their Spark types.
Reading checks the file schema against it before any work is planned, so a
missing or retyped column fails early instead of half-way through a rebuild.
Reads are projected to the columns a plan asks for, which Catalyst pushes
into the Parquet scan together with any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,2)"
QTY = "decimal(18,3)"

# The 28 money measures of a raw monthly declaration, in file order.
RAW_DECLARATION_MEASURES = [
    "vl_faturamento", "vl_receita_bruta",
    "vl_tot_ent_contabil", "vl_tot_ent_bc", "vl_tot_ent_imposto_creditado",
    "vl_tot_ent_isentas_nao_trib", "vl_tot_ent_outras",
    "vl_tot_sai_contabil", "vl_tot_sai_bc", "vl_tot_sai_imposto_creditado",
    "vl_tot_sai_isentas_nao_trib", "vl_tot_sai_outras",
    "vl_tot_cred", "vl_tot_deb", "vl_cred_mes_anterior", "vl_cred_dcip",
    "vl_cred_mes_seguinte", "vl_deb_recolher", "vl_saidas_internas",
    "vl_saidas_interestaduais", "vl_exportacao", "vl_ent_int", "vl_ent_ies",
    "vl_importacao", "vl_tot_ent_bc_imposto_retido", "vl_tot_ent_imposto_retido",
    "vl_tot_sai_bc_imposto_retido", "vl_tot_sai_imposto_retido",
]

SCHEMAS: dict[str, dict[str, str]] = {
    "cadastro": {c: "string" for c in [
        "ie", "cnpj", "cnpj_raiz", "razao_social", "nome_fantasia", "cnae", "cnae_desc",
        "regime_tributacao", "enquadramento", "nome_ges", "municipio", "ind_simples_nacional"]},
    "dime_declaracoes": {
        "nu_ie": "string", "nu_cnpj": "string", "nu_ano_ref": "string",
        "nu_per_ref": "int", "sn_cancelada": "int", "qt_funcionarios": "int",
        **{m: MONEY for m in RAW_DECLARATION_MEASURES},
        "dt_recepcao": "timestamp",
    },
    "efd_e110": {
        "cnpj_raiz": "string", "ano": "int", "mes": "int",
        **{m: MONEY for m in ["vl_tot_debitos", "vl_tot_creditos", "vl_icms_recolher",
                             "vl_sld_credor_transportar", "vl_tot_aj_creditos",
                             "vl_tot_aj_debitos"]},
    },
    "dcip": {"cnpj_raiz": "string", "tipo_beneficio": "string", "ano": "int", "mes": "int",
             "extemporaneo": "int", "vl_credito_presumido": MONEY},
    "cfop_sumarizada": {"cnpj_raiz": "string", "ano": "int", "vl_entradas": MONEY,
                        "vl_entradas_comerciais": MONEY, "vl_producao_propria": MONEY},
    "dime_quadros": {"cnpj_raiz": "string", "ano": "int", "q9070": MONEY,
                     "bc_devolucoes": MONEY, "q14031": MONEY},
    "producao_mensal": {"cnpj_raiz": "string", "ano": "int", "mes": "int", "vl_producao_propria": MONEY},
    "mapa_contribuintes": {"identificadorarquivo": "bigint", "codigocnpj": "string",
                           "nomeempresarial": "string", "ie": "string",
                           "cod_municipio": "string", "nome_fantasia": "string",
                           "mes_referencia": "int"},
    "fluxo_completo": {
        "identificadorarquivo": "bigint", "chv_nfe": "string", "ind_oper": "string",
        "cod_part": "string", "cnpj_participante": "string", "nome_participante": "string",
        "municipio_participante": "string", "cod_item": "string", "descr_item": "string",
        "cod_ncm": "string", "cfop": "int", "mes_referencia": "int", "dt_doc": "date",
        "qtd": QTY, "vl_item": MONEY, "vl_icms": MONEY, "aliq_icms": "decimal(5,2)",
    },
    "producao_descrita": {"identificadorarquivo": "bigint", "cod_doc_op": "string",
                          "cod_produzido": "string", "desc_produzido": "string",
                          "cod_insumo": "string", "desc_insumo": "string",
                          "qtd_produzida": QTY, "qtd_consumida": QTY},
    "inventario": {"identificadorarquivo": "bigint", "cod_item": "string",
                   "propriedade_desc": "string", "cod_part": "string", "vl_item": MONEY},
    "estoque_terceiros": {"identificadorarquivo": "bigint", "cod_item": "string",
                          "cod_part": "string", "nome_proprietario": "string",
                          "mes_referencia": "int", "qtd": QTY},
    "estoque_industrializador": {"identificadorarquivo": "bigint", "cod_part": "string", "cod_item": "string",
                                 "mes_referencia": "int", "qtd": QTY},
    "dime_encomenda": {
        "nu_ie": "string", "nu_cnpj": "string", "nu_ano_ref": "string", "nu_per_ref": "int", "sn_cancelada": "int",
        **{m: MONEY for m in ["vl_tot_deb", "vl_tot_cred", "vl_deb_recolher", "vl_cred_mes_seguinte"]},
        "dt_recepcao": "timestamp",
    },
    "ajustes_e111": {
        "codigocnpj": "string", "cod_aj_apur": "string", "descr_compl_aj": "string",
        "ano_referencia": "int", "mes_referencia": "int",
        **{m: MONEY for m in ["vl_debitos", "vl_creditos", "vl_aj_debitos", "vl_aj_creditos",
                             "vl_recolher", "vl_sld_credor", "vl_aj_apur"]},
    },
}


def _base_type(kind: str) -> str:
    # Timestamps with and without a time zone carry the same reception time.
    return "timestamp" if kind in ("timestamp", "timestamp_ntz") else kind


class SchemaError(ValueError):
    """A table lacks a required column or carries it with another type."""


def validate(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name``.

    Only ``columns`` are checked when given; otherwise every declared column.
    Returns ``df`` unchanged so the call can sit inside a chain.
    """
    declared = SCHEMAS[name]
    wanted = columns if columns is not None else list(declared)
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in wanted if c not in actual]
    if missing:
        raise SchemaError(f"table {name} lacks required columns {missing}")
    wrong = [f"{c}: {actual[c]} (expected {declared[c]})" for c in wanted
             if c in declared and _base_type(actual[c]) != _base_type(declared[c])]
    if wrong:
        raise SchemaError(f"table {name} has columns of another type: {wrong}")
    return df


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``root``, validated and projected."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    validate(df, name, columns)
    return df.select(*columns) if columns is not None else df


class Tables:
    """Lazy accessor for the raw tables under one root folder.

    ``Tables(spark, root).fluxo_completo`` reads and validates the table;
    nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        # One scan node per table: later plans reuse it, so the file listing
        # and schema check happen once and repeated subplans share exchanges.
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        df = self._read[name]
        return df.select(*columns) if columns is not None else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
