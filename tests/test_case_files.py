"""Audit files, the gate of raw declarations and registration histories against plain Python.

Identifiers, names and amounts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest
from builders import table
from pyspark.sql import functions as F

from oracle import assert_same, connect, rows_of
from taxlens.jobs import annual, case_files, runs, toll
from taxlens.plans import declaration_gate as G
from taxlens.sources.sinks import Warehouse
from taxlens.sources.tables import Tables

GROUP_TABLES = ["annual_declarations", "monthly_declarations", "efd_e110", "dcip", "annual_credits", "analytic_base", "all_flags",
                "cfop_sumarizada"]


def _same_rows(a, b) -> bool:
    return rows_of(map(tuple, a.select(*sorted(a.columns)).collect())) == rows_of(map(tuple, b.select(*sorted(a.columns)).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_case_file_holds_the_chosen_groups_only(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    every = case_files.group_case_file(spark, root, warehouse=scratch).persist()
    t, wh = Tables(spark, root), Warehouse(scratch)
    full = {name: wh.read(spark, f"group_case_{name}") for name in GROUP_TABLES}
    for name, whole in {"annual_declarations": annual.annual_declarations(spark, root), "analytic_base": annual.analytic_base(spark, root),
                        "annual_credits": annual.annual_credits(spark, root), "efd_e110": t.efd_e110, "dcip": t.dcip}.items():
        assert _same_rows(full[name], whole)
    chosen = [r[0] for r in full["all_flags"].select("cnpj_raiz").distinct().orderBy("cnpj_raiz").limit(2).collect()]
    some = case_files.group_case_file(spark, root, chosen, warehouse=scratch)
    assert chosen and _same_rows(some, every.where(F.col("cnpj_raiz").isin(chosen)))
    for name in GROUP_TABLES:
        assert _same_rows(spark.table(f"group_case_{name}"), full[name].where(F.col("cnpj_raiz").isin(chosen)))


GROUP_CASE_SQL = """
WITH e AS (SELECT cnpj_raiz, ano, SUM(vl_tot_debitos) AS efd_debitos, SUM(vl_tot_creditos) AS efd_creditos, SUM(vl_icms_recolher) AS efd_icms
           FROM efd_e110 GROUP BY ALL),
     c AS (SELECT cnpj_raiz, ano, SUM(vl_credito_presumido) AS vl_credito FROM dcip GROUP BY ALL),
     f AS (SELECT cnpj_raiz, ano, COUNT(*) AS n FROM flags GROUP BY ALL),
     k AS (SELECT cnpj_raiz, ano FROM declared UNION SELECT cnpj_raiz, ano FROM e UNION SELECT cnpj_raiz, ano FROM c
           UNION SELECT cnpj_raiz, ano FROM cfop_sumarizada)
SELECT *, COALESCE(n, 0) AS qtd_indicios
FROM k LEFT JOIN declared USING (cnpj_raiz, ano) LEFT JOIN e USING (cnpj_raiz, ano) LEFT JOIN c USING (cnpj_raiz, ano)
  LEFT JOIN cfop_sumarizada USING (cnpj_raiz, ano) LEFT JOIN f USING (cnpj_raiz, ano)
"""


def test_group_case_file_equals_joined_sources(spark, sf001, scratch):
    found = case_files.group_case_file(spark, sf001, warehouse=scratch)
    con = connect(sf001)
    con.register("declared", annual.annual_declarations(spark, sf001).toArrow())
    con.register("flags", runs.all_flags(spark, sf001, warehouse=scratch).toArrow())
    want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({GROUP_CASE_SQL})").fetchall()
    assert rows_of(map(tuple, found.collect())) == rows_of(want)


FILING_CASE_SQL = """
WITH m AS (SELECT identificadorarquivo, MAX(mes_referencia) AS m FROM estoque_terceiros GROUP BY ALL),
     a AS (SELECT identificadorarquivo, cod_item, CASE WHEN cfop IN (5901, 6901) THEN qtd END AS s,
                  CASE WHEN cfop NOT IN (5901, 6901) THEN qtd END AS r, NULL AS c, NULL AS v, NULL AS t
           FROM fluxo_completo WHERE cfop IN (5901, 6901, 5902, 6902, 5903, 6903)
           UNION ALL SELECT identificadorarquivo, cod_insumo, NULL, NULL, qtd_consumida, NULL, NULL FROM producao_descrita WHERE cod_insumo IS NOT NULL
           UNION ALL SELECT identificadorarquivo, cod_item, NULL, NULL, NULL, vl_item, NULL FROM inventario
           UNION ALL SELECT identificadorarquivo, cod_item, NULL, NULL, NULL, NULL, CASE WHEN mes_referencia = m THEN qtd END
           FROM estoque_terceiros JOIN m USING (identificadorarquivo))
SELECT identificadorarquivo, cod_item, COALESCE(SUM(s), 0) AS qtd_remetida, COALESCE(SUM(r), 0) AS qtd_retornada,
       COALESCE(SUM(c), 0) AS qtd_consumida, COALESCE(SUM(v), 0) AS vl_inventario, COALESCE(SUM(t), 0) AS qtd_terceiros
FROM a GROUP BY identificadorarquivo, cod_item
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filing_case_file(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    every = case_files.filing_case_file(spark, root, warehouse=scratch).persist()
    assert_same(every, root, FILING_CASE_SQL)
    t = Tables(spark, root)
    linked = {r[0] for r in t.mapa_contribuintes.select("codigocnpj").collect()}
    assert _same_rows(Warehouse(scratch).read(spark, "filing_case_adjustments"), t.ajustes_e111.where(F.col("codigocnpj").isin(linked)))
    filing = t.mapa_contribuintes.agg(F.min("identificadorarquivo")).first()[0]
    some = case_files.filing_case_file(spark, root, [filing], warehouse=scratch)
    assert _same_rows(some, every.where(F.col("identificadorarquivo") == filing)) and some.count()
    for name in ("producao_descrita", "inventario", "estoque_terceiros", "bill_of_materials", "production_without_shipment"):
        assert {r[0] for r in spark.table(f"filing_case_{name}").select("identificadorarquivo").collect()} <= {filing}
    owners = {r[0] for r in t.mapa_contribuintes.where(F.col("identificadorarquivo") == filing).select("codigocnpj").collect()}
    assert _same_rows(spark.table("filing_case_adjustments"), t.ajustes_e111.where(F.col("codigocnpj").isin(owners)))


def test_gate_keeps_one_of_equal_declarations(spark, monkeypatch):
    monkeypatch.setattr(G, "COPIES_AT_ONCE", 2)
    good = {"nu_cnpj": "11111111000101", "nu_ano_ref": "2024", "nu_per_ref": 3, "sn_cancelada": 0, "vl_faturamento": 5}
    faults = {G.INVALID_CNPJ: [{"nu_cnpj": c} for c in (None, "1111111100010", "11111111000101\n", "1111111100010x")] + [{"nu_cnpj": "", "nu_ano_ref": "x"}] * 3,
              G.INVALID_PERIOD: [{"nu_ano_ref": y} for y in ("24", "20x4", "02024", None)] + [{"nu_per_ref": m} for m in (0, 13, None)]}
    rows = [good] * 6 + [good | {"sn_cancelada": 1}] + [good | change for changes in faults.values() for change in changes]
    raw = table(spark, "dime_declaracoes", rows)
    counted = G.count_equal(raw)
    aside = G.set_aside(counted)
    assert Counter(r.motivo for r in aside.collect()) == {G.INVALID_CNPJ: 7, G.INVALID_PERIOD: 7, G.REPEATED: 5}
    assert G.accepted(counted).count() == 2
    assert G.set_aside(G.count_equal(G.accepted(counted))).count() == 0
    assert _same_rows(G.accepted(counted).unionByName(aside.drop("motivo")), raw)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_loses_no_declaration(spark, data_dir, scratch, folder):
    aside = case_files.declaration_quality_gate(spark, f"{data_dir}/{folder}", warehouse=scratch)
    kept, dropped = spark.table("declarations_accepted"), spark.table("declarations_set_aside")
    raw = Tables(spark, f"{data_dir}/{folder}").dime_declaracoes
    assert dropped.count() == aside.count() > 0 and set(kept.columns) == set(raw.columns)
    assert _same_rows(kept.unionByName(dropped.drop("motivo")), raw)


def _plain_versions(rows):
    """Versions by a loop over each taxpayer's months."""
    def nulls_last(values):
        return [(v is None, v or "") for v in values]

    out = []
    for taxpayer, of_one in groupby(sorted(rows, key=lambda r: (r[0], r[5], nulls_last(r[1:5]))), key=lambda r: r[0]):
        versions = []
        for month, same in groupby(of_one, key=lambda r: r[5]):
            values = next(same)[1:5]
            if versions and versions[-1][0] == values:
                versions[-1][2] = month
            else:
                versions.append([values, month, month])
        out += [(taxpayer, i, *v, a, b) for i, (v, a, b) in enumerate(versions, 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_versions_equal_a_plain_loop(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = toll.registration_versions(spark, root)
    mapa = Tables(spark, root).mapa_contribuintes
    rows = mapa.select("codigocnpj", "nomeempresarial", "ie", "cod_municipio", "nome_fantasia", "mes_referencia").collect()
    assert rows_of(map(tuple, found.collect())) == rows_of(_plain_versions(map(tuple, rows)))
