"""Hand-computed answers for nulls, ties, boundaries and known pitfalls.

Every identifier, company name and amount below is made up for the tests.
"""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import table
from taxlens.functions.cfop import cfop_label, operation_class
from taxlens.functions.formatting import money, money_abbreviated, percent_text
from taxlens.functions.identifiers import clean_cnpj, format_cnpj
from taxlens.plans import annual_panels as P
from taxlens.plans.annual_checks import credit_vs_book_adjustments, late_filings
from taxlens.plans import annual_rules as R
from taxlens.plans import toll_balance as B
from taxlens.plans import toll_party as PT
from taxlens.plans import warehouse as W


def _raw(spark, rows):
    base = {"nu_per_ref": 1, "sn_cancelada": 0, "dt_recepcao": "2024-02-01 00:00:00", "vl_faturamento": 100}
    return table(spark, "dime_declaracoes", [{**base, **r} for r in rows])


def test_monthly_keeps_unregistered_branch_and_drops_cancelled_and_old_years(spark):
    cadastro = table(spark, "cadastro", [{"ie": "1", "cnpj": "11111111000101", "cnpj_raiz": "11111111"},
                                         {"ie": "9", "cnpj_raiz": None}])
    raw = _raw(spark, [
        {"nu_ie": "2", "nu_cnpj": "11111111000202", "nu_ano_ref": "2021"},                 # unregistered branch
        {"nu_ie": "1", "nu_cnpj": "11111111000101", "nu_ano_ref": "2021", "sn_cancelada": 1},
        {"nu_ie": "1", "nu_cnpj": "11111111000101", "nu_ano_ref": "2019"},
        {"nu_ie": "1", "nu_cnpj": "11111111000101", "nu_ano_ref": "2022", "vl_faturamento": None},
        {"nu_ie": "3", "nu_cnpj": "22222222000101", "nu_ano_ref": "2022"},                 # unregistered group
    ])
    rows = W.monthly_declarations(raw, cadastro).orderBy("ano").collect()
    assert [(r.ie, r.ano) for r in rows] == [("2", 2021), ("1", 2022)]
    assert rows[1].vl_faturamento == Decimal("0.00")
    assert rows[0].qt_funcionarios is None


def test_analytic_base_one_row_lowest_ie_and_credit_rules(spark):
    cadastro = table(spark, "cadastro", [
        {"ie": "200", "cnpj": "33333333000202", "cnpj_raiz": "33333333", "razao_social": "B"},
        {"ie": "100", "cnpj": "33333333000101", "cnpj_raiz": "33333333", "razao_social": "A"},
        {"ie": "300", "cnpj": "44444444000101", "cnpj_raiz": "44444444"},
        {"ie": "400", "cnpj": "55555555000101", "cnpj_raiz": "55555555"}])
    raw = _raw(spark, [{"nu_ie": ie, "nu_cnpj": c, "nu_ano_ref": "2023"} for ie, c in
                       [("100", "33333333000101"), ("200", "33333333000202"), ("300", "44444444000101"),
                        ("400", "55555555000101")]])
    dcip = table(spark, "dcip", [
        {"cnpj_raiz": "33333333", "tipo_beneficio": "TTD47", "ano": 2023, "mes": 1, "vl_credito_presumido": 10},
        {"cnpj_raiz": "33333333", "tipo_beneficio": "TTD372", "ano": 2023, "mes": 1, "vl_credito_presumido": 5},
        {"cnpj_raiz": "33333333", "tipo_beneficio": "TTD409", "ano": 2023, "mes": 1, "vl_credito_presumido": 7},
        {"cnpj_raiz": "44444444", "tipo_beneficio": "TTD409", "ano": 2023, "mes": 1, "vl_credito_presumido": 7},
        {"cnpj_raiz": "55555555", "tipo_beneficio": "TTD47", "ano": 2023, "mes": 1, "vl_credito_presumido": 0}])
    annual = W.annual_declarations(W.monthly_declarations(raw, cadastro))
    base = {r.cnpj_raiz: r for r in W.analytic_base(annual, cadastro, W.annual_credits(dcip)).collect()}
    assert set(base) == {"33333333", "55555555"}
    g = base["33333333"]
    assert (g.ie, g.razao_social, g.vl_cp_total, g.tipo_cp, g.vl_cp_ttd409) == \
        ("100", "A", Decimal("15.00"), "TTD47+TTD372", Decimal("7.00"))
    assert g.faturamento_total == Decimal("200.00")
    assert base["55555555"].tipo_cp == "TTD47"


def test_reconcile_keeps_year_only_in_books(spark):
    annual = spark.createDataFrame([("1", 2021, Decimal("5.00"), Decimal("3.00"), Decimal("2.00"))],
                                   "cnpj_raiz string, ano int, debitos_total decimal(28,2), "
                                   "creditos_total decimal(28,2), icms_recolher_total decimal(28,2)")
    efd = table(spark, "efd_e110", [{"cnpj_raiz": "1", "ano": 2018, "mes": 1, "vl_tot_debitos": 4,
                                     "vl_icms_recolher": 1, "vl_sld_credor_transportar": 0},
                                    {"cnpj_raiz": "1", "ano": 2021, "mes": 1, "vl_tot_debitos": 4,
                                     "vl_icms_recolher": 1, "vl_sld_credor_transportar": 0}])
    rows = {r.ano: r for r in P.reconcile_declarations(annual, efd).collect()}
    assert rows[2018].debitos_total is None and rows[2018].dif_debitos is None
    assert rows[2021].dif_debitos == Decimal("1.00") and rows[2021].dif_creditos is None


def test_flag_severity_grades(spark):
    cadastro = table(spark, "cadastro", [{"cnpj_raiz": r} for r in ["a", "b", "c"]])
    flags = spark.createDataFrame([("b", "ICMS_BAIXO", 2020), ("b", "ICMS_BAIXO", 2021), ("b", "CP_SEM_PROD", 2020),
                                   ("c", "ICMS_BAIXO", 2020), ("c", "CP_SEM_PROD", 2020),
                                   ("c", "CP_CUMULATIVO", 2020)], "cnpj_raiz string, flag string, ano int")
    got = {r.cnpj_raiz: (r.qtd_flags, r.nivel, r.flags) for r in R.flag_severity(flags, cadastro).collect()}
    assert got["a"] == (0, "ok", [])
    assert got["b"] == (2, "warn", ["CP_SEM_PROD", "ICMS_BAIXO"])
    assert got["c"][:2] == (3, "danger")
    totals = {r.flag: r.total for r in R.flag_totals(flags).collect()}
    assert totals == {"ICMS_BAIXO": 3, "ENT_COMERCIAL": 0, "CP_SEM_PROD": 2, "CP_CUMULATIVO": 1, "Q9070_Q14031": 0}


def test_low_tax_boundary_is_flagged(spark):
    base = spark.createDataFrame([("1", 2020, Decimal("2.00"), Decimal("100.00")),
                                  ("2", 2020, Decimal("2.01"), Decimal("100.00")),
                                  ("3", 2020, Decimal("0.00"), Decimal("0.00"))],
                                 "cnpj_raiz string, ano int, icms_recolher_total decimal(28,2), "
                                 "bc_saidas_total decimal(28,2)")
    assert [r.cnpj_raiz for r in R.flag_low_tax(base).collect()] == ["1"]


def _line(**kw):
    base = {"identificadorarquivo": 1, "ind_oper": "1", "cod_item": "I", "descr_item": "d", "dt_doc": "2025-01-01",
            "mes_referencia": 202501, "nome_participante": "P", "cod_part": "P1"}
    return {**base, **kw}


def test_unreturned_allocates_returns_oldest_first(spark):
    fluxo = table(spark, "fluxo_completo", [
        _line(cfop=5901, qtd=10, dt_doc="2025-01-01", chv_nfe="a", vl_item=100),
        _line(cfop=5901, qtd=5, dt_doc="2025-02-01", chv_nfe="b", vl_item=50),
        _line(cfop=5902, qtd=12, dt_doc="2025-03-01", chv_nfe="c")])
    rows = B.unreturned_shipments(fluxo).collect()
    assert [(r.chv_nfe, r.qtd_pendente) for r in rows] == [("b", Decimal("3.000"))]


def test_unreturned_same_day_and_null_codes(spark):
    fluxo = table(spark, "fluxo_completo", [
        _line(cfop=5901, qtd=4, chv_nfe="b", cod_part=None),
        _line(cfop=5901, qtd=4, chv_nfe="a", cod_part=None),
        _line(cfop=6902, qtd=5, chv_nfe="r", cod_part=None),
        _line(cfop=5901, qtd=None, chv_nfe="n", cod_part=None)])
    rows = {r.chv_nfe: r.qtd_pendente for r in B.unreturned_shipments(fluxo).collect()}
    assert rows == {"b": Decimal("3.000")}
    balance = B.shipment_balance(fluxo).collect()
    assert len(balance) == 1 and balance[0].saldo_qtd == Decimal("3.000")


def test_balance_status_labels_and_counts(spark):
    rows = [(1, "p", str(i), v) for i, v in enumerate([None, "0", "2", "-1"])]
    panel = spark.createDataFrame(rows, "identificadorarquivo bigint, cod_part string, cod_item string, saldo_qtd string") \
        .withColumn("saldo_qtd", F.col("saldo_qtd").cast("decimal(29,3)"))
    for c in ["qtd_remetida", "qtd_retornada", "vl_remetido", "vl_retornado", "vl_industrializacao", "saldo_valor"]:
        panel = panel.withColumn(c, F.lit(0).cast("decimal(28,2)"))
    status = [r.status for r in B.balance_status(panel).orderBy("cod_item").collect()]
    assert status == ["N/D", "OK", "Pendente", "Excesso"]
    r = B.balance_by_declarant(panel).first()
    assert (r.itens_pendentes, r.itens_ok, r.itens_excesso) == (1, 1, 1)
    zero = B.filing_balance_totals(panel, 999).collect()
    assert len(zero) == 1 and zero[0].pendentes == 0 and zero[0].vl_remetido == 0


def test_operation_classes_and_labels(spark):
    df = spark.createDataFrame([(5924,), (9999,), (6901,)], "cfop int")
    rows = df.select(operation_class().alias("c"), cfop_label().alias("l")).collect()
    assert rows[0].c == "Outros" and rows[0].l == "5924 - Remessa p/ Industrialização (interna - outra)"
    assert (rows[1].c, rows[1].l) == ("Outros", "9999")
    assert rows[2].l == "6901 - Remessa p/ Industrialização (interestadual)"


def test_party_line_matching_both_ways_counts_once(spark):
    fluxo = table(spark, "fluxo_completo", [_line(cfop=5901, qtd=1, chv_nfe="a", cnpj_participante="C1"),
                                            _line(identificadorarquivo=2, cfop=5901, qtd=1, chv_nfe="b",
                                                  cnpj_participante="C1")])
    mapa = table(spark, "mapa_contribuintes", [{"identificadorarquivo": 1, "codigocnpj": "C1", "mes_referencia": 1,
                                                "nomeempresarial": "n", "ie": "i", "cod_municipio": "m"}])
    rows = sorted((r.chv_nfe, r.papel) for r in PT.party_flows(fluxo, mapa).collect())
    assert rows == [("a", "ambos"), ("b", "participante")]


def test_revenue_growth_and_single_year_volatility(spark):
    panel = spark.createDataFrame(
        [("a", 2020, Decimal("100.00")), ("a", 2021, Decimal("150.00")), ("b", 2020, Decimal("0.00")),
         ("b", 2021, Decimal("150.00")), ("c", 2020, Decimal("80.00")), ("d", 2020, None), ("d", 2021, Decimal("5.00"))],
        "cnpj_raiz string, ano int, faturamento_total decimal(28,2)")
    g = {r.cnpj_raiz: r for r in P.revenue_growth(panel).collect()}
    assert g["a"].variacao_fat_pct == pytest.approx(50.0)
    assert g["b"].variacao_fat_pct == 0.0 and g["c"].variacao_fat_pct == 0.0
    assert g["d"].fat_primeiro_ano == Decimal("5.00")


def test_search_is_literal_and_needs_three_characters(spark):
    cadastro = table(spark, "cadastro", [{"ie": "250.000.001", "cnpj": "12.345.678/0001-90", "cnpj_raiz": "12345678",
                                          "razao_social": "Malharia 100% Ltda"},
                                         {"ie": "2", "cnpj": "9", "cnpj_raiz": "9", "razao_social": "Outra"}])
    assert P.search_taxpayers(cadastro, "12").count() == 0
    assert P.search_taxpayers(cadastro, "345.678").count() == 1
    assert P.search_taxpayers(cadastro, "250000").count() == 1
    assert P.search_taxpayers(cadastro, "100%").count() == 1
    assert P.search_taxpayers(cadastro, "1_0").count() == 0


def test_identifier_formatting(spark):
    df = spark.createDataFrame([("12345678000190",), ("123",), (None,), ("12.345.678/0001-90",)], "c string")
    rows = df.select(clean_cnpj("c").alias("l"), format_cnpj("c").alias("f")).collect()
    assert [r.f for r in rows] == ["12.345.678/0001-90", "123", "", "12.345.678/0001-90"]
    assert rows[3].l == "12345678000190" and rows[2].l is None


def test_money_and_percent_formatting(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("1500000.00"),), (None,), (Decimal("-1234.50"),),
                                (Decimal("2500000000.00"),), (Decimal("1234.56"),)], "v decimal(28,2)")
    rows = df.select(money("v").alias("m"), money_abbreviated("v").alias("a")).collect()
    assert rows[0].m == "R$ 1.234,50" and rows[1].a == "R$ 1,50 Mi" and rows[2].m == "R$ 0"
    assert rows[3].m == "R$ -1.234,50" and rows[4].a == "R$ 2,50 Bi" and rows[5].a == "R$ 1,2 mil"
    p = spark.createDataFrame([(1234.5,), (None,)], "v double").select(percent_text("v").alias("p")).collect()
    assert [r.p for r in p] == ["1.234,5%", "0,0%"]


def test_late_filings_due_date_rolls_into_next_year(spark):
    # Made-up filings: December 2021 is due by 31 January 2022.
    cadastro = table(spark, "cadastro", [{"ie": "1", "cnpj": "11111111000101", "cnpj_raiz": "11111111"}])
    raw = _raw(spark, [
        {"nu_ie": "1", "nu_cnpj": "11111111000101", "nu_ano_ref": "2021", "nu_per_ref": 12,
         "dt_recepcao": "2022-01-31 23:00:00"},
        {"nu_ie": "1", "nu_cnpj": "11111111000101", "nu_ano_ref": "2021", "nu_per_ref": 12,
         "dt_recepcao": "2022-02-10 08:00:00"},
        {"nu_ie": "1", "nu_cnpj": "11111111000101", "nu_ano_ref": "2021", "nu_per_ref": 11, "sn_cancelada": 1,
         "dt_recepcao": "2024-01-01 00:00:00"}])
    r = late_filings(raw, cadastro).first()
    assert (r.qtd_declaracoes, r.qtd_atrasadas, r.max_atraso_dias) == (2, 1, 10)
    assert r.pct_atrasadas == pytest.approx(50.0)
    dcip = table(spark, "dcip", [{"cnpj_raiz": "a", "tipo_beneficio": "TTD47", "ano": 2021, "mes": 1,
                                  "vl_credito_presumido": 10}])
    efd = table(spark, "efd_e110", [{"cnpj_raiz": "b", "ano": 2021, "mes": 1, "vl_tot_aj_creditos": 4,
                                     "vl_icms_recolher": 0, "vl_sld_credor_transportar": 0}])
    rows = {r.cnpj_raiz: r for r in credit_vs_book_adjustments(dcip, efd).collect()}
    assert rows["a"].efd_ajustes_credito is None and rows["a"].diferenca is None
    assert rows["b"].dcip_credito is None and rows["b"].efd_ajustes_credito == Decimal("4.00")


def test_unreturned_matches_brute_force_fifo(spark):
    # Made-up lines: one hot triple over many days plus small ones, with same-day
    # ties, null quantities and null partner codes.
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        part = "HOT" if i % 3 else rnd.choice(["P1", None])
        day = f"2025-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d}"
        cfop = rnd.choice([5901, 6901, 5901, 5902, 6903])
        qtd = None if rnd.random() < 0.05 else rnd.randint(1, 50)
        rows.append(_line(cfop=cfop, qtd=qtd, dt_doc=day, chv_nfe=f"n{rnd.randint(0, 60):03d}",
                          vl_item=rnd.randint(1, 9), cod_part=part))
    fluxo = table(spark, "fluxo_completo", rows)
    got = sorted((r.cod_part or "", r.chv_nfe, str(r.dt_doc), r.qtd_remetida, r.qtd_pendente)
                 for r in B.unreturned_shipments(fluxo).collect())
    want = []
    for part in {r["cod_part"] for r in rows}:
        mine = [r for r in rows if r["cod_part"] == part]
        returned = sum(r["qtd"] or 0 for r in mine if r["cfop"] in (5902, 6902, 5903, 6903))
        ships = sorted((r for r in mine if r["cfop"] in (5901, 6901)),
                       key=lambda r: (r["dt_doc"], r["chv_nfe"], r["qtd"] is None, r["qtd"] or 0, r["vl_item"]))
        before = 0
        for r in ships:
            q = r["qtd"] or 0
            pending = q - min(q, max(0, returned - before))
            before += q
            if pending > 0:
                want.append((part or "", r["chv_nfe"], r["dt_doc"], Decimal(q).quantize(Decimal("0.001")),
                             Decimal(pending).quantize(Decimal("0.001"))))
    assert got == sorted(want)


def test_a_line_can_belong_to_two_parties(spark):
    # Made-up registry: filing 1 belongs to C1; its line names C2 as participant.
    fluxo = table(spark, "fluxo_completo", [_line(cfop=5901, qtd=2, vl_item=5, chv_nfe="x", cnpj_participante="C2"),
                                            _line(cfop=5901, qtd=2, vl_item=5, chv_nfe="x", cnpj_participante="C2")])
    mapa = table(spark, "mapa_contribuintes", [
        {"identificadorarquivo": 1, "codigocnpj": "C1", "mes_referencia": 1, "nomeempresarial": "a", "ie": "i",
         "cod_municipio": "m"},
        {"identificadorarquivo": 9, "codigocnpj": "C2", "mes_referencia": 1, "nomeempresarial": "b", "ie": "j",
         "cod_municipio": "m"}])
    rows = sorted((r.party_cnpj, r.papel) for r in PT.party_flows(fluxo, mapa).collect())
    assert rows == [("C1", "declarante"), ("C1", "declarante"), ("C2", "participante"), ("C2", "participante")]
    kpis = {r.party_cnpj: r for r in PT.party_kpis(PT.party_flows(fluxo, mapa), B.shipment_balance(fluxo),
                                                   PT.party_anomalies(PT.party_flows(fluxo, mapa),
                                                                      B.unreturned_shipments(fluxo), mapa),
                                                   mapa).collect()}
    assert kpis["C1"].total_operacoes == 2 and kpis["C1"].vl_remessas == Decimal("10.00")
    assert kpis["C1"].qtd_anomalias == 2 and kpis["C2"].qtd_anomalias == 2


def _lines(spark):
    base = {"identificadorarquivo": 1, "chv_nfe": "n1", "cod_part": "p", "cod_item": "i", "mes_referencia": 202501,
            "cnpj_participante": "11111111000101", "nome_participante": "A", "municipio_participante": "X",
            "cfop": 5901, "vl_item": 10, "qtd": 2, "vl_icms": 1}
    return table(spark, "fluxo_completo", [{**base, **r} for r in [
        {}, {"identificadorarquivo": 2, "chv_nfe": "n2", "vl_item": None}, {"cfop": 6902, "vl_item": 4, "cod_item": "j"},
        {"cfop": 5124, "vl_item": 3, "mes_referencia": 202502, "vl_icms": None}, {"cfop": 5901, "nome_participante": "B"},
        {"cnpj_participante": None, "cfop": 1}]])


def test_sector_evolution_sums_and_means_per_year(spark):
    names = ", ".join(f"{t} decimal(28,2)" for t, _ in W.ANNUAL_TOTALS)
    width = len(W.ANNUAL_TOTALS)
    annual = spark.createDataFrame([("1", 2021, *[Decimal(10 + i) for i in range(width)]),
                                    ("2", 2021, *[Decimal(i) for i in range(width)]),
                                    ("1", 2022, *[None] * width)], f"cnpj_raiz string, ano int, {names}")
    first, second = P.sector_evolution(annual).collect()
    at = {t: i for i, (t, _) in enumerate(W.ANNUAL_TOTALS)}
    assert (first.ano, first.qtd_contribuintes) == (2021, 2)
    for column, total in [("faturamento_setor", "faturamento_total"), ("debitos_setor", "debitos_total"),
                          ("icms_setor", "icms_recolher_total"), ("importacao_setor", "importacao"),
                          ("saidas_ie_setor", "saidas_interestaduais")]:
        assert first[column] == 10 + 2 * at[total]
    assert first.icms_medio == 5 + at["icms_recolher_total"]
    assert (second.qtd_contribuintes, second.faturamento_setor, second.faturamento_medio) == (1, None, None)


def test_unreturned_by_partner_adds_up_largest_first(spark):
    lines = spark.createDataFrame(
        [("p", "i", "n1", Decimal(5), Decimal(50), Decimal(2), "2025-01-02"), ("p", "j", "n1", Decimal(1), Decimal(5), Decimal(1), "2025-02-01"),
         (None, "i", "n2", Decimal(9), Decimal(90), Decimal(9), "2025-01-01")],
        "cod_part string, cod_item string, chv_nfe string, qtd_remetida decimal(18,3), vl_remetido decimal(18,2), "
        "qtd_pendente decimal(18,3), dt_doc string")
    assert [tuple(r) for r in B.unreturned_by_partner(lines).collect()] == [
        (None, 1, 9, 90, 9, 1, 1, "2025-01-01", "2025-01-01"), ("p", 2, 6, 55, 3, 2, 1, "2025-01-02", "2025-02-01")]


def test_sector_panel_takes_each_attribute_from_any_row_of_the_group(spark):
    cadastro = table(spark, "cadastro", [
        {"cnpj_raiz": "1", "razao_social": "ZETA", "nome_ges": "A", "ind_simples_nacional": "S"},
        {"cnpj_raiz": "1", "razao_social": "alfa", "nome_ges": "B", "municipio": "X"},
        {"cnpj_raiz": "2", "razao_social": "Never declared"}, {"cnpj_raiz": None, "razao_social": "No root"}])
    raw = _raw(spark, [{"nu_ie": ie, "nu_cnpj": "1", "nu_ano_ref": year} for ie, year in [("a", "2021"), ("b", "2021"), ("a", "2022")]])
    annual = W.annual_declarations(raw.select(F.col("nu_ie").alias("ie"), F.lit("1").alias("cnpj_raiz"), F.col("nu_ano_ref").cast("int").alias("ano"),
                                              *[F.col(m).alias(W.MEASURE_RENAMES.get(m, m)) for m in W.RAW_DECLARATION_MEASURES]))
    rows = {r.ano: r for r in W.sector_panel(annual, cadastro).collect()}
    assert {y: (r.qtd_estabelecimentos, r.faturamento_total) for y, r in rows.items()} == {2021: (2, Decimal(200)), 2022: (1, Decimal(100))}
    # Lower case sorts behind upper case.
    assert all((r.razao_social, r.nome_ges, r.municipio, r.ind_simples_nacional, r.cnae) == ("alfa", "B", "X", "S", None) for r in rows.values())
