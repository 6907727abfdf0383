"""Carried-over credit and undeclared months, on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from builders import table
from taxlens.plans.continuity import credit_carryover_breaks, undeclared_activity
from taxlens.plans.warehouse import monthly_declarations


def _declared(cnpj: str, year: int, month: int, received=None, carried=None, **more) -> dict:
    return {"nu_ie": "1", "nu_cnpj": cnpj, "nu_ano_ref": str(year), "nu_per_ref": month, "sn_cancelada": 0,
            "vl_cred_mes_anterior": received, "vl_cred_mes_seguinte": carried, **more}


def test_credit_is_compared_with_the_calendar_month_before(spark):
    one, other = "11111111000101", "11111111000202"
    raw = table(spark, "dime_declaracoes", [
        _declared(one, 2021, 11, 5, 10), _declared(one, 2021, 12, 10, 20),
        _declared(one, 2022, 1, "20.01", 7), _declared(one, 2022, 1, "20.01", 7),   # loaded twice
        _declared(one, 2022, 2, 3, 8), _declared(one, 2022, 2, 4, 1),               # two declarations that add up
        _declared(one, 2022, 4, 99, 6), _declared(one, 2022, 5, None, 2),           # after a gap; nothing brought forward
        _declared(one, 2022, 6, 9, 9, sn_cancelada=1), _declared(one, 2022, 13, 50, 50), _declared(other, 2022, 3, 1, 1)])
    registry = table(spark, "cadastro", [{"cnpj_raiz": "11111111"}])
    found = {(r.cnpj, r.ano, r.mes): (r.vl_recebido, r.vl_transportado, r.diferenca)
             for r in credit_carryover_breaks(monthly_declarations(raw, registry)).collect()}
    assert found == {(one, 2022, 1): (Decimal("20.01"), 20, Decimal("0.01")), (one, 2022, 5): (0, 6, -6)}


def test_undeclared_periods_equal_a_plain_loop(spark):
    draw = random.Random(4)
    groups = ["10000000", "20000000", "30000000"]
    months = [(y, m) for y in (2019, 2020, 2021, 2024, 2025) for m in range(1, 13)]

    def some(share: float, **values) -> list[dict]:
        return [{"cnpj_raiz": g, "ano": y, "mes": m, **{k: draw.choice(v) for k, v in values.items()}}
                for g in groups for y, m in months for _ in range(2) if draw.random() < share]

    books = some(0.7, vl_tot_debitos=[None, 0, 5], vl_icms_recolher=[None, 3])
    books += [{"cnpj_raiz": "40000000", "ano": y, "mes": m, "vl_tot_debitos": 1, "vl_icms_recolher": 2} for y, m in ((2020, 12), (2021, 1))]
    credits = some(0.2, vl_credito_presumido=[None, -1, 2])
    production = some(0.2, vl_producao_propria=[None, 0, 7])
    filings = [_declared(f"{g}000101", y, m, sn_cancelada=draw.choice([0, 0, 1])) for g in groups for y, m in months if draw.random() < 0.2]

    active, sums = set(), defaultdict(lambda: [0, 0, 0])
    for at, (rows, sign, value) in enumerate([(books, "vl_tot_debitos", "vl_icms_recolher"), (credits, *["vl_credito_presumido"] * 2),
                                              (production, *["vl_producao_propria"] * 2)]):
        for r in rows:
            key = r["cnpj_raiz"], r["ano"], r["mes"]
            sums[key][at] += r[value] or 0
            if (r[sign] or 0) > 0:
                active.add(key)
    active -= {(f["nu_cnpj"][:8], int(f["nu_ano_ref"]), f["nu_per_ref"]) for f in filings if not f["sn_cancelada"]}
    expected = set()
    for group in [*groups, "40000000"]:
        run = []
        for key in [(group, y, m) for y in range(2020, 2025) for m in range(1, 13)] + [None]:
            if key in active:
                run.append(key)
            elif run:
                first, last = (f"{y}-{m:02d}" for _, y, m in (run[0], run[-1]))
                expected.add((group, first, last, len(run), *map(sum, zip(*(sums[k] for k in run)))))
                run = []
    found = undeclared_activity(table(spark, "dime_declaracoes", filings), table(spark, "efd_e110", books),
                                table(spark, "dcip", credits), table(spark, "producao_mensal", production))
    assert {tuple(r) for r in found.collect()} == expected
    assert ("40000000", "2020-12", "2021-01", 2, 4, 0, 0) in expected and len(expected) > 20
