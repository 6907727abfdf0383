"""Days until goods sent out for processing come back, against a plain loop."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

from builders import table
from pyspark.sql import functions as F
from taxlens.jobs import toll
from taxlens.operators.running import in_slices, last_known, sum_before
from taxlens.plans.toll_returns import partner_return_lag

SHIPMENTS, RETURNS = (5901, 6901), (5902, 6902, 5903, 6903)


def _settled(lines: list[dict]) -> Counter:
    """Take shipments and returns in turn, oldest first, until one side is used up."""
    sides = defaultdict(lambda: ([], []))
    for r in lines:
        if r["qtd"] and r["qtd"] > 0 and r["cfop"] in SHIPMENTS + RETURNS:
            key = r["identificadorarquivo"], r.get("cod_part"), r["cod_item"]
            sides[key][r["cfop"] in RETURNS].append([r["dt_doc"], r["chv_nfe"] is None, r["chv_nfe"] or "", Decimal(str(r["qtd"]))])
    out = Counter()
    for key, (out_lines, back_lines) in sides.items():
        out_lines, back_lines = sorted(out_lines), sorted(back_lines)
        left_out, left_back = [x[3] for x in out_lines], [x[3] for x in back_lines]
        i = j = 0
        while i < len(out_lines) and j < len(back_lines):
            part = min(left_out[i], left_back[j])
            a, b = out_lines[i], back_lines[j]
            days = (datetime.date.fromisoformat(b[0]) - datetime.date.fromisoformat(a[0])).days
            out[(*key, a[2] or None, a[0], a[3], b[2] or None, b[0], part, days)] += 1
            left_out[i] -= part
            left_back[j] -= part
            i, j = i + (left_out[i] == 0), j + (left_back[j] == 0)
    return out


def _found(rows) -> Counter:
    return Counter((r.identificadorarquivo, r.cod_part, r.cod_item, r.chv_remessa, r.dt_remessa.isoformat(), r.qtd_remetida,
                    r.chv_retorno, r.dt_retorno.isoformat(), r.qtd_baixada, r.dias) for r in rows)


def _line(cfop, qtd, day, key, **more):
    return {"identificadorarquivo": 1, "cod_part": "P", "cod_item": "I", "cfop": cfop, "qtd": qtd, "dt_doc": f"2025-01-{day:02}", "chv_nfe": key} | more


def test_one_return_settles_two_shipments(spark):
    lines = [_line(5901, 10, 1, "a"), _line(5901, 5, 4, "b"), _line(5902, 8, 3, "c"), _line(6903, 4, 9, "d")]
    rows = partner_return_lag(table(spark, "fluxo_completo", lines)).orderBy("dt_retorno", "dt_remessa").collect()
    assert [(r.chv_remessa, r.chv_retorno, int(r.qtd_baixada), r.dias) for r in rows] == [("a", "c", 8, 2), ("a", "d", 2, 8), ("b", "d", 2, 5)]


def test_random_lines_equal_a_plain_loop(spark):
    draw = random.Random(5)
    lines = [_line(draw.choice(SHIPMENTS + RETURNS + (5124,)), draw.choice([None, -1, 0, 0.5, 1, 2, 2, 7.125]), draw.randint(1, 9),
                   draw.choice([None, "k1", "k2", "k3"]), cod_part=draw.choice(["P", "P", "P", None]), cod_item=draw.choice("IIIJ")) for _ in range(600)]
    lines += lines[:40]  # repeated loads count each
    assert _found(partner_return_lag(table(spark, "fluxo_completo", lines)).collect()) == _settled(lines)


def test_settled_quantity_is_what_is_not_pending(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        settled = toll.partner_return_lag(spark, root).agg(F.sum("qtd_baixada")).first()[0]
        lines = toll.TollInputs(spark, root).fluxo
        shipped = lines.where(F.col("cfop").isin(*SHIPMENTS)).agg(F.sum("qtd")).first()[0]
        assert settled == shipped - toll.unreturned_shipments(spark, root).agg(F.sum("qtd_pendente")).first()[0]


def test_running_values_across_slices(spark):
    draw = random.Random(3)
    rows = [("a" if i % 3 else None, i, draw.randint(0, 9), draw.choice([None, None, i])) for i in range(3000)]
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = {}
    for members in groups.values():
        total, known = 0, None
        for _, i, n, seen in members:
            known = seen if seen is not None else known
            expected[i] = total, known
            total += n
    sliced = in_slices(spark.createDataFrame(rows, "g string, i int, n int, seen int").repartition(7), ["g"], ["i"], slices=6)
    assert sliced.select("_slice").distinct().count() == 6
    found = last_known(sum_before(sliced, ["g"], ["i"], "n", "before"), ["g"], "i", ["seen"]).collect()
    assert {r.i: (r.before, r.seen) for r in found} == expected
