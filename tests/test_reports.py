"""Rounding and layout of the formatted filing overview; choice of the newest registry row."""

from __future__ import annotations

from decimal import Decimal

from taxlens.plans.reports import formatted_declarant_report


def test_values_are_rounded_once(spark):
    rows = [(1, "1234.50", "1234999.99", 1234567), (2, "2000000.00", "1234999.99", 0), (3, "-1234.50", "1500000.00", None),
            (4, None, None, 5), (5, "20000.00", "9.99", 5), (6, "20000.00", "10.00", 5), (7, "1.00", "1999999999.99", 5),
            (8, "100.00", "-1049.99", 5), (9, "0.00", "999.99", 5)]
    overview = spark.createDataFrame([(i, a and Decimal(a), b and Decimal(b), n) for i, a, b, n in rows],
                                     "identificadorarquivo long, vl_remessas decimal(28,2), vl_retornos decimal(28,2), total_operacoes long")
    found = {r[0]: tuple(r)[1:] for r in formatted_declarant_report(overview).collect()}
    assert found == {
        1: ("R$ 1.234,50", "R$ 1,23 Mi", "1.234.567", "100.040,5%"), 2: ("R$ 2.000.000,00", "R$ 1,23 Mi", "0", "61,7%"),
        3: ("R$ -1.234,50", "R$ 1,50 Mi", "0", "0,0%"), 4: ("R$ 0", "R$ 0", "5", "0,0%"), 5: ("R$ 20.000,00", "R$ 9,99", "5", "0,0%"),
        6: ("R$ 20.000,00", "R$ 10,00", "5", "0,1%"), 7: ("R$ 1,00", "R$ 2,00 Bi", "5", "199.999.999.999,0%"),
        8: ("R$ 100,00", "R$ -1,0 mil", "5", "-1.050,0%"), 9: ("R$ 0,00", "R$ 999,99", "5", "0,0%")}
