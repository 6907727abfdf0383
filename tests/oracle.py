"""Compare a Spark result with equivalent SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import re

import duckdb

from taxlens.jobs import annual, toll

TABLES = ["cadastro", "dime_declaracoes", "efd_e110", "dcip", "cfop_sumarizada", "dime_quadros",
          "mapa_contribuintes", "fluxo_completo", "producao_descrita", "inventario", "estoque_terceiros",
          "ajustes_e111", "producao_mensal", "estoque_industrializador", "dime_encomenda"]

# Results with hand-computed tests of their own, which further SQL may read as views.
DERIVED = {f.__name__: f for f in [annual.analytic_base, annual.sector_panel, toll.participant_overview, toll.balance_by_declarant,
                                   toll.classify_operations]} | {"series": toll.assessment_series}


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e6 else float(f"{f:.10g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def sql_rows(spark, root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = connect(root)
    for name, job in DERIVED.items():
        if re.search(rf"\b{name}\b", sql):
            con.register(name, job(spark, root).toArrow())
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    return rows_of(rel.fetchall())


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return rows_of(tuple(r) for r in df.select(*columns).collect())


def assert_same(df, root: str, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got, want = spark_rows(df, columns), sql_rows(df.sparkSession, root, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
