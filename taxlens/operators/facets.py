"""Generic screen operators: per-entity history, facet filters and facet values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_history(df: DataFrame, key: str, value=None, order: list[str] | None = None) -> DataFrame:
    """Rows of one entity (``key == value``) or of all entities, in ``order`` within each entity.

    The key filter is a plain equality, so Catalyst pushes it into the
    Parquet scan; without a value every entity is returned, ordered by key.
    """
    rows = df if value is None else df.where(F.col(key) == F.lit(value))
    order = [c for c in (order or []) if c in df.columns]
    return rows.orderBy(key, *order)


def filter_facets(df: DataFrame, **lists) -> DataFrame:
    """Rows whose column value is in the list, for every non-empty list; empty lists do not filter.

    A null value never matches a non-empty list.
    """
    rows = df
    for column, values in lists.items():
        if values:
            rows = rows.where(F.col(column).isin(list(values)))
    return rows


def facet_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``coluna, valor``: the sorted distinct non-null values of each column, as text.

    Values sort in their own type's order (numbers numerically, text by bytes).
    """
    types = dict(df.dtypes)
    parts = []
    for pos, c in enumerate(columns):
        numeric = types[c] in ("int", "bigint", "smallint", "tinyint", "double", "float") or \
            types[c].startswith("decimal")
        parts.append(df.select(c).where(F.col(c).isNotNull()).distinct().select(
            F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor"), F.lit(pos).alias("_p"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("_n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_p", "_n", "valor").select("coluna", "valor")
