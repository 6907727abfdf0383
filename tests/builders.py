"""Small typed tables built row by row for edge-case tests.

Columns a test leaves out are null, with the declared type of the raw table.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taxlens.sources.tables import SCHEMAS

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "date": T.DateType(), "timestamp": T.TimestampType()}


def _type(kind: str):
    if kind.startswith("decimal"):
        p, s = kind[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[kind]


def _value(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(v)).quantize(Decimal(1).scaleb(-dtype.scale))
    if isinstance(dtype, T.DateType) and isinstance(v, str):
        return datetime.date.fromisoformat(v)
    if isinstance(dtype, T.TimestampType) and isinstance(v, str):
        return datetime.datetime.fromisoformat(v)
    return v


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = T.StructType([T.StructField(c, _type(k), True) for c, k in SCHEMAS[name].items()])
    unknown = {c for r in rows for c in r} - set(schema.fieldNames())
    assert not unknown, f"unknown columns for {name}: {unknown}"
    data = [tuple(_value(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
