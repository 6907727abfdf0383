"""Stored tables and file exports.

A stored table is a folder of numbered versions (``v=000001``, ...). Each
run writes a complete new version next to the earlier ones and readers take
the newest version whose writer finished (Spark's ``_SUCCESS`` marker), so a
run replaces the table as a whole: a stop at any point leaves the previous
version readable and a rerun simply writes the next one, never a mix of two
runs. Nothing is deleted: earlier versions stay until the data team's
retention policy removes them.

A finished version is published under the table's name in the session's
catalog, so ``spark.table("analytic_base")`` or plain SQL reads the rows of
the newest run and nothing else.

The writer returns a fresh read of what it wrote: later stages build on the
stored rows instead of re-running the upstream plan, which also cuts the
lineage a lost executor would otherwise have to replay. Folder listings go
through the Hadoop file system of the path, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.session import checkpoint_dir


class Warehouse:
    """Stored audit tables under one shared base path, published in catalog schema ``schema``."""

    def __init__(self, base: str, schema: str = "default"):
        self.base, self.schema = base.rstrip("/"), schema

    @classmethod
    def of_session(cls, spark: SparkSession, base: str | None = None) -> "Warehouse":
        """Use ``base`` when given, else a folder below ``spark.checkpoint.dir``."""
        return cls(base or f"{checkpoint_dir(spark)}/taxlens_warehouse")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        stored = replace_table(df, self.path(name), partition_by)
        publish_table(stored, latest_path(df.sparkSession, self.path(name)), f"{self.schema}.{name}")
        return stored

    def export(self, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
        """Write the CSV folder ``name`` (or ``path``) and publish it; returns its rows as texts."""
        path, spark = path or self.path(name), df.sparkSession
        export_csv(df, path)
        publish_csv(spark, latest_path(spark, path), f"{self.schema}.{name}", df.columns)
        return read_exported_csv(spark, path, df.columns)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_latest(spark, self.path(name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table below ``spark.checkpoint.dir`` and read it back.

    Used for small intermediate tables read by several later plans: they are
    computed once, and a lost executor re-reads the files instead of
    replaying the upstream plan. Unlike ``Dataset.checkpoint()``, which runs
    the plan once for the action and again to write the checkpoint, the write
    is the only pass. The folder is shared storage, never a machine-local copy.
    Texts and token ids take about half the room under Zstandard.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/taxlens_stage/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark writer finished ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder name) of the complete versions stored under ``path``, ascending."""
    found = []
    for name in child_names(spark, path):
        if name.startswith("v=") and name[2:].isdigit() and is_complete(spark, f"{path}/{name}"):
            found.append((int(name[2:]), name))
    return sorted(found)


def latest_path(spark: SparkSession, path: str) -> str | None:
    done = versions(spark, path)
    return f"{path}/{done[-1][1]}" if done else None


def next_path(spark: SparkSession, path: str) -> str:
    """A version folder above every existing one, finished or not."""
    taken = [int(n[2:]) for n in child_names(spark, path) if n.startswith("v=") and n[2:].isdigit()]
    return f"{path}/v={(max(taken) + 1) if taken else 1:06d}"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the stored table at ``path``."""
    target = latest_path(spark, path)
    if target is None:
        raise FileNotFoundError(f"no complete version stored under {path}")
    return spark.read.parquet(target)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and read it back.

    Partition columns keep their place in the returned column order. An
    existing folder is never overwritten: a concurrent writer of the same
    version fails instead of mixing rows.
    """
    spark = df.sparkSession
    columns = df.columns
    target = next_path(spark, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    stored = spark.read.parquet(target)
    if partition_by:
        # Partition values are read back with inferred types; restore the
        # written types and the original column order.
        types = dict(df.dtypes)
        stored = stored.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])
    return stored


def publish_table(stored: DataFrame, target: str, name: str) -> None:
    """Let the catalog name ``name`` stand for the rows under ``target``, in place of any earlier version."""
    columns = ", ".join(f"CAST(`{c}` AS {kind}) AS `{c}`" for c, kind in stored.dtypes)
    stored.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{target}`")


# Quotes are doubled and blanks around a text are part of it.
_CSV = {"header": True, "sep": ";", "encoding": "UTF-8", "escape": '"',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a spreadsheet-friendly CSV folder: header, ';' separator, UTF-8.

    Numbers are written with a decimal comma and no thousands separator,
    dates as yyyy-mm-dd and nulls as empty fields. Each export is a new
    version folder under ``path`` that replaces the earlier ones for
    :func:`read_exported_csv`. Returns the rows as the texts written, one
    string column per column.
    """
    as_text = df.select(*[_csv_text(df, c).alias(c) for c in df.columns])
    (as_text.write.mode("errorifexists").options(**_CSV)
     .option("nullValue", "").option("emptyValue", "")
     .csv(next_path(df.sparkSession, path)))
    return as_text


def publish_csv(spark: SparkSession, target: str, name: str, columns: list[str]) -> None:
    """Let the catalog name ``name`` stand for the CSV folder ``target``, all columns as text."""
    options = ", ".join(f"'{k}' '{v}'" for k, v in (_CSV | {"multiLine": True}).items())
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv OPTIONS ({options}) LOCATION '{target}'")
    if spark.table(name).columns != columns:
        raise ValueError(f"{name} is published with other columns; drop it from the catalog first")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back the newest export written by :func:`export_csv`, all columns as text."""
    target = latest_path(spark, path)
    if target is None:
        raise FileNotFoundError(f"no complete export under {path}")
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**_CSV).option("multiLine", True).schema(schema).csv(target)


def _csv_text(df: DataFrame, column: str):
    kind = dict(df.dtypes)[column]
    col = F.col(column)
    if kind.startswith("decimal") or kind in ("double", "float"):
        text = col.cast("string")
        plain = F.call_function("format_number", col, F.lit("0.0" + "#" * 330))
        return F.translate(F.when(text.contains("E"), plain).otherwise(text), ".", ",")
    if kind == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A landing folder is used as is. A single Parquet file (one table file)
    becomes a glob that matches only that file, since the stream source
    lists folders and globs rather than plain files.
    """
    p = path.rstrip("/")
    fs, jpath = _fs(spark, p)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{p[:-1]}[{p[-1]}]"
    return p
