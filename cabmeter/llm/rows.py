"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.session import run_folder

MADE = "__made"


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_fields(df: DataFrame, made: Column, fields: Iterable[str], keep: Iterable[str] | None = None) -> DataFrame:
    """Add the fields of the struct ``made`` as columns.

    Input columns (all, or those named in ``keep``) stay as they are; one that
    bears the name of an added field gives way to it.
    """
    fields = list(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields]
    rows = df.select(*[column(c) for c in kept], made.alias(MADE))
    return rows.select(*[column(c) for c in kept], *[F.col(MADE)[f].alias(f) for f in fields])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Cuts the lineage: a lost executor costs the tasks that it ran, not the
    steps before them, and a table used twice is computed once.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_table(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with a NULL text read as the empty one."""
    return df.withColumn(text, F.coalesce(column(text), F.lit("")))
