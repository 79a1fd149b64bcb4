"""Carrying whole input rows through an operator, whatever their columns are called, and reading columns in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "input_row"


def pack(df: DataFrame, **inputs: Column) -> DataFrame:
    """The row as one struct beside the named inputs, so that no input column can clash with a working one."""
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.struct(F.lit(0))
    return df.select(whole.alias(ROW), *[c.alias(name) for name, c in inputs.items()])


def unpack(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The packed rows' columns with the results after them; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(ROW)[c].alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])


def values(column: pa.Array, some: int = 200) -> Iterator:
    """The values of an Arrow column as Python objects, made a few at a time to keep a task's memory small."""
    for at in range(0, len(column), some):
        yield from column.slice(at, some).to_pylist()
