"""Scalar column functions: case, formatting, string parts, regexes, times, numbers, nulls, arrays, maps
and JSON.  All are JVM built-ins, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def change_case(col: Column, upper: bool = True) -> Column:
    """Unicode upper (or lower) case."""
    return F.upper(col) if upper else F.lower(col)


def format_text(template: str, *cols: Column) -> Column:
    """printf-style formatting of several columns."""
    return F.format_string(template, *cols)


def join_text(sep: str, *cols: Column) -> Column:
    """Concatenate with a separator, skipping nulls."""
    return F.concat_ws(sep, *cols)


def string_parts(col: Column, start: int = 1, length: int | None = None) -> dict[str, Column]:
    """Trimmed text, a substring, and character and UTF-8 byte lengths."""
    sub = F.substring(col, start, length if length is not None else 1 << 30)
    return {"trimmed": F.trim(col), "substring": sub, "chars": F.length(col), "bytes": F.octet_length(col)}


def collapse_dots(col: Column, repl: str = "_") -> Column:
    """Every run of dots replaced by ``repl`` (counter names made column-safe)."""
    return F.regexp_replace(col, r"\.+", repl)


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, r"\s+", "")


def regex_replace(col: Column, pattern: str, repl: str) -> Column:
    return F.regexp_replace(col, pattern, repl)


def regex_extract(col: Column, pattern: str, group: int = 1) -> Column:
    """One capture group; no match gives the empty string."""
    return F.regexp_extract(col, pattern, group)


def epoch_seconds(col: Column, fmt: str = "yyyy-MM-dd'T'HH:mm:ssXXX") -> Column:
    """ISO-8601 text with an offset to Unix seconds; unparseable text gives null."""
    return F.unix_seconds(F.try_to_timestamp(col, F.lit(fmt)))


def clamp(col: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def default_if_null(col: Column, default) -> Column:
    return F.coalesce(col, F.lit(default))


def zip_arrays(keys: Column, values: Column) -> Column:
    """Pairs by position, cut to the shorter array."""
    n = F.least(F.size(keys), F.size(values))
    return F.arrays_zip(F.slice(keys, 1, n), F.slice(values, 1, n))


def array_size(col: Column) -> Column:
    return F.size(col)


def row_to_map(cols: list[str]) -> Column:
    """Chosen fields as a name-to-text map."""
    return F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])


def json_fields(col: Column, paths: dict[str, str]) -> dict[str, Column]:
    """JSON-path extraction; results are text and a missing path is null."""
    return {name: F.get_json_object(col, path) for name, path in paths.items()}


def to_json_object(df: DataFrame, keys: list[str], name: str, value: str, out: str = "json") -> DataFrame:
    """Fold (name, value) rows into one JSON object per group, keys sorted, values typed and escaped."""
    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(name).cast("string"), F.col(value)))).alias("_e"))
    return grouped.select(*keys, F.to_json(F.map_from_entries("_e")).alias(out))
