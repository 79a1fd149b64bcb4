"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "pm_files", "weblog_lines", "page_visits", "profile_messages", "movie_ratings", "accounts", "follows",
    "makerspaces", "postcode_areas", "airports", "houses", "customer", "supplier", "part", "orders",
    "lineitem", "events", "documents", "embeddings", "pages", "labels", "conversations", "nation", "region",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf, digits: int = 6) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict(recursive=True).values() for r in sdf.collect()], columns=sdf.columns)
    return rows(pdf, digits)


def assert_same(sdf, tables_dir: str, sql: str, digits: int = 6) -> None:
    expected = duck(tables_dir, sql)
    assert list(sdf.columns) == list(expected.columns), (sdf.columns, list(expected.columns))
    got = spark_rows(sdf, digits)
    want = rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
