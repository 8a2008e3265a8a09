"""Compare a Spark result with expected-result SQL run on DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "register_rows",
    "register_files",
    "invoice_sheets",
    "invoice_lines",
    "invoice_workbooks",
)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    """A comparable form of one value. pandas shows a missing number as NaN on both
    sides, so NaN and null compare equal here."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def row_bag(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False))


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False)]
        e = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)]
        assert g == e
        return
    g, e = row_bag(got, cols), row_bag(expected, cols)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
    )
