"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["listings", "calendar", "source_pages", "scenarios", "model_metrics"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    """Compare numbers as rounded floats and dates as ISO text."""
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), digits) + 0.0
    if isinstance(v, (datetime.date, pd.Timestamp)):
        text = str(v)[:19]
        return text[:10] if text.endswith("00:00:00") or len(text) == 10 else text
    return v


def canonical(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    rows = [tuple(_norm(v, digits) for v in row) for row in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-7) -> int:
    """Assert the Spark DataFrame and the SQL result hold the same rows; return the count."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, root)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = canonical(left), canonical(right)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"row differs:\n spark  {x}\n duckdb {y}")
    return len(a)
