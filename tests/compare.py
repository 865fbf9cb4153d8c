"""Compare a Spark DataFrame with the result of reference SQL in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("gram_rows", "gram_lines", "context_requests", "model_lines", "documents")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-15)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _round_key(row, digits=9):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, digits)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, v if not isinstance(v, tuple) else repr(v)))
    return tuple(out)


def diff(spark_df, con, sql: str, rel: float = 1e-9, show: int = 5) -> str | None:
    """None when the rows agree as multisets (doubles within ``rel``), else a message."""
    expected = con.execute(sql).fetchdf()
    columns = list(expected.columns)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in columns]:
        return f"columns differ: {got_cols} vs {columns}"
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want = rows_of(expected.to_dict("records"), columns)
    if len(got) != len(want):
        return f"row count {len(got)} vs expected {len(want)}"
    got = sorted(got, key=_round_key)
    want = sorted(want, key=_round_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{g} != {w}" for g, w in bad[:show])
    return None
