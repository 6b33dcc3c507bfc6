"""Where the stored tables lie, and comparison of Spark results with SQL."""

from __future__ import annotations

import math
import os

TABLES = [
    "audio_files",
    "clip_frames",
    "spec_images",
    "train_runs",
    "epoch_metrics",
    "batch_losses",
    "model_scores",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records, columns, digits):
    return sorted(
        (tuple(_norm(r[c], digits) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(df, sql: str, tables: str, digits: int = 6, columns=None):
    """The Spark result equals the SQL result as a multiset of rows (floats rounded)."""
    columns = columns or df.columns
    got = rows_of([r.asDict() for r in df.select(*columns).collect()], columns, digits)
    con = duck(tables)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark {g}\n sql   {w}"
    return got
