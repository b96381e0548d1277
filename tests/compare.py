"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "landing_customers",
    "landing_products",
    "landing_orders",
    "landing_order_items",
    "repo_files",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize() + 0)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(df, source_dir: str, sql: str, ignore: tuple[str, ...] = ("_ingested_at", "_quarantined_at"), ordered: str | None = None):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows.

    Columns in ``ignore`` are compared only for presence. With ``ordered``,
    the named column must also appear in the same order in both.
    """
    cols, expected = duckdb_rows(source_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    want = [tuple(_norm(r[i]) for i in keep) for r in expected]
    if ordered is not None:
        j = [cols[i] for i in keep].index(ordered)
        assert [g[j] for g in got] == [w[j] for w in want], "row order differs"
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())
    extra = list((cg - cw).elements())
    assert not missing and not extra, (
        f"{len(got)} vs {len(want)} rows; missing {sorted(missing, key=_key)[:5]}; "
        f"extra {sorted(extra, key=_key)[:5]}"
    )
    return len(got)
