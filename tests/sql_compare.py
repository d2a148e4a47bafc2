"""Run a job and its DuckDB statement over the same folder and compare the rows."""

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same(df, tables_dir, sql, digits=6):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = sorted((tuple(norm(r[c], digits) for c in cols) for r in df.collect()), key=sort_key)
    exp = sorted((tuple(norm(x, digits) for x in r) for r in expected), key=sort_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g == e
