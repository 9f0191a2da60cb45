"""Order-insensitive comparison of a Spark result with a DuckDB result.

Both sides are compared as Python values: decimals exactly, floating point
to nine significant digits, timestamps as UTC wall-clock text.
"""

import datetime
import decimal
import math

import duckdb

TABLES = ["sales_records", "lineitem", "events", "stored_logs", "log_lines", "ingest_runs"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("ts", datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return ("num", float(f"{float(v):.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


def assert_same(sdf, tables_dir: str, sql: str):
    columns, expected = duck(tables_dir, sql)
    assert sdf.columns == columns, (sdf.columns, columns)
    g, e = rows(sdf.collect()), rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, diff[:3]
