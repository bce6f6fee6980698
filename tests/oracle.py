"""Compare a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os

import duckdb


def duckdb_rows(sf_path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(sf_path)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{sf_path}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, digits)) for k, v in value.items()))
    return value


def canon_rows(cols: list[str], rows, order: list[str], digits: int = 9) -> collections.Counter:
    index = [cols.index(c) for c in order]
    return collections.Counter(tuple(canon(r[i], digits) for i in index) for r in rows)


def assert_same_rows(spark_df, sf_path: str, sql: str, digits: int = 9) -> None:
    cols = spark_df.columns
    got_rows = [tuple(r) for r in spark_df.collect()]
    sql_cols, want_rows = duckdb_rows(sf_path, sql)
    assert sorted(sql_cols) == sorted(cols), f"columns differ: {cols} vs {sql_cols}"
    got = canon_rows(cols, got_rows, cols, digits)
    want = canon_rows(sql_cols, want_rows, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
