"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "vouchers", "ledgers", "ledger_groups", "stock_groups", "stock_items", "opening_bills",
    "postal_codes", "closing_stock", "raw_exports", "fetch_log",
    "bank_instruments", "purchase_costs", "item_rates", "credit_limits",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return str(decimal.Decimal(v).normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    names = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {names} FROM ({sql}) q")
    return Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def rows_of_df(df, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*columns).collect())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - sql_rows).elements())[:limit]
    only_sql = list((sql_rows - spark_rows).elements())[:limit]
    return f"spark-only {sum((spark_rows - sql_rows).values())}: {only_spark}\nsql-only {sum((sql_rows - spark_rows).values())}: {only_sql}"
