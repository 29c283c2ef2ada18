"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("feed_responses", "raw_matches", "raw_standings", "raw_scorers", "orders", "lineitem")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple(_norm(v) for v in row)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of rows (floats to 6 places), columns by name."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    a, b = Counter(map(_key, got)), Counter(map(_key, expected))
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return False, (
        f"spark {len(got)} rows, duckdb {len(expected)} rows; "
        f"only in spark: {only_spark}; only in duckdb: {only_duck}"
    )
