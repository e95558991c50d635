"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "studies",
    "feed_cuts",
    "study_files",
    "subject_metrics",
    "open_issues",
    "sae_discrepancies",
    "coding_report",
    "missing_pages",
    "missing_labs",
    "inactivated_forms",
    "visit_projection",
    "monitoring_records",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, base_dir: str, sql: str, rel_tol: float = 1e-9):
    """Same column names and the same bag of rows, doubles compared with a tolerance."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = normalised(tuple(r) for r in spark_df.collect())
    exp = normalised(expected)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
