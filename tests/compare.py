"""Compare a Spark result with the rows a SQL statement gives on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "suburb_offences", "area_totals", "area_breakdowns", "offender_profiles", "statewide_series",
    "national_offenders", "area_offence_counts", "sheet_cells", "area_lookup", "request_submissions", "request_log",
)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(spark_df, con, sql: str, float_round: int = 6):
    """True when both sides hold the same multiset of rows (columns by position);
    returns (ok, message)."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"

    def sort_key(row):
        return _key(tuple(round(v, float_round) if isinstance(v, float) else v for v in row))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        if len(g) != len(w):
            return False, f"width {len(g)} != {len(w)} for columns {cols}"
        if not all(_close(a, b) for a, b in zip(g, w)):
            return False, f"row mismatch\n spark: {g}\n sql:   {w}\n columns {cols}"
    return True, f"{len(got)} rows"
