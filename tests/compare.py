"""Compare a Spark result with reference rows, ignoring order and tolerating float rounding."""

import math

import duckdb

TABLES = ["txn_train", "txn_test", "identity_sessions", "score_payloads", "txn_csv_lines"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "is_finite") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, rel=1e-9):
    assert list(spark_cols) == list(ref_cols), f"columns differ: {spark_cols} vs {ref_cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for i, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, rel), f"column {spark_cols[i]}: {a!r} != {b!r} in {g} vs {w}"
