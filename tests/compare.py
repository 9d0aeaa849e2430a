"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["upload_bodies", "sample_store", "feature_store", "csv_exports"]


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(1e-9, 1e-6 * abs(b))
    return a == b


def _sort_key(row, exact_positions):
    return tuple((row[i] is None, row[i]) for i in exact_positions)


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """Rows of ``df`` equal the SQL result as a multiset; floats within 1e-6 relative.

    Rows are ordered by their non-float columns, which identify them in every query.
    """
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not actual:
        return 0
    sample = actual[0]
    exact = [i for i, v in enumerate(sample) if not isinstance(v, (float, list))]
    actual.sort(key=lambda r: _sort_key(r, exact))
    expected.sort(key=lambda r: _sort_key(r, exact))
    for a, e in zip(actual, expected):
        assert _close(list(a), list(e)), (a, e)
    return len(actual)
