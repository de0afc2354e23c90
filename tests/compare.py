"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_equal(spark_rows, duck_rows, columns):
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-7 * max(1.0, abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)
