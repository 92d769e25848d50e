"""Multiset comparison of a Spark result with reference SQL, done inside DuckDB.

The Spark result is written as Parquet into a fresh folder and both sides are
compared with EXCEPT ALL in both directions, after rounding floating and
decimal columns to ``digits`` places.  Columns are matched by position.
"""

from __future__ import annotations

import tempfile

import duckdb

_NUMERIC = ("DOUBLE", "FLOAT", "REAL", "DECIMAL")


def _normalised(con: duckdb.DuckDBPyConnection, relation: str, digits: int) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    parts = []
    for name, kind, *_ in cols:
        quoted = '"' + name.replace('"', '""') + '"'
        if any(kind.upper().startswith(k) for k in _NUMERIC):
            parts.append(f"round(CAST({quoted} AS DOUBLE), {digits}) AS {quoted}")
        else:
            parts.append(quoted)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def assert_same_as_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> None:
    folder = tempfile.mkdtemp(prefix="ftegrid-cmp-")
    spark_df.write.mode("overwrite").parquet(folder)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    g = _normalised(con, "got", digits)
    w = _normalised(con, "want", digits)
    n_got = con.execute("SELECT COUNT(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT COUNT(*) FROM want").fetchone()[0]
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {w}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({w} EXCEPT ALL {g}) LIMIT 5").fetchall()
    assert n_got == n_want and not extra and not missing, (
        f"rows {n_got} vs {n_want}; unexpected {extra}; missing {missing}"
    )
