"""Run reference SQL in DuckDB and bring both engines' rows to one form."""

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb


def duck_rows(tables_dir: Path, sql: str):
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view; return (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(tables_dir.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    return value


def normal_rows(rows):
    return [tuple(normalise(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
