"""Compare a DataFrame with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime
import os
from collections import Counter


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def row_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duckdb_rows(base_dir: str, sql: str, tables: tuple[str, ...] | None = None):
    import duckdb

    con = duckdb.connect()
    names = tables or ("games", "game_updates", "clubs", "players", "competitions",
                       "landing_archives", "ingest_manifest")
    for t in names:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql).fetchall()


def assert_same_rows(df, base_dir: str, sql: str):
    got = row_bag(df.collect())
    want = row_bag(duckdb_rows(base_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
