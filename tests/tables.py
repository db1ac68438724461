"""The test tables: their folder, DuckDB views and row normalisation."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("campaigns", "ad_spend", "touchpoints", "conversions", "feed_pages",
          "quarantined_records", "ingestion_runs")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v, digits=6):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
