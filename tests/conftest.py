"""Shared fixtures: one local Spark session, the data folders, and a DuckDB runner."""

from __future__ import annotations

import math
import numbers
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from forumpulse.session import build_session

TABLES = ["submissions", "comments", "nlp_annotations", "search_payloads", "count_payloads",
          "sentiment_training", "watchlist", "gazetteer", "word_vectors"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="forumpulse-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="forumpulse-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def run_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, numbers.Integral):
        return int(v)
    if isinstance(v, numbers.Real):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 6)
    if isinstance(v, np.ndarray):
        return str([_value(x) for x in v.tolist()])
    if isinstance(v, (list, tuple)):
        return str([_value(x) for x in v])
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(df: pd.DataFrame, columns=None) -> list[tuple]:
    if columns is not None:
        df = df[list(columns)]
    rows = [tuple(_value(v) for v in rec) for rec in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql_df: pd.DataFrame, drop=()):
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in drop]
    assert rows_of(got, cols) == rows_of(sql_df, cols)
