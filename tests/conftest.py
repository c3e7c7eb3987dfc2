import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tidemark.session import local_session

TABLES = ["behavior_topic", "access_log", "app_marketing", "marketing_arrivals", "ad_clicks", "login_events", "order_events", "pay_receipts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="tidemark-tests", checkpoint_dir=tempfile.mkdtemp(prefix="tidemark-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        kind = str(df[c].dtype)
        if kind.startswith("datetime64"):
            col = pd.to_datetime(df[c])
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
        elif kind.startswith("float") and (df[c].dropna() % 1 != 0).any():
            df[c] = df[c].round(12)
        elif kind.startswith("float") or kind.startswith("Int") or kind.startswith("int"):
            df[c] = df[c].astype("Int64")
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame):
    """Equal as multisets of rows, comparing only the columns of ``got``."""
    expected = expected[list(got.columns)]
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not a.equals(b):
        m = a.merge(b, how="outer", indicator=True)
        raise AssertionError("rows differ:\n" + m[m["_merge"] != "both"].head(20).to_string())


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)
