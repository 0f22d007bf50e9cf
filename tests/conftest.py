import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from formledger import catalog
from formledger.session import local_session

RAW_TABLES = [
    catalog.SUBMISSION,
    catalog.OWNER,
    catalog.LINE,
    catalog.INDEX_LINE,
    catalog.FILING_TEXT,
    catalog.CONSTITUENT,
    catalog.TICKER_MAP,
    catalog.PRICE_BAR,
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8)
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formledger-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        scale_dir("odd")
    ) else scale_dir("odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = catalog.table_path(base, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp,)) or type(v).__name__ in ("datetime", "date"):
        text = str(v)[:19]
        return text[:10] if text.endswith("00:00:00") or len(text) == 10 else text
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, str):
        return v.item()
    return v


def frames_equal(spark_df, sql: str, base: str, rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False):
    """Compare a Spark result with a DuckDB result: same columns, same bag of rows."""
    got = spark_df.toPandas()
    exp = duck(base).execute(sql).df()
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    e = [tuple(_norm(v) for v in r) for r in exp.itertuples(index=False)]
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:

        def key(r):
            return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r)

        g.sort(key=key)
        e.sort(key=key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                if isinstance(y, (pd.Timestamp,)):
                    y = str(y)[:19]
                assert x == y or (str(x) == str(y)), (a, b)
    return len(g)
