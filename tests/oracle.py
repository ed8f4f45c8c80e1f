"""Run reference SQL in DuckDB over a data folder and compare with a Spark result."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["meter_days", "households", "weather_days", "bank_holidays", "model_runs"]


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    keys = []
    for c in df.columns:
        col = df[c]
        if col.dtype.kind == "M" and getattr(col.dt, "tz", None) is not None:
            df[c] = col.dt.tz_localize(None)
        if col.dtype == object and len(col) and any(hasattr(v, "__len__") and not isinstance(v, str) for v in col):
            df[c] = col.map(lambda v: None if v is None else "|".join(f"{float(x):.9g}" for x in v))
        if df[c].dtype.kind in "fc":
            key = df[c].map(lambda v: "nan" if v is None or v != v else f"{v:.5g}")
        else:
            key = df[c].astype(str)
        df["_k_" + c] = key
        keys.append("_k_" + c)
    df = df.sort_values(keys).reset_index(drop=True)
    return df[[c for c in df.columns if not c.startswith("_k_")]]


def assert_same(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(sql_df.columns)
    assert spark_df.shape == sql_df.shape, (spark_df.shape, sql_df.shape)
    a, b = _normalize(spark_df), _normalize(sql_df)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(3), b[~ok].head(3))
        else:
            bad = x.astype(str) != y.astype(str)
            assert not bad.any(), (c, a[bad].head(3), b[bad].head(3))
