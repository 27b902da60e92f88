"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["adm_sucursal", "adm_impuestos", "inv_categoria", "inv_marca", "inv_producto",
          "inv_producto_sucursal", "adm_cliente", "transacion_encabezado", "transacion_detalle",
          "boton_pago_intencion", "payment_status", "gate_events"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _column(series: pd.Series) -> pd.Series:
    """Normalise a column for comparison: numbers as float, times and other values as text."""
    if pd.api.types.is_bool_dtype(series) or (series.dtype == object and series.dropna().map(
            lambda v: isinstance(v, bool)).all() and series.notna().any()):
        return series.map(lambda v: None if v is None or v is pd.NA else bool(v)).astype(object)
    if pd.api.types.is_numeric_dtype(series):
        return pd.to_numeric(series, errors="coerce").astype(float)
    if pd.api.types.is_datetime64_any_dtype(series):
        return series.map(lambda v: None if pd.isna(v) else str(pd.Timestamp(v)))
    conv = pd.to_numeric(series, errors="coerce")
    if series.notna().sum() and conv.notna().sum() == series.notna().sum() and not series.dropna(
    ).map(lambda v: isinstance(v, str)).any():
        return conv.astype(float)
    return series.map(lambda v: None if v is None or v is pd.NA or v is pd.NaT
                      or (isinstance(v, float) and math.isnan(v))
                      else (str(pd.Timestamp(v)) if hasattr(v, "isoformat") else v))


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: _column(df[c]) for c in columns})
    keys = [c for c in columns]
    tmp = out.copy()
    for c in keys:
        tmp[c] = tmp[c].map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)),
                                       str(v) if not isinstance(v, float) else f"{v:.6f}"))
    order = tmp.sort_values(keys).index
    return out.loc[order].reset_index(drop=True)


def diff(spark_df, sql: str, root: str, key: list[str] | None = None, absol: float = 1e-6,
         max_report: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when they agree)."""
    left = spark_df.toPandas()
    right = duck(root).execute(sql).df()
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} sql {len(right)}"]
    a, b = normalise(left, cols), normalise(right, cols)
    problems = []
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype == float and y.dtype == float:
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=1e-9, atol=absol) & (
                x.isna() == y.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        if bad.any():
            i = int(np.argmax(bad.values))
            problems.append(f"{c}: spark={x.iloc[i]!r} sql={y.iloc[i]!r} ({int(bad.sum())} rows)")
        if len(problems) >= max_report:
            break
    return problems
