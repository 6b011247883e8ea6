"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import duckdb
import pandas as pd

from tablelog.sources.records import TOPICS


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("Int64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def frames_equal(spark_df: pd.DataFrame, ref: pd.DataFrame) -> tuple[bool, str]:
    """Same columns, same rows (as a multiset); returns a short diff otherwise."""
    if list(spark_df.columns) != list(ref.columns):
        return False, f"columns {list(spark_df.columns)} != {list(ref.columns)}"
    a, b = _normalize(spark_df), _normalize(ref)
    cols = list(a.columns)
    a = a.astype(str).value_counts(subset=cols).rename("n").reset_index()
    b = b.astype(str).value_counts(subset=cols).rename("n").reset_index()
    m = a.merge(b, on=cols, how="outer", suffixes=("_spark", "_ref"), indicator=True)
    bad = m[(m["_merge"] != "both") | (m["n_spark"] != m["n_ref"])]
    if len(bad):
        return False, f"{len(bad)} differing row groups, e.g.\n{bad.head(8).to_string()}"
    return True, ""
