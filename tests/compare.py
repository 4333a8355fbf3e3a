"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if getattr(out[c].dt, "tz", None) else pd.to_datetime(out[c])
            out[c] = out[c].astype("datetime64[us]").astype("int64").where(out[c].notna(), None)
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
                out[c] = out[c].astype("int64").where(out[c].notna(), None)
    return out


def assert_frames_match(spark_df, duck_df: pd.DataFrame, key: list[str] | None = None,
                        rtol: float = 1e-7, atol: float = 1e-6) -> None:
    left = _normalise(spark_df.toPandas())
    right = _normalise(duck_df)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    order = key or list(left.columns)
    left = left.sort_values(order, kind="mergesort").reset_index(drop=True)
    right = right.sort_values(order, kind="mergesort").reset_index(drop=True)
    for c in left.columns:
        a, b = left[c], right[c]
        if pd.api.types.is_numeric_dtype(a.dtype) or pd.api.types.is_numeric_dtype(b.dtype):
            av = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            bv = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{left.iloc[bad[:5]]}\n{right.iloc[bad[:5]]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c}: NULL pattern differs"
            eq = (a[~an].astype(str).to_numpy() == b[~bn].astype(str).to_numpy())
            assert eq.all(), f"column {c}: values differ\n{left[~an][~eq].head()}\n{right[~bn][~eq].head()}"
