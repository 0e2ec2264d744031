"""Filters by value and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _c(name: str):
    return F.col(f"`{name}`")


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows equal to ``value``; NULL rows are kept."""
    return df.filter(~_c(col).eqNullSafe(F.lit(value)))


def filter_members(df: DataFrame, members: Mapping[str, Iterable | None]) -> DataFrame:
    """AND of membership tests; an empty or missing value list means no filter."""
    cond = F.lit(True)
    for col, values in members.items():
        vals = list(values) if values is not None else []
        if vals:
            cond = cond & _c(col).isin(*vals)
    return df.filter(cond)


def fill_sentinel(df: DataFrame, sentinel: str = "NONE", cols: Sequence[str] | None = None) -> DataFrame:
    """Replace every remaining NULL by ``sentinel``; the filled columns become text."""
    names = list(cols) if cols is not None else df.columns
    return df.withColumns({n: F.coalesce(_c(n).cast("string"), F.lit(sentinel)) for n in names})
