"""Textual missing-value markers.

Raw registry and shortage files spell a missing value in many ways. These are turned
into SQL NULL by exact match; ``NONE`` and leading-zero codes such as ``001`` are
ordinary values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that counts as missing, matched exactly (case and surrounding spaces matter).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_if_missing(c: Column) -> Column:
    """NULL when the text is a missing-value token, else the text unchanged."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def null_missing_tokens(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`null_if_missing` to the given columns, or to every text column."""
    names = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not names:
        return df
    return df.withColumns({n: null_if_missing(F.col(f"`{n}`")) for n in names})
