"""Text parsing and formatting expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII controls \t \n \v \f \r, the separators \x1c-\x1f,
# NEXT LINE and every Unicode space, line and paragraph separator.
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"

PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def extract_number(c: Column) -> Column:
    """The first run of digits as a double; NULL when there is none."""
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("double")


def is_plain_number(c: Column) -> Column:
    """True for digits with an optional decimal part and no sign."""
    return c.rlike(PLAIN_NUMBER_PATTERN)


def parse_range_midpoint(c: Column) -> Column:
    """'a-b' (one hyphen, both sides numbers once spaces are trimmed) gives the midpoint,
    a plain number gives itself, anything else NULL."""
    parts = F.split(c, "-", -1)
    lo, hi = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    whole = F.trim(c)
    is_range = (F.size(parts) == 2) & is_plain_number(lo) & is_plain_number(hi)
    return (F.when(is_range, (lo.cast("double") + hi.cast("double")) / 2)
            .when(is_plain_number(whole), whole.cast("double")))


def map_values(c: Column, mapping: Mapping[str, float | int]) -> Column:
    """Exact lookup of ``c`` in a small literal mapping; values not in it give NULL."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*items), c)


def composite_key(cols: Sequence[Column | str], sep: str = "|") -> Column:
    """Values joined by ``sep``; NULL if any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, col in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(col) if isinstance(col, str) else col)
    return F.concat(*parts)


def format_label(*pieces: Column | str) -> Column:
    """Concatenate literal text and column values (numbers rendered as plain digits)."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in pieces])
