"""Text normalisation used wherever ids, tags and table names are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_key(col: Column | str) -> Column:
    """Case-insensitive, trailing-space-insensitive comparison key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def blank_as_null(col: Column | str) -> Column:
    """Trimmed value, with blank or empty text treated as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def phrase_is(col: Column | str, phrase: str) -> Column:
    """True when ``col`` equals ``phrase`` ignoring case and trailing spaces."""
    return norm_key(col) == F.lit(phrase.lower())
