"""Normalisation of coded CRM text and won/lost tests on stage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized(col: Column | str) -> Column:
    """Trimmed, each space-separated word capitalised and the rest lower case; NULL stays NULL."""
    return F.initcap(F.trim(_c(col)))


def label_or_unknown(col: Column | str, unknown: str = "Unknown") -> Column:
    """Normalised label where NULL, blank or any spelling of 'unknown' becomes ``unknown``."""
    n = normalized(col)
    return F.when(n.isNull() | (n == "") | (n == unknown), F.lit(unknown)).otherwise(n)


def code_equals(col: Column | str, value: str) -> Column:
    """Case- and padding-insensitive equality with a lower-case code; NULL is false."""
    return F.coalesce(F.lower(F.trim(_c(col))) == F.lit(value), F.lit(False))


def is_won(col: Column | str = "stage_name") -> Column:
    """A stage name containing 'won' in any case; 'Unwon' counts, NULL does not."""
    return F.coalesce(F.lower(_c(col)).contains("won"), F.lit(False))


def is_lost(col: Column | str = "stage_name") -> Column:
    """A stage name containing 'lost' in any case; NULL does not."""
    return F.coalesce(F.lower(_c(col)).contains("lost"), F.lit(False))
