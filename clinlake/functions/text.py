"""Text cleaning expressions shared by the jobs: all built-in, no Python at run time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when reading XML text.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def nonempty(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = strip_ws(c)
    return F.when(F.length(t) > 0, t)


def plain_decimal(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def normalize_org(c: Column | str) -> Column:
    """Organisation name with white space collapsed and trimmed, Unicode lower-cased."""
    collapsed = F.regexp_replace(_col(c), r"\s+", " ")
    return F.lower(strip_ws(collapsed))


def landing_source(path: Column | str) -> Column:
    """The sending source: the path segment after ``/landing/clinical/``."""
    return F.nullif(F.regexp_extract(_col(path), r"/landing/clinical/([^/]+)/", 1), F.lit(""))


def scrub_null_flavor_text(c: Column | str) -> Column:
    """NULL when the text mentions ``nullflavor`` in any case, else the text."""
    col = _col(c)
    return F.when(~F.lower(col).contains("nullflavor") | col.isNull(), col)
