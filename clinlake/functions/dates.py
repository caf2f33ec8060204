"""HL7 date-time text (``TS`` data type) to Spark timestamps.

HL7 writes instants as ``YYYY[MM[DD[HH[MM[SS]]]]][.fraction][+/-ZZZZ]``.  Two
readings are offered:

* :func:`hl7_timestamp_reference` - the fact tables' original rule: the text
  must be exactly 14 digits forming a valid date and time, read as UTC.
* :func:`hl7_timestamp` - every precision from 4 to 14 digits, an optional
  fraction (dropped) and an optional offset.  Missing trailing parts come from
  the template below and the local time is converted to UTC with the offset.

Both are plain column expressions (no Python at run time) and yield NULL, never
an error, for text they cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fills the parts an imprecise value leaves out: month and day 01, time 00:00:00.
TS_TEMPLATE = "00000101000000"

_SHAPE = r"^(\d{4,14})(\.\d+)?([+-]\d{4})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hl7_precision(c: Column | str) -> Column:
    """Number of leading digits of the text; NULL when it has none."""
    digits = F.regexp_extract(_col(c), r"^(\d+)", 1)
    return F.when(F.length(digits) > 0, F.length(digits).cast("int"))


def hl7_timestamp(c: Column | str) -> Column:
    """Parse HL7 TS text of any precision, honouring a ``+hhmm``/``-hhmm`` offset."""
    text = _col(c)
    digits = F.regexp_extract(text, _SHAPE, 1)
    offset = F.regexp_extract(text, _SHAPE, 3)
    padded = F.concat(digits, F.substring(F.lit(TS_TEMPLATE), F.length(digits) + 1, 14))
    zone = F.when(offset == "", F.lit("+0000")).otherwise(offset)
    parsed = F.try_to_timestamp(F.concat(padded, zone), F.lit("yyyyMMddHHmmssZ"))
    return F.when(text.rlike(_SHAPE), parsed).cast("timestamp")


def hl7_timestamp_reference(c: Column | str) -> Column:
    """Parse only exact 14-digit ``yyyyMMddHHmmss`` text, as UTC."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss"))
    return F.when(text.rlike(r"^\d{14}$"), parsed).cast("timestamp")


def to_timestamp_mode(c: Column | str, mode: str) -> Column:
    """``hl7_timestamp`` for mode ``complete``, the 14-digit rule for ``reference``."""
    if mode == "reference":
        return hl7_timestamp_reference(c)
    return hl7_timestamp(c)
