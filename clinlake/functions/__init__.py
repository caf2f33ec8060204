"""Column expressions: HL7 dates and text cleaning."""

from clinlake.functions.dates import (hl7_precision, hl7_timestamp,
                                      hl7_timestamp_reference, to_timestamp_mode)
from clinlake.functions.text import (landing_source, nonempty, normalize_org,
                                     plain_decimal, scrub_null_flavor_text, strip_ws)

__all__ = [
    "hl7_precision", "hl7_timestamp", "hl7_timestamp_reference", "to_timestamp_mode",
    "landing_source", "nonempty", "normalize_org", "plain_decimal",
    "scrub_null_flavor_text", "strip_ws",
]
