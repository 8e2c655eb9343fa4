"""Column expressions: payload fields, UTC time buckets and power ratios."""

from dcpulse.functions.metrics import efficiency, it_load, pue, rack_current, safe_divide
from dcpulse.functions.payload import (
    epoch_ms_to_timestamp,
    field_number,
    field_text,
    field_whole_number,
    is_object,
    iso_utc_timestamp,
    parse_payload,
    reject_reason,
)
from dcpulse.functions.time import (
    between_midnights,
    iso_text,
    time_bucket,
    utc_date,
    utc_day,
    utc_hour,
    wall_clock,
)

__all__ = [
    "between_midnights",
    "efficiency",
    "epoch_ms_to_timestamp",
    "field_number",
    "field_text",
    "field_whole_number",
    "is_object",
    "iso_text",
    "iso_utc_timestamp",
    "it_load",
    "parse_payload",
    "pue",
    "rack_current",
    "reject_reason",
    "safe_divide",
    "time_bucket",
    "utc_date",
    "utc_day",
    "utc_hour",
    "wall_clock",
]
