"""Column expressions shared by the operators."""

from tidemark.functions.parsing import (
    ISO_8601_TIMESTAMP,
    decoded_base_name,
    is_iso_timestamp,
    parse_event_ts,
    parse_id,
    utc_date,
)

__all__ = [
    "ISO_8601_TIMESTAMP",
    "decoded_base_name",
    "is_iso_timestamp",
    "parse_event_ts",
    "parse_id",
    "utc_date",
]
