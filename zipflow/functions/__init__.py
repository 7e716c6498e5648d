"""Column expressions shared by batch and streaming code (all JVM-side)."""

from zipflow.functions.times import (
    bucket_key,
    clock_label,
    default_period,
    epoch_ms,
    key_to_epoch_ms,
    parse_event_time,
    period_of,
    truncate,
)
from zipflow.functions.zips import normalize_zip, pad_zip, unbrace, whole_number

__all__ = [
    "bucket_key",
    "clock_label",
    "default_period",
    "epoch_ms",
    "key_to_epoch_ms",
    "normalize_zip",
    "pad_zip",
    "parse_event_time",
    "period_of",
    "truncate",
    "unbrace",
    "whole_number",
]
