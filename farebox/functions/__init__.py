"""Column expressions shared by the taxi models, reports and streams."""

from farebox.functions.expressions import (
    base_code,
    concat_labels,
    duration_minutes,
    duration_seconds,
    map_codes,
    round_half_up,
    row_fingerprint,
    surrogate_key,
    to_money,
)

__all__ = [
    "base_code",
    "concat_labels",
    "duration_minutes",
    "duration_seconds",
    "map_codes",
    "round_half_up",
    "row_fingerprint",
    "surrogate_key",
    "to_money",
]
