"""Column expressions: parsing, clocks, keys and energy rules."""

from kwhouse.functions.columns import (
    allocate_energy,
    blank_to_boolean,
    day_label,
    day_overlap,
    duration,
    elapsed_micros,
    elapsed_wall_micros,
    first_or_scalar,
    fold_case,
    hour_label,
    nan_to_null,
    nested_field,
    parse_instant,
    pick_translation,
    round_minutes,
    socket_key,
    strip_control_chars,
    sub_session_key,
    to_id,
    to_kilo,
    wall_clock,
)

__all__ = [
    "allocate_energy",
    "blank_to_boolean",
    "day_label",
    "day_overlap",
    "duration",
    "elapsed_micros",
    "elapsed_wall_micros",
    "first_or_scalar",
    "fold_case",
    "hour_label",
    "nan_to_null",
    "nested_field",
    "parse_instant",
    "pick_translation",
    "round_minutes",
    "socket_key",
    "strip_control_chars",
    "sub_session_key",
    "to_id",
    "to_kilo",
    "wall_clock",
]
