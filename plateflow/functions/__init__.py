"""Column helpers: cleaning of raw feed text, time arithmetic and exact rounding."""

from plateflow.functions.cleaning import (
    WHITESPACE, PLACEHOLDERS, is_placeholder, null_if_placeholder, parse_id_list,
    parse_quantity, parse_timestamp, DISTANCE_UNITS, DURATION_UNITS, QUANTITY_TYPE,
)
from plateflow.functions.timing import (
    epoch_seconds, minutes_crossed, period_number, weekday_name,
)
from plateflow.functions.numeric import truncated_mean, round_half_up_ratio

__all__ = [
    "WHITESPACE", "PLACEHOLDERS", "is_placeholder", "null_if_placeholder", "parse_id_list",
    "parse_quantity", "parse_timestamp", "DISTANCE_UNITS", "DURATION_UNITS", "QUANTITY_TYPE",
    "epoch_seconds", "minutes_crossed", "period_number", "weekday_name",
    "truncated_mean", "round_half_up_ratio",
]
