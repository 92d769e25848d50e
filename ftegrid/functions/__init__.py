"""Column expressions shared by the operators."""

from ftegrid.functions.schedule import (
    DAY_LABELS,
    as_target_fte,
    as_target_tenant,
    day_label,
    day_number_of_label,
    iso_weekday,
    minutes_to_hours,
    run_timestamp,
    week_index,
)

__all__ = [
    "DAY_LABELS",
    "as_target_fte",
    "as_target_tenant",
    "day_label",
    "day_number_of_label",
    "iso_weekday",
    "minutes_to_hours",
    "run_timestamp",
    "week_index",
]
