"""Scalar column expressions of the schedule domain.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case French weekday labels used by the day calendar, Monday (day 1)
# to Sunday (day 7).
DAY_LABELS = ("LUNDI", "MARDI", "MERCREDI", "JEUDI", "VENDREDI", "SAMEDI", "DIMANCHE")

# A Monday, used as the origin of week numbers.
_WEEK_ORIGIN = "1970-01-05"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_to_hours(in_minute: Column | str, out_minute: Column | str) -> Column:
    """Hours between an arrival and a departure given as minutes after midnight.

    Not rounded and never wrapped at midnight: an overnight slot is negative.
    NULL when either minute is NULL.
    """
    return (_col(out_minute).cast("double") - _col(in_minute).cast("double")) / F.lit(60.0)


def day_label(day_number: Column | str, labels: tuple[str, ...] = DAY_LABELS) -> Column:
    """Calendar label of a day number (1 = Monday); NULL outside 1..7."""
    return F.get(F.array(*[F.lit(x) for x in labels]), _col(day_number) - 1)


def day_number_of_label(day_name: Column | str, labels: tuple[str, ...] = DAY_LABELS) -> Column:
    """Day number (1 = Monday) of an exact calendar label; NULL for any other text."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), _col(day_name))
    return F.when(pos > 0, pos.cast("int"))


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday of a date: 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_index(d: Column | str) -> Column:
    """Number of the Monday-to-Sunday week holding a date (any fixed origin)."""
    return F.floor(F.datediff(_col(d), F.lit(_WEEK_ORIGIN).cast("date")) / 7).cast("int")


def run_timestamp(run_ts: str | dt.datetime | dt.date) -> Column:
    """The run's zone-less timestamp as a literal column (``TIMESTAMP_NTZ``)."""
    if isinstance(run_ts, dt.datetime):
        text = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(run_ts, dt.date):
        text = run_ts.isoformat() + " 00:00:00"
    else:
        text = str(run_ts)
    return F.lit(text).cast("timestamp_ntz")


def as_target_fte(fte: Column | str) -> Column:
    """FTE as ``decimal(3,2)``; a value that would be rounded or turn NULL raises."""
    value = _col(fte)
    fitted = value.try_cast("decimal(3,2)")
    exact = F.coalesce(fitted.cast("double") == value.cast("double"), F.lit(False))
    return F.when(
        value.isNotNull() & ~exact,
        F.raise_error(F.concat(F.lit("fte does not fit decimal(3,2): "), value.cast("string"))),
    ).otherwise(fitted)


def as_target_tenant(source_db: Column | str, width: int = 40) -> Column:
    """Tenant name checked against the target's ``VARCHAR(width)``; longer names raise."""
    value = _col(source_db)
    return F.when(
        # Bytes are known without reading the text, and there are never fewer of them than characters.
        (F.octet_length(value) > width) & (F.length(value) > width),
        F.raise_error(F.concat(F.lit(f"source_db longer than {width} characters: "), value)),
    ).otherwise(value)
