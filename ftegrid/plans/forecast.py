"""Daily FTE forecast per school for the coming weeks, from past daily totals.

A seasonal average: for each school and weekday, the mean total FTE over the
same weekday in the ``history_weeks`` weeks before the forecast start (a
week without rows counts as 0), repeated on every calendar date of the
horizon with that weekday.  Schools are closed on some weekdays and their
rolls change slowly, so this weekly profile is the staffing baseline; the
already scheduled total of each forecast date is returned beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ftegrid.functions.schedule import iso_weekday
from ftegrid.operators.sizing import broadcast_if_small
from ftegrid.plans.reports import fte_by_school_day
from ftegrid.session import stored
from ftegrid.sources.tables import Tables


def fte_forecast(
    t: Tables,
    start: str | dt.date,
    run_ts: str | dt.datetime,
    half_life_weeks: int = 8,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast FTE per (tenant, school, date) for ``horizon_days`` calendar days from ``start``."""
    first = F.lit(str(start)[:10]).cast("date")
    # Read three times below, so worked out once and stored.
    daily = stored(fte_by_school_day(t, run_ts), "school-days").withColumn("weekday", iso_weekday("cal_date"))
    # A week counts half as much as one ``half_life_weeks`` later; weeks without rows count as zero.
    fade = 0.5 ** (1 / half_life_weeks)
    weeks_ago = F.ceil(F.datediff(first, "cal_date") / 7)
    history = daily.where(F.col("cal_date") < first).withColumn("weeks_ago", weeks_ago)
    opened = history.groupBy("source_db", "school_id").agg(F.max("weeks_ago").alias("weeks"))
    weighted = F.sum(F.col("total_fte") * F.pow(F.lit(fade), F.col("weeks_ago")))
    all_weights = fade * (1 - F.pow(F.lit(fade), F.col("weeks"))) / (1 - fade)
    profile = history.join(opened, ["source_db", "school_id"]).groupBy("source_db", "school_id", "weekday", "weeks").agg(
        (weighted / all_weights).cast("decimal(18,2)").alias("forecast_fte"),
        F.count(F.lit(1)).alias("basis_weeks"),
    )
    horizon = broadcast_if_small(
        t.day_calendar.where(
            (F.col("cal_date") >= first) & (F.col("cal_date") < F.date_add(first, horizon_days))
        ).select("cal_date", iso_weekday("cal_date").alias("weekday"))
    )
    scheduled = daily.where(
        (F.col("cal_date") >= first) & (F.col("cal_date") < F.date_add(first, horizon_days))
    ).select("source_db", "school_id", "cal_date", F.col("total_fte").alias("scheduled_fte"))
    forecast = profile.drop("weeks").join(horizon, "weekday").join(
        scheduled, ["source_db", "school_id", "cal_date"], "left"
    )
    return forecast.select(
        "source_db",
        "school_id",
        "cal_date",
        "forecast_fte",
        F.col("basis_weeks").cast("int").alias("basis_weeks"),
        F.coalesce("scheduled_fte", F.lit(0).cast("decimal(18,2)")).alias("scheduled_fte"),
    )
