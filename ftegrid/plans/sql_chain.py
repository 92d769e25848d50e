"""The daily FTE job as a chain of SQL statements over named intermediate results.

Each statement names the previous result as a table (``spark.sql`` with
DataFrame arguments), so the chain stays one lazy plan that Catalyst
optimises end to end.  The statements use the same rewrites as the DataFrame
operators: the calendar join is keyed by (week, weekday label) instead of a
range test with seven ``OR`` branches, and the band value is picked from a
sorted array of the bands (a scalar subquery, evaluated once).  Names with spaces or reserved words are quoted
with backticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ftegrid.functions.schedule import DAY_LABELS
from ftegrid.sources.tables import Tables

_LABELS = ", ".join(f"'{x}'" for x in DAY_LABELS)

EXTRACT = """
SELECT /*+ MERGE(d) */
       s.schedule_key_id, c.person_id, c.school_id, s.source_db,
       (CAST(d.out_minute AS DOUBLE) - CAST(d.in_minute AS DOUBLE)) / 60.0 AS `hours`,
       s.start_applies_to, s.end_applies_to, d.day_number, e.start_date, e.end_date, s.schedule_id,
       CAST(:run_ts AS TIMESTAMP_NTZ) AS extract_ts
FROM {schedule} s
JOIN {schedule_detail} d ON s.schedule_key_id = d.schedule_key_id AND s.source_db = d.source_db
JOIN {type_codes} t ON t.type_id = s.child_school_id AND t.source_db = s.source_db
JOIN {enrollment} e ON e.child_school_id = s.child_school_id AND e.source_db = s.source_db
JOIN {child_school} c ON c.child_school_id = s.child_school_id
JOIN {schools} sc ON sc.school_id = c.school_id
"""

EXPAND = f"""
WITH cal AS (
  SELECT cal_date, day_of_week, day_name,
         CAST(floor(datediff(cal_date, DATE '1970-01-05') / 7) AS INT) AS cal_week,
         array_position(array({_LABELS}), day_name) AS cal_day
  FROM {{day_calendar}}),
clipped AS (
  SELECT x.*,
         greatest(x.start_applies_to, (SELECT MIN(cal_date) FROM {{day_calendar}})) AS lo,
         least(x.end_applies_to, (SELECT MAX(cal_date) FROM {{day_calendar}})) AS hi
  FROM {{slots}} x
  WHERE x.start_applies_to <= x.end_applies_to AND x.day_number BETWEEN 1 AND 7),
weeks AS (
  SELECT c.*, w AS slot_week FROM clipped c
  LATERAL VIEW explode(sequence(
      CAST(floor(datediff(c.lo, DATE '1970-01-05') / 7) AS INT),
      CAST(floor(datediff(c.hi, DATE '1970-01-05') / 7) AS INT))) g AS w
  WHERE c.lo <= c.hi)
SELECT /*+ BROADCAST(cal) */ weeks.* EXCEPT (lo, hi, slot_week), cal.cal_date, cal.day_of_week, cal.day_name
FROM weeks JOIN cal ON weeks.slot_week = cal.cal_week AND weeks.day_number = cal.cal_day
 AND cal.cal_date BETWEEN weeks.start_applies_to AND weeks.end_applies_to
"""

WITH_BANDS = """
SELECT s.*,
       (SELECT array_sort(collect_list(named_struct(
                 'MinDailyHour', min_hours, 'MaxDailyHour', max_hours, 'Correspondance ETP', fte)))
        FROM {fte_bands} WHERE min_hours IS NOT NULL AND max_hours IS NOT NULL) AS `bands`
FROM {slots} s
"""

BAND = """
SELECT s.* EXCEPT (`bands`), band.`Correspondance ETP` AS fte
FROM {slots} s
LATERAL VIEW explode(filter(s.`bands`, b -> s.`hours` BETWEEN b.`MinDailyHour` AND b.`MaxDailyHour`)) t AS band
"""

FIT = """
SELECT b.* EXCEPT (fte),
       CASE WHEN fte IS NOT NULL AND NOT coalesce(CAST(try_cast(fte AS DECIMAL(3,2)) AS DOUBLE) = CAST(fte AS DOUBLE), false)
            THEN raise_error(concat('fte does not fit decimal(3,2): ', CAST(fte AS STRING)))
            ELSE try_cast(fte AS DECIMAL(3,2)) END AS fte
FROM {banded} b
"""

SHAPE = """
SELECT cal_date, day_number, source_db, person_id, school_id, fte, to_date(extract_ts) AS extract_date
FROM {dated}
"""


def daily_fte_sql(spark: SparkSession, t: Tables, run_ts: str | dt.datetime) -> DataFrame:
    """Daily FTE rows produced by the SQL chain: slots, banded slots, dated slots, target columns.

    Bands are looked up and values converted once per slot, not once per day.
    """
    ts = run_ts.strftime("%Y-%m-%d %H:%M:%S") if isinstance(run_ts, dt.datetime) else str(run_ts)
    slots = spark.sql(EXTRACT, args={"run_ts": ts}, **t.named())
    with_bands = spark.sql(WITH_BANDS, slots=slots, fte_bands=t.fte_bands)
    fitted = spark.sql(FIT, banded=spark.sql(BAND, slots=with_bands))
    return spark.sql(SHAPE, dated=spark.sql(EXPAND, slots=fitted, day_calendar=t.day_calendar))
