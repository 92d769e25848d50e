"""Reference SQL for the jobs in ``ftegrid.jobs``, written as plain, unoptimised SQL.

Each constant states what one job returns, over views named after the tables
(the default run_ts 2027-01-04 06:00:00 and parameters are inlined).  The
statements use the direct ``BETWEEN`` and ``OR`` forms the jobs rewrite, so a
test that runs them in another engine (DuckDB) checks the rewrites.
"""

RUN_TS_SQL = "TIMESTAMP '2027-01-04 06:00:00'"

LABEL_MATCH = """(
       (x.day_number = 1 AND k.day_name = 'LUNDI')
    OR (x.day_number = 2 AND k.day_name = 'MARDI')
    OR (x.day_number = 3 AND k.day_name = 'MERCREDI')
    OR (x.day_number = 4 AND k.day_name = 'JEUDI')
    OR (x.day_number = 5 AND k.day_name = 'VENDREDI')
    OR (x.day_number = 6 AND k.day_name = 'SAMEDI')
    OR (x.day_number = 7 AND k.day_name = 'DIMANCHE'))"""

def _extract_sql(run_ts: str = "2027-01-04 06:00:00", as_of: str | None = None, loads: bool = False) -> str:
    """The slots; with ``as_of`` only schedule and slot rows loaded by then; ``loads`` adds load times."""
    s_from = "schedule" if as_of is None else f"(SELECT * FROM schedule WHERE loaded_at <= TIMESTAMP '{as_of}')"
    d_from = (
        "schedule_detail" if as_of is None
        else f"(SELECT * FROM schedule_detail WHERE loaded_at <= TIMESTAMP '{as_of}')"
    )
    extra = ", s.loaded_at AS s_loaded_at, d.loaded_at AS d_loaded_at" if loads else ""
    return f"""
SELECT s.schedule_key_id, c.person_id, c.school_id, s.source_db,
       (CAST(d.out_minute AS DOUBLE) - CAST(d.in_minute AS DOUBLE)) / 60.0 AS "hours",
       s.start_applies_to, s.end_applies_to, d.day_number, e.start_date, e.end_date, s.schedule_id,
       TIMESTAMP '{run_ts}' AS extract_ts{extra}
FROM {s_from} s
JOIN {d_from} d ON s.schedule_key_id = d.schedule_key_id AND s.source_db = d.source_db
JOIN type_codes t ON t.type_id = s.child_school_id AND t.source_db = s.source_db
JOIN enrollment e ON e.child_school_id = s.child_school_id AND e.source_db = s.source_db
JOIN child_school c ON c.child_school_id = s.child_school_id
JOIN schools sc ON sc.school_id = c.school_id
"""


def _expand_sql(slots: str) -> str:
    return f"""
SELECT x.*, k.cal_date, k.day_of_week, k.day_name
FROM ({slots}) x
JOIN day_calendar k ON k.cal_date BETWEEN x.start_applies_to AND x.end_applies_to
WHERE {LABEL_MATCH}
"""


def _daily_sql(run_ts: str = "2027-01-04 06:00:00", as_of: str | None = None) -> str:
    return f"""
SELECT x.cal_date, x.day_number, x.source_db, x.person_id, x.school_id,
       CAST(b.fte AS DECIMAL(3,2)) AS fte, CAST(TIMESTAMP '{run_ts}' AS DATE) AS extract_date
FROM ({_expand_sql(_extract_sql(run_ts, as_of))}) x
JOIN fte_bands b ON x."hours" BETWEEN b.min_hours AND b.max_hours
"""


SCHEDULE_EXTRACT = _extract_sql()

WEEKLY_EXPAND = _expand_sql(SCHEDULE_EXTRACT)

BAND_JOIN = f"""
SELECT x.*, b.fte AS fte
FROM ({SCHEDULE_EXTRACT}) x
JOIN fte_bands b ON x."hours" BETWEEN b.min_hours AND b.max_hours
"""

BAND_LOOKUP = f"""
SELECT x.*, (SELECT b.fte FROM fte_bands b
             WHERE x."hours" BETWEEN b.min_hours AND b.max_hours
             ORDER BY b.min_hours, b.max_hours, b.fte LIMIT 1) AS fte
FROM ({SCHEDULE_EXTRACT}) x
"""

DAILY_FTE = _daily_sql()

DATE_RANGE_JOIN = """
SELECT s.schedule_key_id, s.source_db, s.start_applies_to, s.end_applies_to, k.cal_date
FROM schedule s JOIN day_calendar k ON k.cal_date BETWEEN s.start_applies_to AND s.end_applies_to
"""

SCHEDULE_SLOT_JOIN = """
SELECT s.schedule_key_id, s.source_db, s.schedule_id, s.child_school_id, s.start_applies_to,
       s.end_applies_to, d.detail_id, d.day_number, d.in_minute, d.out_minute
FROM schedule s
JOIN schedule_detail d ON s.schedule_key_id = d.schedule_key_id AND s.source_db = d.source_db
"""

WEEKDAY_FILTER = f"""
SELECT x.detail_id, x.schedule_key_id, x.source_db, x.day_number, k.cal_date, k.day_name
FROM ({SCHEDULE_SLOT_JOIN}) x
JOIN day_calendar k ON k.cal_date BETWEEN x.start_applies_to AND x.end_applies_to
WHERE {LABEL_MATCH}
"""

MINUTES_TO_HOURS = """
SELECT detail_id, schedule_key_id, source_db, day_number, in_minute, out_minute,
       (CAST(out_minute AS DOUBLE) - CAST(in_minute AS DOUBLE)) / 60.0 AS "hours"
FROM schedule_detail
"""

SCHOOL_CHILD_JOIN = """
SELECT s.school_id, s.code, s.school_name, s.source_db, c.child_school_id, c.person_id
FROM schools s JOIN child_school c ON s.school_id = c.school_id
"""

TYPE_FILTER_JOIN = """
SELECT s.schedule_key_id, s.schedule_id, s.child_school_id, s.source_db, s.start_applies_to,
       s.end_applies_to, s.loaded_at
FROM schedule s JOIN type_codes t ON t.type_id = s.child_school_id AND t.source_db = s.source_db
"""

FTE_BY_SCHOOL_DAY = f"""
SELECT source_db, school_id, cal_date, CAST(SUM(fte) AS DECIMAL(18,2)) AS total_fte,
       COUNT(*) AS "rows", COUNT(DISTINCT person_id) AS persons
FROM ({DAILY_FTE}) d GROUP BY source_db, school_id, cal_date
"""

FTE_BY_TENANT_MONTH = f"""
SELECT source_db, CAST(date_trunc('month', cal_date) AS DATE) AS "month",
       CAST(SUM(fte) AS DECIMAL(18,2)) AS total_fte, COUNT(DISTINCT cal_date) AS "days",
       COUNT(DISTINCT person_id) AS persons,
       CAST(SUM(fte) AS DOUBLE) / COUNT(DISTINCT cal_date) AS avg_daily_fte
FROM ({DAILY_FTE}) d GROUP BY 1, 2
"""

MONTHLY_FTE_PER_CHILD = f"""
SELECT person_id, school_id, CAST(date_trunc('month', cal_date) AS DATE) AS "month",
       CAST(SUM(fte) AS DECIMAL(18,2)) AS total_fte, COUNT(DISTINCT cal_date) AS "days", COUNT(*) AS "rows"
FROM ({DAILY_FTE}) d GROUP BY 1, 2, 3
"""

WEEKLY_HOURS_PER_CHILD = f"""
SELECT person_id, CAST(cal_date - CAST(isodow(cal_date) - 1 AS INTEGER) AS DATE) AS week_start,
       SUM("hours") AS "hours", COUNT(*) AS slots, COUNT(DISTINCT cal_date) AS "days"
FROM ({WEEKLY_EXPAND}) d GROUP BY 1, 2
"""

TOP_SCHOOLS_BY_FTE = f"""
SELECT source_db, CAST(rn AS INTEGER) AS "rank", school_id, total_fte FROM (
  SELECT source_db, school_id, total_fte,
         row_number() OVER (PARTITION BY source_db ORDER BY total_fte DESC, school_id ASC) AS rn
  FROM (SELECT source_db, school_id, CAST(SUM(fte) AS DECIMAL(18,2)) AS total_fte
        FROM ({DAILY_FTE}) d WHERE school_id IS NOT NULL GROUP BY 1, 2) t) r
WHERE rn <= 5
"""

FTE_ROLLING_7D = f"""
WITH t AS ({FTE_BY_SCHOOL_DAY})
SELECT a.source_db, a.school_id, a.cal_date, CAST(SUM(b.total_fte) AS DECIMAL(18,2)) AS rolling_fte,
       CAST(COUNT(*) AS INTEGER) AS active_days
FROM t a JOIN t b ON a.source_db = b.source_db AND a.school_id IS NOT DISTINCT FROM b.school_id
 AND b.cal_date BETWEEN a.cal_date - 6 AND a.cal_date
GROUP BY 1, 2, 3
"""

SCHOOL_PEAK_DAY = f"""
WITH t AS ({FTE_BY_SCHOOL_DAY})
SELECT source_db, school_id, peak_date, peak_fte, mean_fte FROM (
  SELECT source_db, school_id, cal_date AS peak_date, total_fte AS peak_fte,
         AVG(CAST(total_fte AS DOUBLE)) OVER (PARTITION BY source_db, school_id) AS mean_fte,
         row_number() OVER (PARTITION BY source_db, school_id ORDER BY total_fte DESC, cal_date ASC) AS rn
  FROM t WHERE school_id IS NOT NULL) r
WHERE rn = 1
"""

WEEKDAY_MIX = """
SELECT source_db, day_number, COUNT(*) AS slots,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY source_db) AS share
FROM schedule_detail WHERE day_number BETWEEN 1 AND 7 GROUP BY 1, 2
"""

TENANT_PROFILE = """
WITH u AS (
  SELECT source_db, 'schools' AS t FROM schools UNION ALL
  SELECT source_db, 'schedules' FROM schedule UNION ALL
  SELECT source_db, 'slots' FROM schedule_detail UNION ALL
  SELECT source_db, 'types' FROM type_codes UNION ALL
  SELECT source_db, 'enrollments' FROM enrollment)
SELECT source_db,
       COUNT(*) FILTER (WHERE t = 'schools') AS schools,
       COUNT(*) FILTER (WHERE t = 'schedules') AS schedules,
       COUNT(*) FILTER (WHERE t = 'slots') AS slots,
       COUNT(*) FILTER (WHERE t = 'types') AS types,
       COUNT(*) FILTER (WHERE t = 'enrollments') AS enrollments,
       CAST(COUNT(*) FILTER (WHERE t = 'slots') AS DOUBLE)
         / (SELECT COUNT(*) FROM schedule_detail WHERE source_db IS NOT NULL) AS detail_share
FROM u WHERE source_db IS NOT NULL GROUP BY source_db
"""

SCHEDULE_CURRENT = """
SELECT schedule_key_id, source_db, schedule_id, child_school_id, start_applies_to, end_applies_to, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY schedule_key_id, source_db
        ORDER BY loaded_at DESC, end_applies_to DESC NULLS FIRST, start_applies_to DESC NULLS LAST,
                 schedule_id DESC, child_school_id DESC) AS rn FROM schedule) s
WHERE rn = 1
"""

DETAIL_CURRENT = """
SELECT detail_id, schedule_key_id, source_db, day_number, in_minute, out_minute, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY detail_id
        ORDER BY loaded_at DESC, out_minute DESC NULLS LAST, in_minute DESC NULLS LAST, day_number DESC,
                 schedule_key_id DESC, source_db DESC) AS rn FROM schedule_detail) d
WHERE rn = 1
"""

SCHEDULE_CHANGE_FEED = """
WITH o AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(schedule_id) OVER w AS p_sid, lag(child_school_id) OVER w AS p_cid,
    lag(start_applies_to) OVER w AS p_start, lag(end_applies_to) OVER w AS p_end
  FROM schedule
  WINDOW w AS (PARTITION BY schedule_key_id, source_db
               ORDER BY loaded_at, end_applies_to ASC NULLS LAST, start_applies_to ASC NULLS FIRST,
                        schedule_id, child_school_id))
SELECT CASE WHEN rn = 1 THEN 'insert' ELSE 'update' END AS op,
       schedule_key_id, source_db, schedule_id, child_school_id, start_applies_to, end_applies_to, loaded_at,
       CASE WHEN rn = 1 THEN NULL ELSE p_end END AS prev_end_applies_to
FROM o
WHERE rn = 1 OR schedule_id IS DISTINCT FROM p_sid OR child_school_id IS DISTINCT FROM p_cid
   OR start_applies_to IS DISTINCT FROM p_start OR end_applies_to IS DISTINCT FROM p_end
"""

SCHEDULE_VERSION_CHAIN = f"""
SELECT schedule_id, source_db, schedule_key_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       lag(schedule_key_id) OVER w AS prev_key,
       CAST(start_applies_to - lag(end_applies_to) OVER w - 1 AS INTEGER) AS gap_days
FROM ({SCHEDULE_CURRENT}) c
WINDOW w AS (PARTITION BY schedule_id, source_db ORDER BY start_applies_to ASC NULLS FIRST, schedule_key_id)
"""

VALID_CURRENT = f"""
SELECT * FROM ({SCHEDULE_CURRENT}) c
WHERE start_applies_to IS NOT NULL AND end_applies_to IS NOT NULL AND start_applies_to <= end_applies_to
"""

OVERLAPPING_VERSIONS = f"""
WITH v AS ({VALID_CURRENT})
SELECT a.source_db, a.child_school_id, a.schedule_key_id AS key_a, b.schedule_key_id AS key_b,
       greatest(a.start_applies_to, b.start_applies_to) AS overlap_start,
       least(a.end_applies_to, b.end_applies_to) AS overlap_end,
       CAST(least(a.end_applies_to, b.end_applies_to) - greatest(a.start_applies_to, b.start_applies_to) + 1
            AS INTEGER) AS "days"
FROM v a JOIN v b ON a.child_school_id = b.child_school_id AND a.source_db = b.source_db
 AND a.schedule_key_id < b.schedule_key_id
 AND a.start_applies_to <= b.end_applies_to AND b.start_applies_to <= a.end_applies_to
"""

EFFECTIVE_SCHEDULE_DAY = f"""
WITH v AS ({VALID_CURRENT})
SELECT child_school_id, source_db, cal_date,
       arg_max(schedule_key_id, struct_pack(s := start_applies_to, k := schedule_key_id)) AS schedule_key_id,
       CAST(COUNT(*) AS INTEGER) AS versions
FROM v JOIN day_calendar k ON k.cal_date BETWEEN v.start_applies_to AND v.end_applies_to
GROUP BY 1, 2, 3
"""

INTERVAL_COALESCE = f"""
WITH v AS ({VALID_CURRENT}),
f AS (
  SELECT *, CASE WHEN max(end_applies_to) OVER (PARTITION BY child_school_id, source_db
                        ORDER BY start_applies_to, end_applies_to, schedule_key_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= start_applies_to
            THEN 0 ELSE 1 END AS new_period
  FROM v),
g AS (
  SELECT *, SUM(new_period) OVER (PARTITION BY child_school_id, source_db
              ORDER BY start_applies_to, end_applies_to, schedule_key_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM f)
SELECT child_school_id, source_db, MIN(start_applies_to) AS period_start, MAX(end_applies_to) AS period_end,
       COUNT(*) AS versions
FROM g GROUP BY child_school_id, source_db, period
"""

ENROLLMENT_COVERAGE_GAPS = f"""
WITH v AS ({VALID_CURRENT}),
d AS (SELECT DISTINCT v.child_school_id, v.source_db, k.cal_date
      FROM v JOIN day_calendar k ON k.cal_date BETWEEN v.start_applies_to AND v.end_applies_to)
SELECT child_school_id, source_db, COUNT(*) AS uncovered_days, MIN(cal_date) AS first_uncovered,
       MAX(cal_date) AS last_uncovered
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM enrollment e WHERE e.child_school_id = d.child_school_id AND e.source_db = d.source_db
   AND e.start_date <= d.cal_date AND (e.end_date IS NULL OR d.cal_date <= e.end_date))
GROUP BY 1, 2
"""

SLOT_CONFLICTS = f"""
WITH c AS (SELECT * FROM ({DETAIL_CURRENT}) x
           WHERE in_minute IS NOT NULL AND out_minute IS NOT NULL AND in_minute < out_minute
             AND day_number BETWEEN 1 AND 7)
SELECT a.schedule_key_id, a.source_db, a.day_number, a.detail_id AS detail_a, b.detail_id AS detail_b,
       CAST(least(a.out_minute, b.out_minute) - greatest(a.in_minute, b.in_minute) AS INTEGER) AS overlap_minutes
FROM c a JOIN c b ON a.schedule_key_id = b.schedule_key_id AND a.source_db = b.source_db
 AND a.day_number = b.day_number AND a.detail_id < b.detail_id
 AND a.in_minute < b.out_minute AND b.in_minute < a.out_minute
"""

DETAIL_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE
      WHEN day_number IS NULL OR day_number NOT BETWEEN 1 AND 7 THEN 'bad_day'
      WHEN in_minute IS NULL OR out_minute IS NULL THEN 'missing_time'
      WHEN in_minute NOT BETWEEN 0 AND 1440 OR out_minute NOT BETWEEN 0 AND 1440 THEN 'time_out_of_range'
      WHEN out_minute <= in_minute THEN 'not_after_arrival' END AS reason
  FROM schedule_detail) d
WHERE reason IS NOT NULL
"""

SCHEDULE_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE
      WHEN start_applies_to IS NULL THEN 'missing_start'
      WHEN end_applies_to IS NULL THEN 'missing_end'
      WHEN end_applies_to < start_applies_to THEN 'reversed' END AS reason
  FROM schedule) s
WHERE reason IS NOT NULL
"""

ORPHAN_DETAILS = """
SELECT d.detail_id, d.schedule_key_id, d.source_db, d.day_number, d.loaded_at,
       CASE WHEN EXISTS (SELECT 1 FROM schedule s WHERE s.schedule_key_id = d.schedule_key_id)
            THEN 'tenant_mismatch' ELSE 'unknown_key' END AS reason
FROM schedule_detail d
WHERE NOT EXISTS (SELECT 1 FROM schedule s
                  WHERE s.schedule_key_id = d.schedule_key_id AND s.source_db = d.source_db)
"""

CHILDREN_WITHOUT_TYPE = """
SELECT child_school_id, source_db, COUNT(*) AS schedules, MIN(start_applies_to) AS first_start
FROM schedule s
WHERE NOT EXISTS (SELECT 1 FROM type_codes t WHERE t.type_id = s.child_school_id AND t.source_db = s.source_db)
GROUP BY 1, 2
"""

FAN_OUT_REPORT = """
WITH p AS (SELECT DISTINCT child_school_id, source_db FROM schedule),
c AS (
  SELECT p.child_school_id, p.source_db,
    (SELECT COUNT(*) FROM type_codes t WHERE t.type_id = p.child_school_id AND t.source_db = p.source_db)
      AS type_rows,
    (SELECT COUNT(*) FROM enrollment e WHERE e.child_school_id = p.child_school_id
       AND e.source_db = p.source_db) AS enrollment_rows,
    (SELECT COUNT(*) FROM child_school cs JOIN schools sc ON sc.school_id = cs.school_id
      WHERE cs.child_school_id = p.child_school_id) AS school_rows
  FROM p)
SELECT child_school_id, source_db, type_rows, enrollment_rows, school_rows,
       type_rows * enrollment_rows * school_rows AS factor
FROM c WHERE type_rows * enrollment_rows * school_rows > 1
"""

TENANT_SPELLING_VARIANTS = """
WITH u AS (
  SELECT source_db, 'schools' AS t FROM schools UNION ALL
  SELECT source_db, 'schedule' FROM schedule UNION ALL
  SELECT source_db, 'schedule_detail' FROM schedule_detail UNION ALL
  SELECT source_db, 'type_codes' FROM type_codes UNION ALL
  SELECT source_db, 'enrollment' FROM enrollment),
s AS (SELECT upper(trim(source_db)) AS canonical, source_db AS spelling, COUNT(*) AS "rows",
             list_sort(list(DISTINCT t)) AS tables
      FROM u WHERE source_db IS NOT NULL GROUP BY source_db)
SELECT canonical, spelling, "rows", tables FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING COUNT(*) >= 2)
"""

SCHOOL_ID_COLLISIONS = """
SELECT school_id, COUNT(DISTINCT source_db) AS tenants,
       list_sort(list(DISTINCT source_db) FILTER (WHERE source_db IS NOT NULL)) AS source_dbs,
       list_sort(list(DISTINCT school_name) FILTER (WHERE school_name IS NOT NULL)) AS names
FROM schools WHERE school_id IS NOT NULL GROUP BY school_id HAVING COUNT(DISTINCT source_db) >= 2
"""

LATE_ROWS_REPORT = """
SELECT schedule_key_id, source_db, start_applies_to, loaded_at,
       CAST(CAST(loaded_at AS DATE) - start_applies_to AS INTEGER) AS days_late
FROM schedule WHERE start_applies_to IS NOT NULL AND start_applies_to < CAST(loaded_at AS DATE)
"""

UNBANDED_HOURS = """
WITH h AS (SELECT (CAST(out_minute AS DOUBLE) - CAST(in_minute AS DOUBLE)) / 60.0 AS hv FROM schedule_detail),
v AS (SELECT hv, COUNT(*) AS slots FROM h GROUP BY hv)
SELECT hv AS "hours",
       (SELECT COUNT(*) FROM fte_bands b WHERE v.hv BETWEEN b.min_hours AND b.max_hours) AS bands,
       slots
FROM v
WHERE (SELECT COUNT(*) FROM fte_bands b WHERE v.hv BETWEEN b.min_hours AND b.max_hours) <> 1
"""

CALENDAR_CHECK = """
WITH b AS (SELECT MIN(cal_date) AS lo, MAX(cal_date) AS hi FROM day_calendar),
g AS (SELECT CAST(d AS DATE) AS cal_date FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP),
      INTERVAL 1 DAY) t(d))
SELECT cal_date, 'missing' AS issue FROM g WHERE cal_date NOT IN (SELECT cal_date FROM day_calendar)
UNION
SELECT cal_date, 'day_of_week' FROM day_calendar WHERE day_of_week IS DISTINCT FROM isodow(cal_date)
UNION
SELECT cal_date, 'day_name' FROM day_calendar
WHERE day_name IS DISTINCT FROM
      ['LUNDI', 'MARDI', 'MERCREDI', 'JEUDI', 'VENDREDI', 'SAMEDI', 'DIMANCHE'][isodow(cal_date)]
UNION
SELECT cal_date, 'repeated' FROM day_calendar GROUP BY cal_date HAVING COUNT(*) > 1
"""

BAND_COVERAGE = """
WITH b AS (SELECT *, row_number() OVER (ORDER BY min_hours, max_hours, fte) AS rn FROM fte_bands
           WHERE min_hours IS NOT NULL AND max_hours IS NOT NULL)
SELECT CASE WHEN y.min_hours > x.max_hours THEN 'gap' WHEN y.min_hours = x.max_hours THEN 'shared_bound'
            ELSE 'overlap' END AS kind,
       x.max_hours AS from_hours, y.min_hours AS to_hours, x.fte AS fte_a, y.fte AS fte_b
FROM b x JOIN b y ON y.rn = x.rn + 1
UNION ALL
SELECT 'reversed', min_hours, max_hours, fte, fte FROM b WHERE min_hours > max_hours
"""

PERSON_SCHOOL_MOVES = """
SELECT person_id, COUNT(DISTINCT child_school_id) AS child_ids,
       list_sort(list(DISTINCT school_id) FILTER (WHERE school_id IS NOT NULL)) AS school_ids,
       MIN(created_at) AS first_created, MAX(created_at) AS last_created
FROM child_school GROUP BY person_id HAVING COUNT(DISTINCT child_school_id) >= 2
"""

CAST_ALL_COLUMNS = """
SELECT CAST(detail_id AS DOUBLE) AS detail_id, CAST(schedule_key_id AS DOUBLE) AS schedule_key_id,
       CAST(day_number AS DOUBLE) AS day_number, CAST(in_minute AS DOUBLE) AS in_minute,
       CAST(out_minute AS DOUBLE) AS out_minute
FROM schedule_detail
"""

VALUE_AT = """
SELECT out_minute AS "value" FROM schedule_detail
ORDER BY detail_id NULLS FIRST, schedule_key_id NULLS FIRST, source_db NULLS FIRST, day_number NULLS FIRST,
         in_minute NULLS FIRST, out_minute NULLS FIRST, loaded_at NULLS FIRST
LIMIT 1 OFFSET 100
"""

STORED_OTHER_DATES = "SELECT * FROM fte_snapshots WHERE extract_date <> DATE '2027-01-04'"

DAILY_FTE_LOAD = f"{STORED_OTHER_DATES} UNION ALL {DAILY_FTE}"

DAILY_FTE_RERUN = DAILY_FTE_LOAD

DAILY_FTE_AS_OF = _daily_sql("2026-06-30 23:59:59", "2026-06-30 23:59:59")

DAILY_FTE_BACKFILL = (
    "SELECT * FROM fte_snapshots WHERE extract_date NOT IN "
    "(DATE '2026-12-28', DATE '2027-01-01', DATE '2027-01-02', DATE '2027-01-03')"
    + "".join(
        f" UNION ALL {_daily_sql(f'{d} 06:00:00', f'{d} 06:00:00')}"
        for d in ("2026-12-28", "2027-01-01", "2027-01-02", "2027-01-03")
    )
)

BATCH_APPEND = f"SELECT * FROM fte_snapshots UNION ALL {DAILY_FTE}"

INSERT_SELECT = BATCH_APPEND

CREATE_TYPED_TABLE = DAILY_FTE

CREATE_FROM_FRAME = DAILY_FTE

FTE_INCREMENTAL_REFRESH = DAILY_FTE

DELETE_WHERE = "SELECT * FROM fte_snapshots WHERE NOT coalesce(extract_date = DATE '2027-01-04', false)"

REPLACE_SNAPSHOT = f"""
{STORED_OTHER_DATES}
UNION ALL
SELECT cal_date, day_number, source_db, person_id, school_id, fte, DATE '2027-01-04'
FROM fte_snapshots WHERE extract_date = DATE '2027-01-03'
"""

TARGET_RESTORE = f"SELECT * FROM ({REPLACE_SNAPSHOT}) WHERE extract_date <> DATE '2027-01-03'"

SNAPSHOT_RETENTION = """
SELECT * FROM fte_snapshots WHERE extract_date IN
  (SELECT DISTINCT extract_date FROM fte_snapshots ORDER BY extract_date DESC LIMIT 3)
"""

SNAPSHOT_TREND = """
SELECT extract_date, COUNT(*) AS "rows", CAST(SUM(fte) AS DECIMAL(18,2)) AS total_fte,
       COUNT(DISTINCT person_id) AS persons, COUNT(DISTINCT cal_date) AS "days",
       MIN(cal_date) AS first_day, MAX(cal_date) AS last_day
FROM fte_snapshots GROUP BY extract_date
"""

SNAPSHOT_DIFF = """
SELECT CASE WHEN SUM(d) > 0 THEN 'added' ELSE 'removed' END AS change,
       cal_date, day_number, source_db, person_id, school_id, fte, CAST(abs(SUM(d)) AS BIGINT) AS n
FROM (SELECT *, CASE WHEN extract_date = DATE '2027-01-04' THEN 1 ELSE -1 END AS d FROM fte_snapshots
      WHERE extract_date IN (DATE '2027-01-03', DATE '2027-01-04')) t
GROUP BY cal_date, day_number, source_db, person_id, school_id, fte
HAVING SUM(d) <> 0
"""

VERIFY_LOAD = f"""
SELECT CASE WHEN SUM(d) > 0 THEN 'missing' ELSE 'extra' END AS side,
       cal_date, day_number, source_db, person_id, school_id, fte, extract_date, CAST(abs(SUM(d)) AS BIGINT) AS n
FROM (SELECT *, 1 AS d FROM ({DAILY_FTE}) e
      UNION ALL
      SELECT *, -1 AS d FROM fte_snapshots WHERE extract_date = DATE '2027-01-04') t
GROUP BY cal_date, day_number, source_db, person_id, school_id, fte, extract_date
HAVING SUM(d) <> 0
"""

FTE_LATE_ARRIVALS = f"""
WITH r AS (
  SELECT x.cal_date, x.source_db, CAST(b.fte AS DECIMAL(3,2)) AS fte,
         NOT (x.s_loaded_at < CAST(x.cal_date + 8 AS TIMESTAMP)
              AND x.d_loaded_at < CAST(x.cal_date + 8 AS TIMESTAMP)) AS late
  FROM ({_expand_sql(_extract_sql(loads=True))}) x
  JOIN fte_bands b ON x."hours" BETWEEN b.min_hours AND b.max_hours)
SELECT cal_date, source_db,
       CAST(coalesce(SUM(fte) FILTER (WHERE NOT late), 0) AS DECIMAL(18,2)) AS fte_on_time,
       CAST(coalesce(SUM(fte) FILTER (WHERE late), 0) AS DECIMAL(18,2)) AS fte_late,
       COUNT(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY cal_date, source_db
"""

SQL_OVER_FRAMES = DAILY_FTE

SLOT_CSV_EXPORT = SCHEDULE_EXTRACT

STAGING_UPSERT = SCHEDULE_CURRENT

# Columns of every checked table, in table order.
TABLE_COLUMNS = {
    "schools": ["school_id", "code", "school_name", "source_db"],
    "child_school": ["child_school_id", "person_id", "school_id", "created_at"],
    "schedule": ["schedule_key_id", "schedule_id", "child_school_id", "source_db", "start_applies_to",
                 "end_applies_to", "loaded_at"],
    "schedule_detail": ["detail_id", "schedule_key_id", "source_db", "day_number", "in_minute", "out_minute",
                        "loaded_at"],
    "type_codes": ["type_id", "source_db", "type_name"],
    "enrollment": ["child_school_id", "source_db", "start_date", "end_date"],
    "day_calendar": ["cal_date", "day_of_week", "day_name"],
    "fte_bands": ["min_hours", "max_hours", "fte"],
    "fte_snapshots": ["cal_date", "day_number", "source_db", "person_id", "school_id", "fte", "extract_date"],
}

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS \"rows\", "
    f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cs in TABLE_COLUMNS.items()
    for c in cs
)

STAGING_DUPLICATES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(SUM(n), 0) AS BIGINT) AS \"rows\", COUNT(*) AS distinct_rows, "
    f"CAST(coalesce(SUM(n), 0) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(coalesce(MAX(n), 0) AS BIGINT) AS max_copies "
    f"FROM (SELECT {', '.join(cs)}, COUNT(*) AS n FROM {t} GROUP BY {', '.join(cs)}) g"
    for t, cs in TABLE_COLUMNS.items()
)

IS_EMPTY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, NOT EXISTS (SELECT 1 FROM {t}) AS is_empty" for t in TABLE_COLUMNS
)

FTE_BY_TYPE_MONTH = """
WITH slots AS (
  SELECT s.source_db, t.type_name, c.person_id,
         (CAST(d.out_minute AS DOUBLE) - CAST(d.in_minute AS DOUBLE)) / 60.0 AS h,
         s.start_applies_to, s.end_applies_to, d.day_number
  FROM schedule s
  JOIN schedule_detail d ON s.schedule_key_id = d.schedule_key_id AND s.source_db = d.source_db
  JOIN type_codes t ON t.type_id = s.child_school_id AND t.source_db = s.source_db
  JOIN enrollment e ON e.child_school_id = s.child_school_id AND e.source_db = s.source_db
  JOIN child_school c ON c.child_school_id = s.child_school_id
  JOIN schools sc ON sc.school_id = c.school_id),
x AS (
  SELECT slots.*, k.cal_date FROM slots
  JOIN day_calendar k ON k.cal_date BETWEEN slots.start_applies_to AND slots.end_applies_to
  WHERE (slots.day_number = 1 AND k.day_name = 'LUNDI') OR (slots.day_number = 2 AND k.day_name = 'MARDI')
     OR (slots.day_number = 3 AND k.day_name = 'MERCREDI') OR (slots.day_number = 4 AND k.day_name = 'JEUDI')
     OR (slots.day_number = 5 AND k.day_name = 'VENDREDI') OR (slots.day_number = 6 AND k.day_name = 'SAMEDI')
     OR (slots.day_number = 7 AND k.day_name = 'DIMANCHE'))
SELECT x.source_db, x.type_name, CAST(date_trunc('month', x.cal_date) AS DATE) AS "month",
       CAST(SUM(CAST(b.fte AS DECIMAL(3,2))) AS DECIMAL(18,2)) AS total_fte, COUNT(*) AS "rows",
       COUNT(DISTINCT x.person_id) AS persons
FROM x JOIN fte_bands b ON x.h BETWEEN b.min_hours AND b.max_hours
GROUP BY 1, 2, 3
"""

# The slots that count on each date of each child: the version in force, its current
# slots of that weekday, one spelling per tenant.
PLANNED_DAYS = f"""
WITH s AS (SELECT * REPLACE (upper(trim(source_db)) AS source_db) FROM schedule),
versions AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY schedule_key_id, source_db ORDER BY loaded_at DESC,
    end_applies_to DESC NULLS FIRST, start_applies_to DESC NULLS LAST, schedule_id DESC, child_school_id DESC) = 1
),
slots AS (
  SELECT * REPLACE (upper(trim(source_db)) AS source_db) FROM schedule_detail
  QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY loaded_at DESC, out_minute DESC NULLS LAST,
    in_minute DESC NULLS LAST, day_number DESC, schedule_key_id DESC, upper(trim(source_db)) DESC) = 1
),
in_force AS (
  SELECT v.child_school_id, v.source_db, c.cal_date, c.day_name, v.schedule_key_id
  FROM versions v JOIN day_calendar c ON c.cal_date BETWEEN v.start_applies_to AND v.end_applies_to
  QUALIFY row_number() OVER (PARTITION BY v.child_school_id, v.source_db, c.cal_date
    ORDER BY v.start_applies_to DESC, v.schedule_key_id DESC) = 1
)
SELECT DISTINCT k.source_db, k.child_school_id, k.cal_date, p.person_id, p.school_id, x.in_minute, x.out_minute
FROM in_force k
JOIN slots x ON x.schedule_key_id = k.schedule_key_id AND x.source_db = k.source_db AND {LABEL_MATCH}
JOIN child_school p ON p.child_school_id = k.child_school_id
WHERE 0 <= x.in_minute AND x.in_minute < x.out_minute AND x.out_minute <= 1440
  AND EXISTS (FROM schools s WHERE s.school_id = p.school_id)
  AND EXISTS (FROM type_codes t WHERE t.type_id = k.child_school_id AND upper(trim(t.source_db)) = k.source_db)
  AND EXISTS (FROM enrollment e WHERE e.child_school_id = k.child_school_id AND upper(trim(e.source_db)) = k.source_db)
"""

CHILD_DAY_FTE = f"""
WITH p AS ({PLANNED_DAYS}),
r AS (
  SELECT *, max(out_minute) OVER (PARTITION BY source_db, child_school_id, cal_date ORDER BY in_minute, out_minute
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p
),
h AS (
  SELECT source_db, child_school_id, cal_date, person_id, school_id,
    CAST(sum(greatest(0, out_minute - greatest(in_minute, coalesce(reach, 0)))) AS DOUBLE) / 60 AS hours
  FROM r GROUP BY source_db, child_school_id, cal_date, person_id, school_id
),
v AS (
  SELECT d.hours, CAST(b.fte AS DECIMAL(3,2)) AS fte
  FROM (SELECT DISTINCT hours FROM h) d JOIN fte_bands b ON d.hours BETWEEN b.min_hours AND b.max_hours
  QUALIFY row_number() OVER (PARTITION BY d.hours ORDER BY b.min_hours, b.max_hours, b.fte) = 1
)
SELECT h.*, v.fte FROM h LEFT JOIN v USING (hours)
"""

# Every month twice: from the rows loaded before its claim, and from all rows.  A row counts
# if no later one of its key was loaded in time.
FUNDING_CLAIM_ADJUSTMENTS = f"""
WITH states AS (
  SELECT DISTINCT CAST(date_trunc('month', cal_date) AS DATE) AS month, last_day(cal_date) AS month_end, state,
    CASE state WHEN 'claimed' THEN date_trunc('month', cal_date) + INTERVAL 1 MONTH ELSE TIMESTAMP '9999-01-01' END AS until
  FROM day_calendar, (VALUES ('claimed'), ('actual')) x(state)
),
s AS (
  SELECT * REPLACE (upper(trim(source_db)) AS source_db), row_number() OVER (PARTITION BY schedule_key_id, upper(trim(source_db))
    ORDER BY loaded_at, end_applies_to NULLS LAST, start_applies_to NULLS FIRST, schedule_id, child_school_id) AS n FROM schedule
),
d AS (
  SELECT * REPLACE (upper(trim(source_db)) AS source_db), row_number() OVER (PARTITION BY detail_id ORDER BY loaded_at,
    out_minute NULLS FIRST, in_minute NULLS FIRST, day_number, schedule_key_id, upper(trim(source_db))) AS n FROM schedule_detail
),
v AS (
  SELECT m.*, s.* FROM states m JOIN s ON s.loaded_at < m.until AND s.start_applies_to <= m.month_end AND s.end_applies_to >= m.month
  WHERE s.start_applies_to <= s.end_applies_to AND NOT EXISTS (FROM s l WHERE l.schedule_key_id = s.schedule_key_id
    AND l.source_db = s.source_db AND l.n > s.n AND l.loaded_at < m.until)
),
k AS (
  SELECT v.*, c.cal_date, c.day_name FROM v JOIN day_calendar c ON c.cal_date BETWEEN greatest(v.month, v.start_applies_to)
    AND least(v.month_end, v.end_applies_to)
  QUALIFY row_number() OVER (PARTITION BY state, child_school_id, source_db, cal_date ORDER BY start_applies_to DESC, schedule_key_id DESC) = 1
),
x AS (
  SELECT u.*, d.day_number, d.in_minute, d.out_minute FROM (SELECT DISTINCT month, state, until, schedule_key_id, source_db FROM k) u
  JOIN d ON d.schedule_key_id = u.schedule_key_id AND d.source_db = u.source_db AND d.loaded_at < u.until
  WHERE 0 <= d.in_minute AND d.in_minute < d.out_minute AND d.out_minute <= 1440
    AND NOT EXISTS (FROM d l WHERE l.detail_id = d.detail_id AND l.n > d.n AND l.loaded_at < u.until)
),
r AS (
  SELECT *, max(out_minute) OVER (PARTITION BY month, state, schedule_key_id, source_db, day_number ORDER BY in_minute, out_minute
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM x
),
h AS (
  SELECT month, state, schedule_key_id, source_db, day_number,
    CAST(sum(greatest(0, out_minute - greatest(in_minute, coalesce(reach, 0)))) AS DOUBLE) / 60 AS hours
  FROM r GROUP BY month, state, schedule_key_id, source_db, day_number
),
f AS (
  SELECT hours, CAST(b.fte AS DECIMAL(3,2)) AS fte
  FROM (SELECT DISTINCT hours FROM h) JOIN fte_bands b ON hours BETWEEN b.min_hours AND b.max_hours
  QUALIFY row_number() OVER (PARTITION BY hours ORDER BY b.min_hours, b.max_hours, b.fte) = 1
),
sums AS (
  SELECT k.source_db, k.child_school_id, k.month, CAST(coalesce(sum(fte) FILTER (k.state = 'claimed'), 0) AS DECIMAL(18,2)) AS claimed_fte,
    CAST(coalesce(sum(fte) FILTER (k.state = 'actual'), 0) AS DECIMAL(18,2)) AS actual_fte
  FROM k JOIN h x USING (month, state, schedule_key_id, source_db) JOIN f USING (hours) WHERE {LABEL_MATCH}
    AND EXISTS (FROM child_school p JOIN schools USING (school_id) WHERE p.child_school_id = k.child_school_id)
    AND EXISTS (FROM type_codes t WHERE t.type_id = k.child_school_id AND upper(trim(t.source_db)) = k.source_db)
    AND EXISTS (FROM enrollment e WHERE e.child_school_id = k.child_school_id AND upper(trim(e.source_db)) = k.source_db)
  GROUP BY k.source_db, k.child_school_id, k.month
)
SELECT *, CAST(actual_fte - claimed_fte AS DECIMAL(18,2)) AS adjustment FROM sums WHERE actual_fte <> claimed_fte
"""

# Between two neighbouring arrival or departure minutes the persons present don't change.
SCHOOL_PEAK_PRESENCE = f"""
WITH p AS MATERIALIZED ({PLANNED_DAYS}),
edges AS (
  SELECT source_db, school_id, cal_date, in_minute AS minute FROM p
  UNION SELECT source_db, school_id, cal_date, out_minute FROM p
),
spans AS (SELECT *, lead(minute) OVER (PARTITION BY source_db, school_id, cal_date ORDER BY minute) AS until FROM edges),
n AS (
  SELECT s.source_db, s.school_id, s.cal_date, s.minute, any_value(s.until) AS until, count(DISTINCT p.person_id) AS n
  FROM spans s JOIN p ON p.source_db = s.source_db AND p.school_id = s.school_id AND p.cal_date = s.cal_date
    AND p.in_minute <= s.minute AND s.minute < p.out_minute
  GROUP BY s.source_db, s.school_id, s.cal_date, s.minute
),
top AS (SELECT * FROM n QUALIFY n = max(n) OVER (PARTITION BY source_db, school_id, cal_date)),
all_persons AS (
  SELECT source_db, school_id, cal_date, count(DISTINCT person_id) AS persons FROM p GROUP BY source_db, school_id, cal_date
)
SELECT source_db, school_id, cal_date, any_value(persons) AS persons, max(n) AS peak_persons,
  CAST(min(minute) AS INTEGER) AS peak_start, CAST(sum(until - minute) AS INTEGER) AS peak_minutes
FROM top JOIN all_persons USING (source_db, school_id, cal_date) GROUP BY source_db, school_id, cal_date
"""

SCHOOL_CAPACITY_REPORT = f"""
WITH c AS (
  SELECT * FROM school_capacity QUALIFY row_number() OVER (PARTITION BY source_db, school_id, cal_date
    ORDER BY loaded_at DESC, places DESC NULLS LAST) = 1
)
SELECT f.source_db, f.school_id, f.cal_date, f.total_fte, c.places,
  CAST(c.places - f.total_fte AS DECIMAL(18,2)) AS free_places, f.total_fte > c.places AS overbooked
FROM ({FTE_BY_SCHOOL_DAY}) f LEFT JOIN c USING (source_db, school_id, cal_date)
"""

# A day takes part in a run if no day without enough places lies between it and the run's first day.
FREE_PLACE_PERIODS = f"""
WITH c AS (
  SELECT * REPLACE (upper(trim(source_db)) AS source_db) FROM school_capacity
  QUALIFY row_number() OVER (PARTITION BY upper(trim(source_db)), school_id, cal_date ORDER BY loaded_at DESC, places DESC NULLS LAST) = 1
),
taken AS (SELECT source_db, school_id, cal_date, sum(fte) AS fte FROM ({CHILD_DAY_FTE}) GROUP BY ALL),
days AS (
  SELECT source_db, school_id, cal_date, places - coalesce(fte, 0) AS free
  FROM c LEFT JOIN taken USING (source_db, school_id, cal_date) WHERE places IS DISTINCT FROM 0
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY source_db, school_id ORDER BY cal_date)
    - row_number() OVER (PARTITION BY source_db, school_id, coalesce(free >= 1, false) ORDER BY cal_date) AS run
  FROM days
)
SELECT source_db, CAST(school_id AS BIGINT) AS school_id, min(cal_date) AS first_day, max(cal_date) AS last_day,
  count(*) AS open_days, CAST(min(free) AS DECIMAL(18,2)) AS free_places
FROM runs WHERE free >= 1 GROUP BY source_db, school_id, run
"""

FTE_YEAR_BRIDGE = f"""
WITH parts AS MATERIALIZED (
  SELECT source_db, school_id, person_id, CAST(date_trunc('month', cal_date) AS DATE) AS month, sum(fte) AS fte
  FROM ({CHILD_DAY_FTE}) WHERE fte IS NOT NULL GROUP BY ALL
),
months AS (SELECT DISTINCT CAST(date_trunc('month', cal_date) AS DATE) AS month FROM day_calendar),
compared AS (SELECT month, CAST(month - INTERVAL 1 YEAR AS DATE) AS earlier FROM months WHERE month - INTERVAL 1 YEAR IN (FROM months)),
later AS (SELECT p.*, earlier FROM parts p JOIN compared USING (month)),
earlier AS (SELECT p.* REPLACE (c.month AS month), c.earlier FROM parts p JOIN compared c ON c.earlier = p.month),
both_years AS (
  SELECT source_db, school_id, person_id, month, l.fte AS now, e.fte AS before,
    EXISTS (FROM earlier x WHERE x.person_id = coalesce(l.person_id, e.person_id) AND x.month = coalesce(l.month, e.month)) AS was,
    EXISTS (FROM later x WHERE x.person_id = coalesce(l.person_id, e.person_id) AND x.month = coalesce(l.month, e.month)) AS still
  FROM later l FULL JOIN earlier e USING (source_db, school_id, person_id, month)
)
SELECT source_db, school_id, month,
  CAST(coalesce(sum(before), 0) AS DECIMAL(18,2)) AS previous_fte,
  CAST(coalesce(sum(now) FILTER (before IS NULL AND NOT was), 0) AS DECIMAL(18,2)) AS joined_fte,
  CAST(coalesce(sum(now) FILTER (before IS NULL AND was), 0) AS DECIMAL(18,2)) AS moved_in_fte,
  CAST(coalesce(sum(now - before), 0) AS DECIMAL(18,2)) AS changed_fte,
  CAST(coalesce(sum(before) FILTER (now IS NULL AND still), 0) AS DECIMAL(18,2)) AS moved_out_fte,
  CAST(coalesce(sum(before) FILTER (now IS NULL AND NOT still), 0) AS DECIMAL(18,2)) AS left_fte,
  CAST(coalesce(sum(now), 0) AS DECIMAL(18,2)) AS current_fte
FROM both_years GROUP BY source_db, school_id, month
"""
