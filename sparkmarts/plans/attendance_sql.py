"""Reference SQL (DuckDB dialect) stating what the attendance jobs return."""

_CLOCK = r"'^([01]?[0-9]|2[0-3]):([0-5]?[0-9])$'"


def _minutes(col: str) -> str:
    # Minutes since midnight of a valid hour:minute text, else null.
    return (f"CASE WHEN regexp_matches({col}, {_CLOCK}) THEN "
            f"CAST(regexp_extract({col}, {_CLOCK}, 1) AS INTEGER) * 60 + "
            f"CAST(regexp_extract({col}, {_CLOCK}, 2) AS INTEGER) END")


FLAGGED_SQL = f"""
WITH flagged AS (
  SELECT *,
    coalesce(({_minutes('check_out')} - {_minutes('check_in')}) / 60.0, 0.0) AS working_hours,
    coalesce({_minutes('check_in')} > 570, false) AS is_late,
    coalesce(status = 'Absent', false) AS is_absent
  FROM attendance_log)
"""

PARSE_CLOCK_TIME_SQL = f"""
SELECT DISTINCT clock_text, {_minutes('clock_text')} AS minutes FROM (
  SELECT check_in AS clock_text FROM attendance_log UNION ALL SELECT check_out FROM attendance_log)
WHERE clock_text IS NOT NULL"""

WORKING_HOURS_SQL = FLAGGED_SQL + """
SELECT employee_id, date, check_in, check_out, status, working_hours FROM flagged"""

ATTENDANCE_FLAGS_SQL = FLAGGED_SQL + """
SELECT employee_id, date, check_in, check_out, status, is_late, is_absent FROM flagged"""

ATTENDANCE_KPIS_SQL = FLAGGED_SQL + """
SELECT employee_id, avg(working_hours) AS working_hours, count(*) FILTER (WHERE is_late) AS is_late,
       count(*) FILTER (WHERE is_absent) AS is_absent
FROM flagged WHERE employee_id IS NOT NULL GROUP BY employee_id"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM attendance_log WHERE check_in IS NOT NULL AND check_out IS NOT NULL"""

CHECK_NOT_NULL_SQL = """
SELECT 'attendance_log.employee_id' AS "check", count(*) FILTER (WHERE employee_id IS NULL) AS violations,
       count(*) FILTER (WHERE employee_id IS NULL) = 0 AS passed FROM attendance_log
UNION ALL
SELECT 'attendance_log.date', count(*) FILTER (WHERE date IS NULL), count(*) FILTER (WHERE date IS NULL) = 0
FROM attendance_log"""

CHECK_TIME_ORDER_SQL = f"""
WITH both_times AS (
  SELECT {_minutes('check_in')} AS s, {_minutes('check_out')} AS e FROM attendance_log
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL),
v AS (
  SELECT 'unparsable_time' AS "check", count(*) FILTER (WHERE s IS NULL OR e IS NULL) AS violations FROM both_times
  UNION ALL
  SELECT 'check_out_before_check_in', count(*) FILTER (WHERE e < s) FROM both_times)
SELECT "check", violations, violations = 0 AS passed FROM v"""

QUARANTINE_LOAD_SQL = f"""
WITH timed AS (
  SELECT *, {_minutes('check_in')} AS start_at, {_minutes('check_out')} AS end_at,
         check_in IS NOT NULL AND check_out IS NOT NULL AS has_times FROM attendance_log),
passed AS (
  SELECT * FROM timed WHERE employee_id IS NOT NULL AND date IS NOT NULL
    AND NOT (has_times AND (start_at IS NULL OR end_at IS NULL OR end_at < start_at)))
SELECT employee_id, avg(coalesce((end_at - start_at) / 60.0, 0.0)) AS working_hours,
       count(*) FILTER (WHERE start_at > 570) AS is_late, count(*) FILTER (WHERE status = 'Absent') AS is_absent
FROM passed GROUP BY employee_id"""

CSV_INGEST_SQL = """
SELECT employee_id, nullif(date, '') AS date, nullif(check_in, '') AS check_in, nullif(check_out, '') AS check_out,
       nullif(status, '') AS status FROM attendance_log"""
