"""ftegrid: turn recurring weekly childcare schedules into daily full-time-equivalent facts.

The library is a set of DataFrame -> DataFrame functions built on Spark's public
API.  Staging tables from the scheduling system (schools, children, schedule
versions with weekday slots, type codes, contracts) are joined into weekly
slots, banded from hours to FTE values, expanded over a day calendar and
loaded into a dated snapshot table that is safe to rerun.

Packages:
  sources    readers for the staging tables, delimited files and JDBC databases
  functions  column expressions (hours from minutes, weekday labels, target types)
  operators  joins, the weekly expansion, band joins, version and interval logic,
             data-quality checks
  plans      whole jobs and reports built from the operators
  sinks      the snapshot target: typed creation, append, delete, atomic replace
  streaming  the daily FTE job as Structured Streaming queries
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
