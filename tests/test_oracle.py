"""Every job with reference SQL returns the same rows as that SQL run in DuckDB.

Run over the smallest scale and over the odd tables (NULLs, repeated rows,
repeated keys, dirty tenant spellings).
"""

from __future__ import annotations

import pytest

from ftegrid import jobs, reference_sql
from tests.compare import assert_same_as_sql
from tests.conftest import duck_for

CHECKED = [
    "schedule_extract",
    "weekly_expand",
    "band_join",
    "band_lookup",
    "daily_fte",
    "date_range_join",
    "schedule_slot_join",
    "weekday_filter",
    "minutes_to_hours",
    "school_child_join",
    "type_filter_join",
    "fte_by_school_day",
    "fte_by_tenant_month",
    "monthly_fte_per_child",
    "weekly_hours_per_child",
    "top_schools_by_fte",
    "fte_rolling_7d",
    "school_peak_day",
    "weekday_mix",
    "tenant_profile",
    "schedule_current",
    "detail_current",
    "schedule_change_feed",
    "schedule_version_chain",
    "overlapping_versions",
    "effective_schedule_day",
    "interval_coalesce",
    "enrollment_coverage_gaps",
    "slot_conflicts",
    "detail_quarantine",
    "schedule_quarantine",
    "orphan_details",
    "children_without_type",
    "fan_out_report",
    "tenant_spelling_variants",
    "school_id_collisions",
    "late_rows_report",
    "unbanded_hours",
    "calendar_check",
    "band_coverage",
    "person_school_moves",
    "cast_all_columns",
    "value_at",
    "verify_load",
    "snapshot_diff",
    "snapshot_trend",
    "daily_fte_as_of",
    "fte_late_arrivals",
    "create_typed_table",
    "create_from_frame",
    "sql_over_frames",
    "slot_csv_export",
    "staging_upsert",
    "column_profile",
    "staging_duplicates",
    "is_empty",
    "fte_by_type_month",
    "child_day_fte",
    "funding_claim_adjustments",
    "school_peak_presence",
    "school_capacity_report",
    "free_place_periods",
    "fte_year_bridge",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, request, name, which):
    folder = small_dir if which == "small" else request.getfixturevalue("odd_dir")
    result = getattr(jobs, name)(spark, folder)
    sql = getattr(reference_sql, name.upper())
    assert_same_as_sql(result, duck_for(folder), sql)
