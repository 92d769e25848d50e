"""Estimated counts and quantiles stay within their stated error; previews and audits keep their laws."""

from __future__ import annotations

from ftegrid import jobs, reference_sql
from tests.conftest import duck_for


def test_distinct_estimates_within_error(spark, small_dir):
    exact = {
        (r[0], r[1]): r[4]
        for r in duck_for(small_dir).execute(reference_sql.COLUMN_PROFILE).fetchall()
    }
    for r in jobs.approx_column_profile(spark, small_dir).collect():
        true = exact[(r.table_name, r.column_name)]
        if true < 100:
            assert r.distinct_est == true, (r.table_name, r.column_name)
        else:
            assert abs(r.distinct_est - true) <= 0.05 * true


def test_children_per_school_month_estimate(spark, small_dir):
    sql = f"""
        SELECT source_db, school_id, CAST(date_trunc('month', cal_date) AS DATE) AS m,
               COUNT(DISTINCT person_id) AS n
        FROM ({reference_sql.DAILY_FTE}) d GROUP BY 1, 2, 3"""
    exact = {(a, b, c): n for a, b, c, n in duck_for(small_dir).execute(sql).fetchall()}
    got = jobs.approx_children_per_school_month(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[(r.source_db, r.school_id, r.month)]
        assert (r.persons_est == true) if true < 100 else abs(r.persons_est - true) <= 0.05 * true


def test_slot_hours_quantiles_rank_error(spark, small_dir):
    con = duck_for(small_dir)
    for r in jobs.approx_slot_hours_quantiles(spark, small_dir).collect():
        values = sorted(
            v for (v,) in con.execute(
                "SELECT (CAST(out_minute AS DOUBLE) - CAST(in_minute AS DOUBLE)) / 60.0 FROM schedule_detail "
                "WHERE source_db = ? AND in_minute IS NOT NULL AND out_minute IS NOT NULL", [r.source_db]
            ).fetchall()
        )
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in values) / n >= p - 0.01
            assert sum(x < v for x in values) / n <= p + 0.01


def test_limit_preview_is_a_sub_multiset(spark, small_dir):
    from collections import Counter

    preview = Counter(tuple(r) for r in jobs.limit_preview(spark, small_dir).collect())
    assert sum(preview.values()) == 20
    full = Counter(tuple(r) for r in jobs.daily_fte(spark, small_dir).collect())
    assert all(full[row] >= n for row, n in preview.items())


def test_stage_audit_counts(spark, small_dir):
    con = duck_for(small_dir)
    audit = {r.stage: r.rows for r in jobs.stage_audit(spark, small_dir).collect()}
    assert audit["banded"] == audit["final"]
    assert audit["final"] == con.execute(f"SELECT COUNT(*) FROM ({reference_sql.DAILY_FTE}) d").fetchone()[0]
    assert audit["slots"] == con.execute(f"SELECT COUNT(*) FROM ({reference_sql.SCHEDULE_EXTRACT}) d").fetchone()[0]
    assert audit["dated"] == con.execute(f"SELECT COUNT(*) FROM ({reference_sql.WEEKLY_EXPAND}) d").fetchone()[0]
    assert audit["schedule_detail"] == con.execute("SELECT COUNT(*) FROM schedule_detail").fetchone()[0]
