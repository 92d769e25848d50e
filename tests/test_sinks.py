"""The dated target: reruns, second days, empty results, failures and type checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ftegrid.functions.schedule import as_target_fte
from ftegrid.sinks import snapshot
from ftegrid.sinks.tables import read_clean, read_quarantine, write_split

DAY1 = "2024-02-01 06:00:00"
DAY2 = "2024-02-02 06:00:00"


@pytest.fixture()
def target(spark):
    root = tempfile.mkdtemp(prefix="ftegrid-target-")
    table = f"t_{uuid.uuid4().hex[:10]}"
    snapshot.create_target(spark, table, os.path.join(root, "table"))
    return spark, table


def counts(spark, table):
    rows = snapshot.read_target(spark, table).groupBy("extract_date").count().collect()
    return {r.extract_date.isoformat(): r["count"] for r in rows}


def test_values_that_do_not_fit_are_rejected(target):
    spark, table = target
    row = (dt.date(2024, 1, 1), 1, "A", 1, 1, 10.0, dt.date(2024, 2, 1))
    schema = "cal_date date, day_number int, source_db string, person_id int, school_id int, fte double, extract_date date"
    with pytest.raises(Exception):
        snapshot.append_rows(spark.createDataFrame([row], schema), table)
    long_tenant = (dt.date(2024, 1, 1), 1, "X" * 41, 1, 1, 0.5, dt.date(2024, 2, 1))
    with pytest.raises(Exception):
        snapshot.replace_snapshot(spark, table, spark.createDataFrame([long_tenant], schema), "2024-02-01")
    assert counts(spark, table) == {}


def test_delete_keeps_rows_where_predicate_is_null(target):
    spark, table = target
    schema = "cal_date date, day_number int, source_db string, person_id int, school_id int, fte double, extract_date date"
    rows = [
        (dt.date(2024, 1, 1), 1, "A", 1, 1, 0.5, dt.date(2024, 2, 1)),
        (dt.date(2024, 1, 1), 1, "A", None, 1, 0.5, dt.date(2024, 2, 1)),
        (dt.date(2024, 1, 1), 1, "A", 2, 1, 0.5, dt.date(2024, 2, 1)),
        (dt.date(2024, 1, 2), 2, "A", 1, 1, 0.5, dt.date(2024, 2, 2)),
    ]
    snapshot.append_rows(spark.createDataFrame(rows, schema), table)
    snapshot.delete_where(spark, table, "person_id = 1")
    left = sorted((r.person_id or -1, r.extract_date.day) for r in snapshot.read_target(spark, table).collect())
    assert left == [(-1, 1), (2, 1)]


def test_append_matches_columns_by_name(target):
    spark, table = target
    rows = spark.createDataFrame(
        [(dt.date(2024, 2, 1), 0.5, 7, "A", 1, dt.date(2024, 1, 1), 3)],
        "EXTRACT_DATE date, Fte double, School_Id int, SOURCE_DB string, person_id int, cal_date date, day_number int",
    )
    snapshot.append_rows(rows, table)
    got = snapshot.read_target(spark, table).first()
    assert (got.school_id, got.person_id, got.day_number, str(got.fte)) == (7, 1, 3, "0.50")


def test_validation_split_keeps_every_row_once(spark):
    from ftegrid.operators.quality import validate_details
    from ftegrid.sinks.tables import read_clean, read_quarantine, write_split

    schema = (
        "detail_id bigint, schedule_key_id bigint, source_db string, day_number int, in_minute int, "
        "out_minute int, loaded_at timestamp_ntz"
    )
    when = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, "A", 1, 480, 600, when),
        (2, 1, "A", 9, 480, 600, when),
        (3, 1, "A", 2, None, 600, when),
        (4, 1, "A", 3, 480, 2000, when),
        (5, 1, "A", 4, 1320, 360, when),
        (5, 1, "A", 4, 1320, 360, when),
    ]
    root = os.path.join(tempfile.mkdtemp(prefix="ftegrid-split-"), "checked")
    write_split(validate_details(spark.createDataFrame(rows, schema)), root)
    clean = read_clean(spark, root, schema).collect()
    bad = sorted((r.detail_id, r.reason) for r in read_quarantine(spark, root, schema).collect())
    assert [r.detail_id for r in clean] == [1]
    assert bad == [(2, "bad_day"), (3, "missing_time"), (4, "time_out_of_range"),
                   (5, "not_after_arrival"), (5, "not_after_arrival")]


def test_current_table_resumes_and_ignores_repeated_batches(spark):
    from ftegrid.operators.versions import schedule_current
    from ftegrid.sinks import current

    schema = (
        "schedule_key_id bigint, schedule_id bigint, child_school_id bigint, source_db string, "
        "start_applies_to date, end_applies_to date, loaded_at timestamp_ntz"
    )
    def day(d: int) -> dt.datetime:
        return dt.datetime(2024, 3, d, 5, 0)
    rows = [
        (1, 1, 10, "A", dt.date(2024, 1, 1), dt.date(2024, 1, 8), day(1)),
        (2, 2, 11, "A", dt.date(2024, 1, 1), None, day(2)),
        (2, 2, 11, "A", dt.date(2024, 1, 1), None, day(2)),
        (1, 1, 10, "A", dt.date(2024, 1, 1), dt.date(2024, 2, 20), day(3)),
        (1, 1, 10, "B", dt.date(2024, 1, 5), dt.date(2024, 1, 9), day(3)),
    ]
    staged = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="ftegrid-current-")
    table = f"current_{uuid.uuid4().hex[:8]}"
    current.create_current(spark, table, root)
    # A first run stops after the first load day.
    assert current.catch_up(spark, table, root, staged.where(F.col("loaded_at") < day(2))) == 1
    assert current.applied_through(spark, table) == "2024-03-01"
    # The next run resumes with the days not yet applied.
    assert current.catch_up(spark, table, root, staged) == 2
    before = sorted(spark.table(table).collect())
    assert not current.apply_batch(spark, table, root, staged.where(F.col("loaded_at") < day(2)), "2024-03-01")
    assert sorted(spark.table(table).collect()) == before
    assert before == sorted(schedule_current(staged).collect())


def stop(*args):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("fte, fits", [(0.125, False), (0.333, False), (12.0, False), (0.2, True), (0.75, True), (None, True)])
def test_fte_is_never_rounded(spark, fte, fits):
    rows = spark.createDataFrame([(fte,)], "fte double").select(as_target_fte("fte").alias("fte"))
    if fits:
        assert rows.first().fte == (None if fte is None else pytest.approx(Decimal(str(fte))))
    else:
        with pytest.raises(Exception, match="does not fit"):
            rows.collect()


@pytest.mark.parametrize("reason", [None, "bad"])
def test_one_outcome_may_have_no_rows(spark, reason):
    root = os.path.join(tempfile.mkdtemp(prefix="ftegrid-split-"), "rows")
    write_split(spark.createDataFrame([(1, reason)], "id int, reason string"), root)
    assert read_clean(spark, root, "id int").count() == (reason is None)
    assert read_quarantine(spark, root, "id int").count() == (reason is not None)


def test_alerts_against_the_median_of_earlier_snapshots(spark):
    sizes = {(1, 1): 10, (1, 2): 12, (1, 3): 4, (2, 1): 5, (2, 3): 5, (3, 2): 4, (3, 3): 9, (4, 4): 7}  # made up: school, day -> rows
    rows = [("A", school, dt.date(2024, 2, day)) for (school, day), n in sizes.items() for _ in range(n)]
    target = spark.createDataFrame(rows, "source_db string, school_id int, extract_date date")
    got = {r.school_id: (r.rows, r.usual_rows, r.alert) for r in snapshot.snapshot_alerts(target, "2024-02-03").collect()}
    assert got == {1: (4, 11.0, "lost"), 2: (5, 2.5, "multiplied"), 3: (9, 2.0, "multiplied")}
    assert {r.usual_rows for r in snapshot.snapshot_alerts(target, "2024-02-01").collect()} == {None}
