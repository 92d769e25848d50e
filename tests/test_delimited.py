"""Delimited text: exact round trips, inference, and the strict band file reader."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ftegrid.sources import delimited


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ftegrid-csv-"), name)


def test_round_trip_keeps_nulls_blanks_and_separators(spark):
    # Made-up values for the test: blanks, separators, quotes, line breaks, accents.
    rows = [
        (1, "KC_A", 1.5, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 8, 0, 0, 123456)),
        (2, " KC_A ", -0.25, None, None),
        (3, "", 1 / 3, dt.date(2099, 12, 31), dt.datetime(2021, 6, 1)),
        (4, None, None, None, None),
        (5, 'a;b "quoted" \\ end\\', 1e-7, None, None),
        (6, "ligne 1\nligne 2 éàç", 2.0, None, None),
    ]
    schema = "id bigint, s string, h double, d date, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = fresh("out")
    delimited.write_delimited(df.repartition(3), path, multi_line=True)
    back = delimited.read_delimited(spark, path, schema=df.schema, multi_line=True)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_types_follow_from_all_values(spark):
    when = "2025-03-01 12:30:00.000005"
    rows = [
        ("7", "0", when, "1.5", "2026-01-02", "true", "007", "1", "99999999999999999999", None, "KC_B "),
        ("-9223372036854775808", None, None, None, None, None, None, when, "1", None, None),
        (None, "3", "2020-02-29 00:00:00.000000", "2", "3", "1", "8", None, None, None, " kc"),
    ]
    names = ["id", "day", "loaded", "decimal", "date", "flag", "code", "mixed", "large", "none", "tenant"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    path = fresh("detail")
    delimited.write_delimited(df.repartition(3), path)
    back = delimited.read_delimited(spark, path)
    assert dict(back.dtypes) == {**dict.fromkeys(names, "string"), "id": "bigint", "day": "bigint", "loaded": "timestamp_ntz"}
    assert {r.id for r in back.collect()} == {7, -(2**63), None}
    assert {r.loaded for r in back.collect()} == {dt.datetime(2025, 3, 1, 12, 30, 0, 5), dt.datetime(2020, 2, 29), None}
    assert {r.tenant for r in back.collect()} == {"KC_B ", " kc", None}


def test_large_files_are_cut_at_line_ends(spark):
    path = fresh("large")
    delimited.write_delimited(spark.range(200_000).coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = delimited.read_delimited(spark, path)
        assert back.rdd.getNumPartitions() > 3 and back.agg({"id": "sum"}).first()[0] == sum(range(200_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_line_breaks_must_be_allowed(spark):
    with pytest.raises(Exception, match="line break"):
        delimited.write_delimited(spark.createDataFrame([("a\nb",)], "s string"), fresh("broken"))


def write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="ftegrid-band-")
    with open(os.path.join(folder, "etp.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_band_file_by_header_name(spark):
    path = write_text(" Correspondance ETP ;MinDailyHour; MaxDailyHour\n0.25;0;3\n0.5;3.0;5\n;5.25;\n")
    rows = sorted(delimited.read_band_file(spark, path).collect(), key=lambda r: r.min_hours)
    assert [tuple(r) for r in rows] == [(0.0, 3.0, 0.25), (3.0, 5.0, 0.5), (5.25, None, None)]


@pytest.mark.parametrize("bad", ["0,5", "un", "1.2.3"])
def test_band_file_rejects_non_numbers(spark, bad):
    path = write_text(f"MinDailyHour;MaxDailyHour;Correspondance ETP\n0;3;{bad}\n")
    with pytest.raises(Exception):
        delimited.read_band_file(spark, path).collect()


def test_band_file_with_only_a_header(spark):
    path = write_text("MinDailyHour;MaxDailyHour;Correspondance ETP\n")
    assert delimited.read_band_file(spark, path).count() == 0


def test_reserved_mark_refuses_to_be_written(spark):
    df = spark.createDataFrame([("\u0001",)], "s string")
    with pytest.raises(Exception):
        delimited.write_delimited(df, fresh("bad"))
