"""Band joins give the same rows for any number of bands, on tables and on streams."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from ftegrid import jobs
from ftegrid.operators import bands


@pytest.fixture(scope="module")
def slots_and_bands(spark):
    rng = random.Random(1)
    slots = [(i, rng.choice([None, rng.randrange(96) / 8])) for i in range(400)]
    edges = [(lo, lo + rng.choice([-1.0, 0.0, 0.01, 0.5, 3.0, 40.0]), float(i)) for i, lo in enumerate(rng.randrange(96) / 8 for _ in range(60))]
    return slots, edges, spark.createDataFrame(slots, "id int, hours double"), spark.createDataFrame(edges, "min_hours double, max_hours double, fte double")


def test_large_band_tables(slots_and_bands, monkeypatch):
    slots, edges, rows, table = slots_and_bands
    monkeypatch.setattr(bands, "BAND_ARRAY_LIMIT", 1)
    expected = sorted((i, h, v) for i, h in slots if h is not None for lo, hi, v in edges if lo <= h <= hi)
    assert sorted(map(tuple, bands.band_join(rows, table).collect())) == expected
    first = {i: min(((lo, hi, v) for lo, hi, v in edges if h is not None and lo <= h <= hi), default=(None,) * 3)[2] for i, h in slots}
    assert {r.id: r.fte for r in bands.band_lookup(rows, table).collect()} == first


def test_large_band_tables_on_a_stream(spark, slots_and_bands, monkeypatch):
    slots, edges, rows, table = slots_and_bands
    monkeypatch.setattr(bands, "BAND_ARRAY_LIMIT", 1)
    root = tempfile.mkdtemp(prefix="ftegrid-bands-")
    rows.write.parquet(os.path.join(root, "slots"))
    stream = bands.band_join(spark.readStream.schema(rows.schema).parquet(os.path.join(root, "slots")), table)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start(f"{root}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").exceptAll(bands.band_join(rows, table)).isEmpty()
    assert spark.read.parquet(f"{root}/out").count() == bands.band_join(rows, table).count()


def test_jobs_take_the_run_time(spark, small_dir):
    row = jobs.daily_fte(spark, small_dir, run_ts="2026-12-01 06:00:00").select("extract_date").distinct().collect()
    assert [str(r.extract_date) for r in row] == ["2026-12-01"]


@pytest.mark.parametrize("limit", [1_000, 0])
def test_band_values_are_those_of_the_join(spark, monkeypatch, limit):
    monkeypatch.setattr(bands, "BAND_ARRAY_LIMIT", limit)
    rows = spark.createDataFrame([(1, 4.0), (2, 2.0), (3, 99.0), (4, None)], "id int, hours double")
    table = spark.createDataFrame([(0.0, 4.0, 0.5), (4.0, 9.0, 1.0)], "min_hours double, max_hours double, fte double")
    found = {r["id"]: sorted(r["_values"] or []) for r in bands.band_values(rows, table).collect()}
    assert found == {1: [0.5, 1.0], 2: [0.5], 3: [], 4: []}
