"""Streams and the incremental refresh: restarts, watermark bounds, day-by-day merges."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablekit.streaming import incremental, trip_streams, watermarked
from tablekit.streaming.running import compact, current_result
from tests.oracle import assert_same

YEARLY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, vendor_id,
       count(*) AS total_trips, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2
"""
VENDOR_SQL = """
SELECT vendor_id, count(*) AS trips, avg(trip_distance) AS avg_dist FROM trips GROUP BY 1
"""
ZIP_SQL = """
SELECT pickup_zip, count(*) AS trips, round(avg(trip_distance), 2) AS avg_dist FROM trips GROUP BY 1
"""


def _arrival_files(source: str, folder: str, n_files: int) -> list[str]:
    """Write the feed in ``source`` as ``n_files`` files in ingested_at order."""
    table = pq.read_table(os.path.join(source, "trips.parquet")).sort_by("ingested_at")
    frame = table.to_pandas()
    days = frame["ingested_at"].dt.floor("D")
    edges = sorted(days.unique())
    paths = []
    bounds = [edges[len(edges) * i // n_files] for i in range(n_files)] + [None]
    for i in range(n_files):
        lo, hi = bounds[i], bounds[i + 1]
        mask = days >= lo if hi is None else (days >= lo) & (days < hi)
        part = pa.Table.from_pandas(frame[mask], schema=table.schema, preserve_index=False)
        path = os.path.join(folder, f"arrival_{i:03d}")
        os.makedirs(path)
        pq.write_table(part, os.path.join(path, "part-0.parquet"))
        paths.append(path)
    return paths


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_running_summaries_survive_restart(spark, request, tmp_path, folder):
    source = request.getfixturevalue(folder)
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _arrival_files(source, str(staged), 4)
    for i, path in enumerate(paths[:2]):
        os.rename(path, landing / f"arrival_{i:03d}")
    glob = f"{landing}/arrival_*"
    runs = {
        "yearly": (trip_streams.yearly_summary_stream, YEARLY_SQL),
        "vendor": (trip_streams.vendor_summary_stream, VENDOR_SQL),
        "zip": (trip_streams.zip_ranking_stream, ZIP_SQL),
    }
    for name, (run, _) in runs.items():
        run(spark, glob, str(tmp_path / name / "out"), str(tmp_path / name / "cp"), files_per_batch=1)
    for i, path in enumerate(paths[2:], start=2):
        os.rename(path, landing / f"arrival_{i:03d}")
    for name, (run, sql) in runs.items():
        result = run(spark, glob, str(tmp_path / name / "out"), str(tmp_path / name / "cp"), files_per_batch=1)
        again = run(spark, glob, str(tmp_path / name / "out"), str(tmp_path / name / "cp"), files_per_batch=1)
        tolerance = 0.01 + 1e-9 if name == "zip" else 0.0
        assert_same(result, source, sql, rounding_tolerance=tolerance)
        assert_same(again, source, sql, rounding_tolerance=tolerance)


def test_hourly_pickups_within_watermark_bounds(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    _arrival_files(odd, str(staged), 6)
    result = watermarked.hourly_pickups_watermarked(
        spark, f"{staged}/arrival_*", str(tmp_path / "out"), str(tmp_path / "cp"), files_per_batch=1
    )
    got = {r["window_start"]: r["trips"] for r in result.collect()}
    assert len(got) == result.count()

    frame = pq.read_table(os.path.join(odd, "trips.parquet")).to_pandas()
    kept = frame[
        frame["tpep_pickup_datetime"].notna()
        & (frame["tpep_pickup_datetime"] <= frame["ingested_at"])
    ].sort_values("ingested_at")
    # Largest pickup among rows that arrived strictly earlier, minus one day.
    by_arrival = kept.groupby("ingested_at")["tpep_pickup_datetime"].max().cummax().shift(1)
    watermark = kept["ingested_at"].map(by_arrival) - pd.Timedelta(days=1)
    on_time = watermark.isna() | (kept["tpep_pickup_datetime"] >= watermark)
    hours = kept["tpep_pickup_datetime"].dt.floor("h")
    lower = hours[on_time].value_counts()
    upper = hours.value_counts()
    for hour, n in lower.items():
        assert hour.to_pydatetime() in got, hour
    for hour, n in got.items():
        stamp = pd.Timestamp(hour)
        assert lower.get(stamp, 0) <= n <= upper.get(stamp, 0), (hour, n)


INCREMENTAL_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, vendor_id,
       count(*) AS total_trips, sum(trip_distance) AS sum_distance,
       count(trip_distance) AS n_distance, avg(trip_distance) AS avg_distance
FROM trips WHERE ingested_at < TIMESTAMP '{end}' GROUP BY 1, 2
"""


def test_incremental_refresh_day_by_day(spark, odd, tmp_path):
    trips = spark.read.parquet(os.path.join(odd, "trips.parquet"))
    days = [r["day"] for r in incremental.arrival_days(trips).collect()]
    store = str(tmp_path / "store")
    # A backfill, then single days, a day repeated, and a resumed run over several days.
    checkpoints = [days[len(days) // 2], days[len(days) // 2 + 1], days[len(days) // 2 + 1], days[-3], days[-1]]
    for day in checkpoints:
        progress = incremental.refresh(spark, trips, store, day)
        assert progress.last_day == day
        end = day + dt.timedelta(days=1)
        assert_same(
            incremental.stored_summary(spark, store),
            odd,
            INCREMENTAL_SQL.format(end=end.isoformat()),
        )
    # The summary after any processed day can still be read, early ones included.
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[len(days) // 2 + 1], days[-4]):
        end = day + dt.timedelta(days=1)
        assert_same(incremental.stored_summary(spark, store, day), odd, INCREMENTAL_SQL.format(end=end.isoformat()))


def test_incremental_registered_run_matches_full_summary(spark, odd, tmp_path):
    result = incremental.incremental_yearly_refresh(spark, odd, str(tmp_path / "store"))
    assert_same(result, odd, INCREMENTAL_SQL.format(end="9999-01-01"))



def test_incremental_refresh_resumes_after_a_stop(spark, odd, tmp_path, monkeypatch):
    trips = spark.read.parquet(os.path.join(odd, "trips.parquet"))
    days = [r["day"] for r in incremental.arrival_days(trips).collect()]
    store = str(tmp_path / "store")
    incremental.refresh(spark, trips, store, days[len(days) // 2])

    def stop(*_):
        raise RuntimeError("stopped before the progress record was written")

    monkeypatch.setattr(incremental, "commit_progress", stop)
    with pytest.raises(RuntimeError):
        incremental.refresh(spark, trips, store, days[-1])
    monkeypatch.undo()
    assert incremental.read_progress(spark, store).last_day == days[len(days) // 2]
    incremental.refresh(spark, trips, store, days[-1])
    assert_same(incremental.stored_summary(spark, store), odd, INCREMENTAL_SQL.format(end="9999-01-01"))


def test_hourly_restart_keeps_closed_hours_closed(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _arrival_files(odd, str(staged), 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, path in enumerate(paths[:3]):
        os.rename(path, landing / f"arrival_{i:03d}")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    watermarked.run_hourly_pickups(
        spark, f"{landing}/arrival_*", out, cp, state_partitions=4, files_per_batch=1
    )
    closed_first = {r["window_start"]: r["trips"] for r in spark.read.parquet(out).collect()}
    for i, path in enumerate(paths[3:], start=3):
        os.rename(path, landing / f"arrival_{i:03d}")
    watermarked.run_hourly_pickups(
        spark, f"{landing}/arrival_*", out, cp, state_partitions=4, files_per_batch=1
    )
    closed = spark.read.parquet(out).collect()
    starts = [r["window_start"] for r in closed]
    assert len(starts) == len(set(starts))
    after = {r["window_start"]: r["trips"] for r in closed}
    assert all(after[w] == n for w, n in closed_first.items())
    combined = watermarked.hourly_pickups(spark, out, cp).collect()
    assert len({r["window_start"] for r in combined}) == len(combined)
    frame = pq.read_table(os.path.join(odd, "trips.parquet")).to_pandas()
    kept = frame[frame["tpep_pickup_datetime"].notna() & (frame["tpep_pickup_datetime"] <= frame["ingested_at"])]
    assert sum(r["trips"] for r in combined) <= len(kept)


def test_larger_batches_give_the_same_summary(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    _arrival_files(odd, str(staged), 5)
    result = trip_streams.vendor_summary_stream(
        spark, f"{staged}/arrival_*", str(tmp_path / "out"), str(tmp_path / "cp")
    )
    assert_same(result, odd, VENDOR_SQL)


def test_compaction_keeps_the_result(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _arrival_files(odd, str(staged), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    glob = f"{landing}/arrival_*"
    for i, path in enumerate(paths[:2]):
        os.rename(path, landing / f"arrival_{i:03d}")
    trip_streams.zip_ranking_stream(spark, glob, out, cp, files_per_batch=1)
    first = compact(spark, out, cp, ["pickup_zip"])
    assert first >= 1
    assert compact(spark, out, cp, ["pickup_zip"]) == first
    for i, path in enumerate(paths[2:], start=2):
        os.rename(path, landing / f"arrival_{i:03d}")
    result = trip_streams.zip_ranking_stream(spark, glob, out, cp, files_per_batch=1)
    assert_same(result, odd, ZIP_SQL, rounding_tolerance=0.01 + 1e-9)
    # A part of a batch that isn't committed yet: the snapshot must leave the batch to the log.
    last = first + 2
    spark.read.parquet(out).limit(1).selectExpr("pickup_zip", "trips", "avg_dist", f"{last + 1}L AS batch_id").write.parquet(
        f"{tmp_path}/unfinished"
    )
    for file in (tmp_path / "unfinished").glob("part-*"):
        os.rename(file, f"{out}/{file.name}")
    assert compact(spark, out, cp, ["pickup_zip"]) == last
    for file in (tmp_path / "unfinished").parent.glob("out/part-*"):
        if pq.read_table(file, columns=["batch_id"]).to_pydict()["batch_id"] == [last + 1]:
            os.rename(file, tmp_path / "unfinished" / file.name)
    assert_same(current_result(spark, out, ["pickup_zip"]), odd, ZIP_SQL, rounding_tolerance=0.01 + 1e-9)
