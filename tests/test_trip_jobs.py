"""Jobs that store tables: results match SQL, stored tables are replaced on re-run, laws hold."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tablekit.plans import standins, trip_jobs
from tablekit.sources.tables import register_parquet
from tablekit.sources.trips import SchemaMismatch, TRIPS_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_yearly_etl_matches_and_replaces(spark, request, folder, capsys):
    source = request.getfixturevalue(folder)
    first = trip_jobs.trips_yearly_etl(spark, source)
    assert_same(first, source, trip_jobs.TRIPS_YEARLY_ETL_SQL, ordered=True)
    again = trip_jobs.trips_yearly_etl(spark, source)
    assert_same(again, source, trip_jobs.TRIPS_YEARLY_ETL_SQL, ordered=True)
    reported = int(capsys.readouterr().out.split("Row count: ")[-1].split()[0])
    assert again.agg(F.sum("total_trips")).first()[0] == reported


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_vendor_report_delivers_each_group_once(spark, request, folder):
    source = request.getfixturevalue(folder)
    delivered = []
    result = trip_jobs.vendor_trip_report(spark, source, on_record=delivered.append)
    assert_same(result, source, trip_jobs.VENDOR_TRIP_REPORT_SQL)
    assert sorted(delivered, key=repr) == sorted((r.asDict() for r in result.collect()), key=repr)
    assert all(set(r) == {"vendor_id", "trips", "avg_dist"} for r in delivered)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_zip_ranking_report(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(
        trip_jobs.zip_ranking_report(spark, source),
        source,
        trip_jobs.ZIP_RANKING_REPORT_SQL,
        ordered=True,
        rounding_tolerance=0.01 + 1e-9,
    )


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_dedup_is_distinct_rows_and_idempotent(spark, request, folder):
    source = request.getfixturevalue(folder)
    deduped = trip_jobs.trips_dedup(spark, source)
    assert_same(deduped, source, trip_jobs.TRIPS_DEDUP_SQL)
    assert trip_jobs.dedupe_trips(deduped).count() == deduped.count()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_clean_load_partitions_distinct_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    clean = trip_jobs.trips_clean_load(spark, source)
    assert_same(clean, source, trip_jobs.TRIPS_CLEAN_LOAD_SQL)
    quarantine = spark.read.table("tablekit_results.trips_quarantine")
    distinct = spark.read.parquet(f"{source}/trips.parquet").distinct().count()
    assert clean.count() + quarantine.count() == distinct
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= set(trip_jobs.REJECT_REASONS)


def test_clean_load_checks_schema_first(spark, tmp_path):
    wrong = spark.createDataFrame([(1, "x")], "trip_id bigint, vendor_id string")
    with pytest.raises(SchemaMismatch):
        trip_jobs.clean_load(spark, wrong, "tablekit_results.never_a", "tablekit_results.never_b")


def test_reject_reasons_first_rule_wins(spark):
    rows = [
        (1, None, None, "2020-01-01 10:00:00", -1.0),
        (2, None, "2020-01-01 10:00:00", "2020-01-01 09:00:00", -1.0),
        (3, None, "2020-01-01 10:00:00", None, -1.0),
        (4, None, "2020-01-01 10:00:00", "2020-01-01 10:00:00", None),
    ]
    df = spark.createDataFrame(rows, "trip_id bigint, vendor_id bigint, p string, d string, trip_distance double")
    df = df.select(
        "trip_id",
        F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        "trip_distance",
    )
    got = dict(df.select("trip_id", trip_jobs.reject_reason().alias("r")).collect())
    assert got == {1: "missing_pickup", 2: "dropoff_before_pickup", 3: "negative_distance", 4: None}


STANDINS = [
    (standins.lineitem_yearly_summary, standins.LINEITEM_YEARLY_SUMMARY_SQL, True),
    (standins.lineitem_group_summary, standins.LINEITEM_GROUP_SUMMARY_SQL, False),
    (standins.lineitem_ranked_summary, standins.LINEITEM_RANKED_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", STANDINS)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_standins(spark, request, folder, query, sql, ordered):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), source, sql, ordered, 0.01 + 1e-9 if "round" in sql else 0.0)


def test_trips_schema_constant_matches_data(spark, sf01):
    assert spark.read.parquet(f"{sf01}/trips.parquet").schema == TRIPS_SCHEMA


def test_yearly_etl_counts_files_that_landed_since(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    trips.limit(100).coalesce(1).write.parquet(str(tmp_path / "trips.parquet"))

    def total():
        return trip_jobs.trips_yearly_etl(spark, str(tmp_path)).agg({"total_trips": "sum"}).first()[0]

    assert total() == 100
    trips.limit(50).coalesce(1).write.parquet(str(tmp_path / "more"))
    for part in (tmp_path / "more").glob("part-*"):
        shutil.copy(part, tmp_path / "trips.parquet")
    assert total() == 150


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reconciliation_matches_sql(spark, request, folder, capsys):
    source = request.getfixturevalue(folder)
    differing = trip_jobs.load_reconciliation(spark, source)
    assert_same(differing, source, trip_jobs.LOAD_RECONCILIATION_SQL)
    assert f"records that differ: {differing.count()}" in capsys.readouterr().out


def test_lost_repeated_and_altered_records_are_told_apart(spark):
    feed = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c"), (4, "d"), (None, None)], "id long, flag string")
    loaded = spark.createDataFrame([("a", 1), (None, 2), ("C", 3), ("d", 4), ("d", 4), (None, None)], "flag string, id long")
    found = {tuple(r) for r in trip_jobs.unequal_counts(feed, loaded).collect()}
    assert found == {(2, None, 2, 1), (3, "c", 1, 0), (3, "C", 0, 1), (4, "d", 1, 2)}


def test_registered_table_follows_its_files(spark, tmp_path):
    """New rows and new columns of the files are seen under the name registered before."""
    folder, extra = tmp_path / "data", tmp_path / "more"
    spark.range(3).write.parquet(str(folder / "trips.parquet"))
    name = f"{register_parquet(spark, str(folder), ['trips'])}.trips"
    assert spark.read.table(name).columns == ["id"]
    spark.range(5).selectExpr("id", "id AS fare").write.parquet(str(extra))
    shutil.move(folder / "trips.parquet", tmp_path / "before")
    shutil.copytree(extra, folder / "trips.parquet")
    register_parquet(spark, str(folder), ["trips"])
    assert spark.read.table(name).columns == ["id", "fare"] and spark.read.table(name).count() == 5
