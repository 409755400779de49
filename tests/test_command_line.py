"""The command line prints reports, SQL results and catalog lookups."""

from __future__ import annotations

from tablekit.__main__ import main
from tablekit.plans.catalog_reports import table_column_changes


def test_run_report(spark, sf001, capsys):
    assert main(["run", "zip_pair_ranking", sf001, "--rows", "3"], spark) == 0
    out = capsys.readouterr().out
    assert "pickup_zip" in out and "dropoff_zip" in out


def test_sql_over_folder(spark, sf001, capsys):
    try:
        main(["sql", "SELECT count(*) AS n FROM trips", "--data", sf001], spark)
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert "'n': " in capsys.readouterr().out


def test_listing_lookups(spark, sf001, capsys):
    main(["catalogs", "--listing", sf001, "--all"], spark)
    main(["schemas", "main", "--listing", sf001, "--limit", "3"], spark)
    main(["tables", "main", "taxi", "--listing", sf001], spark)
    main(["describe", "main.taxi.trips", "--listing", sf001], spark)
    out = capsys.readouterr().out
    assert "main.taxi.trips" in out and "tpep_pickup_datetime" in out and "legacy_metastore" in out


def test_session_catalog_lookup(spark, capsys):
    main(["catalogs"], spark)
    assert "spark_catalog" in capsys.readouterr().out


def test_column_changes(spark, sf001, sf01, capsys):
    main(["changes", sf001, sf001], spark)
    assert capsys.readouterr().out == ""
    main(["changes", sf001, sf01], spark)
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == table_column_changes(spark, sf001, sf01).count() > 0
    assert {line.split()[0] for line in lines} <= {"added", "dropped", "retyped"}
