"""Comparisons of listed tables against their SQL statements and a small hand-made listing."""

from __future__ import annotations

import random
import re

import pytest

from tablekit.plans import catalog_comparison as cc
from tablekit.sources.listing import CATALOGS, COLUMNS, LISTING_SCHEMAS, SCHEMAS, TABLES
from tests.oracle import assert_same

CASES = [
    ("catalog_change_report", cc.catalog_change_report, cc.CATALOG_CHANGE_REPORT_SQL),
    ("listing_integrity_report", cc.listing_integrity_report, cc.LISTING_INTEGRITY_SQL),
    ("near_copy_tables", cc.near_copy_tables, cc.NEAR_COPY_TABLES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), source, sql)


def table(table_id: int, name: str, schema_id: int = 1, schema: str = "taxi", kind: str | None = "MANAGED", comment: str | None = None) -> tuple:
    return (table_id, schema_id, "main", schema, name, kind, comment, "ann", None, None, None)


def columns(table_id: int, *names: str) -> list[tuple]:
    return [(table_id, k, name, "int", None, None) for k, name in enumerate(names)]


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory) -> str:
    """A made-up listing and its later export."""
    folder = tmp_path_factory.mktemp("listing")
    rows = {
        CATALOGS: [("main", None, None, None)],
        SCHEMAS: [(1, "main", "taxi", None, None, None), (2, "gone", "empty", None, None, None)],
        TABLES: [
            table(1, "trips"),
            table(1, "trips"),  # listed twice
            table(2, "zips", kind="view"),
            table(3, "old"),
            table(4, "old"),
            table(5, "lost", schema_id=9),
            table(6, "moved", schema="elsewhere"),
        ],
        COLUMNS: [*columns(1, "a", "b"), *columns(1, "a"), *columns(8, "a", "b", "c")],
        f"{TABLES}_later": [
            table(1, "rides", comment=""),  # a missing comment equals an empty one
            table(2, "zips", kind="VIEW"),
            table(4, "old", comment="copy"),
            table(5, "lost", schema_id=9),
            table(6, "moved", schema="taxi"),
            table(7, "new"),
        ],
        f"{COLUMNS}_later": [
            *columns(1, "Id", "a", "b", "c", "d"),
            *columns(4, "id", "A", "b", "c", "d"),
            *columns(5, "id", "a", "b", "c"),
            *columns(6, "id", "a"),
            *columns(7, "id", "a"),  # equal, but too few columns
            *columns(9, "id", "x", "y", "z", "a"),
        ],
    }
    for name, data in rows.items():
        schema = LISTING_SCHEMAS[name.removesuffix("_later")]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_changes(spark, listing):
    assert {tuple(r) for r in cc.catalog_change_report(spark, listing).collect()} == {
        (1, "renamed", "main.taxi.rides", "trips", "rides"),
        (3, "dropped", "main.taxi.old", None, None),
        (4, "comment", "main.taxi.old", "", "copy"),
        (6, "moved", "main.taxi.moved", "main.elsewhere", "main.taxi"),
        (7, "created", "main.taxi.new", None, None),
    }


def test_integrity(spark, listing):
    assert dict(cc.listing_integrity_report(spark, listing).collect()) == {
        "schemas_without_catalog": 1,
        "schemas_without_tables": 1,
        "tables_without_schema": 1,
        "tables_under_other_name": 1,
        "tables_sharing_name": 2,
        "tables_without_columns": 5,
        "columns_without_table": 3,
    }


def test_near_copies(spark, listing):
    assert {tuple(r) for r in cc.near_copy_tables(spark, listing).collect()} == {
        (1, 4, "main.taxi.rides", "main.taxi.old", 5, 1.0),
        (1, 5, "main.taxi.rides", "main.taxi.lost", 4, 0.8),
        (4, 5, "main.taxi.old", "main.taxi.lost", 4, 0.8),
    }


@pytest.mark.parametrize("least", [0.3, 0.6, 0.8, 1.0])
def test_every_near_copy_is_found(spark, tmp_path, least):
    """A made-up listing with repeated rows, missing names and ids, and names that differ only in case."""
    dice = random.Random(7)
    names = {k: dice.sample("abcdefghijklÄÖ", dice.choice([2, 3, 5, 9, 10, 11, 12])) for k in range(60)}
    names |= {k + 60: [*names[k], "m"] for k in range(20)} | {k + 80: [n.upper() for n in names[k]] for k in range(20)}
    rows = [row for k, found in names.items() for row in columns(k, *found, None)]
    rows += rows[::3] + columns(None, "x", "y", "z") + columns(None, "w") + columns(200, "Z", "y", "x", "W")
    spark.createDataFrame(rows, LISTING_SCHEMAS[COLUMNS]).write.parquet(f"{tmp_path}/{COLUMNS}_later.parquet")
    for name in (CATALOGS, SCHEMAS, f"{TABLES}_later"):
        spark.createDataFrame([], LISTING_SCHEMAS[name.removesuffix("_later")]).write.parquet(f"{tmp_path}/{name}.parquet")

    sets = {k: {n.lower() for n in found} for k, found in names.items() if len(found) >= 3}
    pairs = {(a, b, None, None, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets if a < b}
    found = [tuple(r) for r in cc.near_copy_tables(spark, str(tmp_path), min_similarity=least).collect()]
    assert len(found) == len(set(found)) and set(found) == {pair for pair in pairs if pair[5] >= least}


def test_near_copies_gather_columns_by_table_at_once(spark, listing):
    """Columns go straight to their table's task, not one by one to drop repeated rows first."""
    plan = cc.near_copy_tables(spark, listing)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(table_id" in plan
    assert not re.search(r"hashpartitioning\(table_id#\d+L, name#", plan)
