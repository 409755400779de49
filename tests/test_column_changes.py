"""Column change review between two listing exports, on small hand-built listings."""

from __future__ import annotations

import datetime as dt

from tablekit.operators.catalog import column_changes
from tablekit.plans import catalog_reports as cr
from tablekit.sources.listing import (
    CATALOGS,
    COLUMNS,
    LISTING_SCHEMAS,
    SCHEMAS,
    TABLES,
    Listing,
    read_listing,
)

WHEN = dt.datetime(2024, 1, 1)


def table_row(table_id, catalog, schema, name):
    return (table_id, 1, catalog, schema, name, "MANAGED", None, "ops", None, WHEN, WHEN)


def make_listing(spark, tables, columns):
    return Listing(
        catalogs=spark.createDataFrame([], LISTING_SCHEMAS[CATALOGS]),
        schemas=spark.createDataFrame([], LISTING_SCHEMAS[SCHEMAS]),
        raw_tables=spark.createDataFrame(tables, LISTING_SCHEMAS[TABLES]),
        raw_columns=spark.createDataFrame(columns, LISTING_SCHEMAS[COLUMNS]),
    )


BEFORE_TABLES = [
    table_row(1, "main", "taxi", "trips"),
    table_row(1, "main", "taxi", "trips"),  # listed twice, identically
    table_row(2, "main", "taxi", "zones"),
    table_row(3, "main", "taxi", "old_name"),
    table_row(4, None, "taxi", "no_catalog"),
]
BEFORE_COLUMNS = [
    (1, 1, "trip_id", "bigint", None, False),
    (1, 1, "trip_id", "bigint", None, False),  # listed twice, identically
    (1, 2, "fare", "double", None, True),
    (1, 3, "Fare", "int", None, True),  # differs from "fare" only in case
    (1, 4, "flag", "STRING", None, True),
    (1, 5, "legacy", "int", None, True),
    (2, 1, "zone_id", "int", None, False),
    (2, 2, "zone_id", "string", None, False),  # one name at two positions
    (3, 1, "id", "bigint", None, False),
    (4, 1, None, None, None, True),
    (99, 1, "orphan", "int", None, True),  # no listed table: not compared
]

AFTER_TABLES = [
    table_row(1, "main", "taxi", "trips"),
    table_row(2, "main", "taxi", "zones"),
    table_row(5, "main", "taxi", "new_name"),  # the old table under a new name
    table_row(4, None, "taxi", "no_catalog"),
]
AFTER_COLUMNS = [
    (1, 1, "trip_id", "bigint", None, False),
    (1, 2, "fare", "decimal(9,2)", None, True),
    (1, 3, "Fare", "int", None, True),
    (1, 4, "flag", " string ", None, True),  # only case and padding changed
    (1, 6, "tip", "double", None, True),
    (2, 1, "zone_id", "string", None, False),
    (2, 2, "zone_id", "int", None, False),
    (5, 1, "id", "bigint", None, False),
    (4, 1, None, None, None, True),
]

EXPECTED = {
    ("main.taxi.trips", "fare", "retyped", "double", "decimal(9,2)"),
    ("main.taxi.trips", "legacy", "dropped", "int", None),
    ("main.taxi.trips", "tip", "added", None, "double"),
    ("main.taxi.old_name", "id", "dropped", "bigint", None),
    ("main.taxi.new_name", "id", "added", None, "bigint"),
}


def rows(df):
    return {tuple(r) for r in df.collect()}


def brute_force(before_tables, before_columns, after_tables, after_columns):
    """The same comparison in plain Python, for the hand-built rows."""

    def types(tables, columns):
        names = {}
        for t in tables:
            name = None if None in t[2:5] else ".".join(t[2:5])
            names[t[0]] = name
        out = {}
        for table_id, _, column, type_text, _, _ in columns:
            if table_id not in names:
                continue
            kinds = out.setdefault((names[table_id], column), set())
            if type_text is not None:
                kinds.add(type_text.strip().lower())
        return {k: ",".join(sorted(v)) or None for k, v in out.items()}

    old = types(before_tables, before_columns)
    new = types(after_tables, after_columns)
    result = set()
    for key in old.keys() | new.keys():
        if key not in new:
            result.add((*key, "dropped", old[key], None))
        elif key not in old:
            result.add((*key, "added", None, new[key]))
        elif old[key] != new[key]:
            result.add((*key, "retyped", old[key], new[key]))
    return result


def test_changes_on_hand_built_listings(spark):
    before = make_listing(spark, BEFORE_TABLES, BEFORE_COLUMNS)
    after = make_listing(spark, AFTER_TABLES, AFTER_COLUMNS)
    got = rows(column_changes(before, after))
    assert got == EXPECTED
    assert got == brute_force(BEFORE_TABLES, BEFORE_COLUMNS, AFTER_TABLES, AFTER_COLUMNS)


def test_a_listing_against_itself_has_no_changes(spark, odd):
    listing = read_listing(spark, odd)
    assert column_changes(listing, listing).count() == 0


def test_every_column_is_added_to_an_empty_listing(spark):
    empty = make_listing(spark, [], [])
    after = make_listing(spark, AFTER_TABLES, AFTER_COLUMNS)
    got = rows(column_changes(empty, after))
    assert {r[2] for r in got} == {"added"}
    assert got == brute_force([], [], AFTER_TABLES, AFTER_COLUMNS)


def test_two_export_folders(spark, tmp_path):
    folders = []
    for side, (tables, columns) in {
        "before": (BEFORE_TABLES, BEFORE_COLUMNS),
        "after": (AFTER_TABLES, AFTER_COLUMNS),
    }.items():
        listing = make_listing(spark, tables, columns)
        folder = str(tmp_path / side)
        for frame, name in (
            (listing.catalogs, CATALOGS),
            (listing.schemas, SCHEMAS),
            (listing.raw_tables, TABLES),
            (listing.raw_columns, COLUMNS),
        ):
            frame.write.parquet(f"{folder}/{name}.parquet")
        folders.append(folder)
    assert rows(cr.table_column_changes(spark, *folders)) == EXPECTED
