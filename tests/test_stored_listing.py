"""A listing stored bucketed by table id answers the same questions without shuffling for joins."""

from __future__ import annotations

import pytest

from tablekit.operators import catalog
from tablekit.plans import catalog_reports as cr
from tablekit.sources.listing import read_listing, read_stored_listing, store_listing
from tablekit.sources.tables import create_schema
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def stored(spark, sf01):
    create_schema(spark, "listing_store_test")
    store_listing(spark, read_listing(spark, sf01), "listing_store_test", buckets=8)
    return read_stored_listing(spark, "listing_store_test")


@pytest.mark.parametrize(
    "question,sql",
    [
        (catalog.column_inventory, cr.CATALOG_COLUMN_INVENTORY_SQL),
        (catalog.catalog_overview, cr.CATALOG_OVERVIEW_SQL),
        (catalog.case_colliding_columns, cr.CASE_COLLIDING_COLUMNS_SQL),
        (catalog.column_type_census, cr.COLUMN_TYPE_CENSUS_SQL),
    ],
)
def test_same_answers(stored, sf01, question, sql):
    assert_same(question(stored), sf01, sql)


def test_join_needs_no_shuffle(spark, stored):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = catalog.column_inventory(stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
