"""A table's real columns against a small hand-built listing of them."""

from __future__ import annotations

from tablekit.plans.trip_jobs import schema_drift


def test_names_that_differ_in_case_are_one_row(spark):
    data = spark.createDataFrame([], "id long, fare double, flag string, extra int")
    listed = [("ID", "BIGINT"), ("fare", "double"), ("Fare", "int"), ("flag", " string "), ("flag", " string "), ("gone", "int")]
    found = schema_drift(spark, data, spark.createDataFrame(listed, "column_name string, type_text string"))
    assert sorted(tuple(r) for r in found.fillna("none").collect()) == [
        ("extra", "none", "int", "missing_in_listing"),
        ("fare", "double, int", "double", "type_differs"),
        ("flag", " string ", "string", "match"),
        ("gone", "int", "none", "missing_in_data"),
        ("id", "BIGINT", "bigint", "match"),
    ]
