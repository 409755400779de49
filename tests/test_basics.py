"""Single-step operations against their SQL statements; sorted ones also in order."""

from __future__ import annotations

import pytest

from tablekit.plans import basics as b
from tablekit.plans import job_chain, sql_commands
from tests.oracle import assert_same

CASES = [
    ("table_scan", b.table_scan, b.TABLE_SCAN_SQL, False),
    ("sql_query", b.sql_query, b.SQL_QUERY_SQL, False),
    ("collect_records", b.collect_records, b.COLLECT_RECORDS_SQL, False),
    ("table_sink", b.table_sink, b.TABLE_SINK_SQL, False),
    ("derive_column", b.derive_column, b.DERIVE_COLUMN_SQL, False),
    ("project_alias", b.project_alias, b.PROJECT_ALIAS_SQL, False),
    ("row_count", b.row_count, b.ROW_COUNT_SQL, False),
    ("group_count", b.group_count, b.GROUP_COUNT_SQL, False),
    ("group_avg", b.group_avg, b.GROUP_AVG_SQL, False),
    ("group_multi_key", b.group_multi_key, b.GROUP_MULTI_KEY_SQL, False),
    ("sort_ascending", b.sort_ascending, b.SORT_ASCENDING_SQL, True),
    ("sort_descending", b.sort_descending, b.SORT_DESCENDING_SQL, True),
    ("top_k", b.top_k, b.TOP_K_SQL, True),
    ("date_year", b.date_year, b.DATE_YEAR_SQL, False),
    ("math_round", b.math_round, b.MATH_ROUND_SQL, False),
    ("query_timestamp", b.query_timestamp, b.QUERY_TIMESTAMP_SQL, False),
    ("yearly_summary", b.yearly_summary, b.YEARLY_SUMMARY_SQL, True),
    ("group_summary", b.group_summary, b.GROUP_SUMMARY_SQL, False),
    ("ranked_summary", b.ranked_summary_report, b.RANKED_SUMMARY_SQL, True),
    ("sql_command", sql_commands.flag_counts_command, sql_commands.FLAG_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql, ordered):
    source = request.getfixturevalue(folder)
    tolerance = 0.01 + 1e-9 if "round(" in sql else 0.0
    assert_same(query(spark, source), source, sql, ordered, tolerance)


def test_sql_command_delivers_records(spark, sf001):
    delivered = []
    schema = sql_commands.register_folder(spark, sf001)
    result = sql_commands.sql_command(
        spark, f"SELECT vendor_id, count(*) AS n FROM `{schema}`.trips GROUP BY vendor_id", delivered.append
    )
    assert sorted(map(repr, delivered)) == sorted(repr(r.asDict()) for r in result.collect())


def test_sql_command_passes_any_statement_through(spark, sf001):
    schema = sql_commands.register_folder(spark, sf001, ["trips", "meta_tables"])
    joined = sql_commands.run_sql(
        spark,
        f"SELECT count(*) AS n FROM `{schema}`.meta_tables a JOIN `{schema}`.meta_tables b "
        "ON a.table_id = b.table_id WHERE a.table_type IS NOT NULL",
    )
    assert joined.first()["n"] > 0


def test_chain_stops_at_first_failure_and_parallel_runs_all(spark, sf001, tmp_path):
    ran = []

    def ok(name):
        return lambda s: ran.append(name) or s.read.parquet(f"{sf001}/trips.parquet").count()

    def boom(_):
        raise RuntimeError("task failed on purpose")

    chained = job_chain.run_tasks(spark, [("a", ok("a")), ("b", boom), ("c", ok("c"))]).collect()
    assert [(r.task, r.status) for r in chained] == [("a", "succeeded"), ("b", "failed"), ("c", "skipped")]
    assert ran == ["a"]
    script = tmp_path / "task.py"
    script.write_text("spark.range(10).count()\n")
    parallel = job_chain.run_tasks(
        spark, [("x", ok("x")), ("y", str(script)), ("z", boom)], parallel=True
    ).collect()
    assert [(r.task, r.status) for r in parallel] == [("x", "succeeded"), ("y", "succeeded"), ("z", "failed")]


def test_trips_load_chain(spark, sf001):
    outcomes = job_chain.trips_load_chain(spark, sf001).collect()
    assert [r.status for r in outcomes] == ["succeeded"] * 3
