"""SQL statements pass through unchanged: filters, joins, subqueries, rollups, windows, set operations."""

from __future__ import annotations

import pytest

from tablekit.plans.sql_commands import register_folder, run_sql
from tests.oracle import assert_same

STATEMENTS = {
    "predicates": "SELECT o_orderkey FROM orders WHERE o_orderstatus IN ('F', 'P') "
    "AND o_totalprice BETWEEN 1000 AND 50000 AND o_orderpriority LIKE '1%'",
    "equi_join": "SELECT n_name, count(*) AS n FROM customer JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name",
    "outer_theta_join": "SELECT a.r_name, count(b.r_regionkey) AS n FROM region a "
    "LEFT JOIN region b ON a.r_regionkey < b.r_regionkey GROUP BY a.r_name",
    "semi_join": "SELECT o_orderkey FROM orders WHERE EXISTS "
    "(SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey AND l_quantity = 50)",
    "anti_join": "SELECT o_orderkey FROM orders WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)",
    "rollup_distinct": "SELECT l_returnflag, l_linestatus, count(DISTINCT l_partkey) AS n FROM lineitem "
    "GROUP BY ROLLUP (l_returnflag, l_linestatus)",
    "windows": "SELECT event_id, CAST(row_number() OVER w AS BIGINT) AS seq, lag(event_type) OVER w AS previous "
    "FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)",
    "set_operation": "SELECT o_orderkey FROM orders EXCEPT SELECT l_orderkey FROM lineitem",
    "cte_strings": "WITH t AS (SELECT lower(substr(c_mktsegment, 1, 3)) AS code FROM customer) "
    "SELECT code, count(*) AS n FROM t GROUP BY code HAVING count(*) > 1",
}

TABLES = ["orders", "customer", "nation", "region", "lineitem", "events"]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_statement_matches_duckdb(spark, sf01, name):
    schema = register_folder(spark, sf01, TABLES)
    spark.catalog.setCurrentDatabase(schema)
    try:
        result = run_sql(spark, STATEMENTS[name])
        assert_same(result, sf01, STATEMENTS[name])
    finally:
        spark.catalog.setCurrentDatabase("default")
