"""Compare listed tables: between two exports, with each other, and with what they refer to.

The ``*_SQL`` constants state each result in SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import empty_if_null, full_name
from tablekit.plans.sql_commands import present_tables, register_folder, run_sql
from tablekit.sources.listing import read_listing
from tablekit.sources.tables import quote

LATER = "_later"

# Listed attributes by the kind of change that they show.
_ATTRIBUTES = {
    "renamed": ["table_name"],
    "moved": ["catalog_name", "schema_name"],
    "type": ["table_type"],
    "owner": ["owner"],
    "comment": ["comment"],
    "location": ["storage_location"],
}
_LISTED = [name for names in _ATTRIBUTES.values() for name in names]

CATALOG_CHANGE_REPORT_SQL = """
WITH a AS (SELECT DISTINCT table_id, coalesce(catalog_name, '') AS c, coalesce(schema_name, '') AS s, coalesce(table_name, '') AS t,
                  coalesce(table_type, '') AS y, coalesce(owner, '') AS o, coalesce(comment, '') AS m, coalesce(storage_location, '') AS l
           FROM meta_tables),
     b AS (SELECT DISTINCT table_id, coalesce(catalog_name, '') AS c, coalesce(schema_name, '') AS s, coalesce(table_name, '') AS t,
                  coalesce(table_type, '') AS y, coalesce(owner, '') AS o, coalesce(comment, '') AS m, coalesce(storage_location, '') AS l
           FROM meta_tables_later),
     j AS (SELECT table_id, a, b, b.c || '.' || b.s || '.' || b.t AS full_name FROM a JOIN b USING (table_id))
SELECT table_id, 'created' AS change, c || '.' || s || '.' || t AS full_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM b WHERE table_id NOT IN (SELECT table_id FROM a)
UNION ALL SELECT table_id, 'dropped', c || '.' || s || '.' || t, NULL, NULL FROM a WHERE table_id NOT IN (SELECT table_id FROM b)
UNION ALL SELECT table_id, 'renamed', full_name, a.t, b.t FROM j WHERE a.t <> b.t
UNION ALL SELECT table_id, 'moved', full_name, a.c || '.' || a.s, b.c || '.' || b.s FROM j WHERE a.c <> b.c OR a.s <> b.s
UNION ALL SELECT table_id, 'type', full_name, a.y, b.y FROM j WHERE upper(a.y) <> upper(b.y)
UNION ALL SELECT table_id, 'owner', full_name, a.o, b.o FROM j WHERE a.o <> b.o
UNION ALL SELECT table_id, 'comment', full_name, a.m, b.m FROM j WHERE a.m <> b.m
UNION ALL SELECT table_id, 'location', full_name, a.l, b.l FROM j WHERE a.l <> b.l
"""


def catalog_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables and views created, dropped or changed between a listing and its later export.

    One row per table and kind of change.  Tables are matched by id, so a renamed or
    moved table is not taken for a dropped and a created one.
    """

    def side(suffix: str, name: str) -> DataFrame:
        listed = read_listing(spark, source_dir, suffix).tables_with(*_LISTED)
        return listed.select("table_id", F.struct(*[empty_if_null(c).alias(c) for c in _LISTED]).alias(name))

    def change(kind: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), old.alias("old_value"), new.alias("new_value"))

    def compared(kind: str, names: list[str]) -> Column:
        old, new = ([F.col(f"{end}.{name}") for name in names] for end in ("old", "new"))
        fold = F.upper if kind == "type" else lambda value: value
        same = F.lit(True)
        for a, b in zip(old, new):
            same = same & (fold(a) == fold(b))
        return F.when(~same, change(kind, F.concat_ws(".", *old), F.concat_ws(".", *new)))

    nothing = F.lit(None).cast("string")
    found = (
        F.when(F.col("old").isNull(), F.array(change("created", nothing, nothing)))
        .when(F.col("new").isNull(), F.array(change("dropped", nothing, nothing)))
        .otherwise(F.array_compact(F.array(*[compared(*item) for item in _ATTRIBUTES.items()])))
    )
    now = F.coalesce("new", "old")
    return (
        side("", "old")
        .join(side(LATER, "new"), "table_id", "full")
        .select("table_id", full_name(now["catalog_name"], now["schema_name"], now["table_name"]).alias("full_name"), F.explode(found).alias("found"))
        .select("table_id", "found.change", "full_name", "found.old_value", "found.new_value")
    )


LISTING_INTEGRITY_SQL = """
SELECT 'schemas_without_catalog' AS check, count(DISTINCT schema_id) AS n_found
FROM meta_schemas s WHERE NOT EXISTS (SELECT 1 FROM meta_catalogs k WHERE k.catalog_name = s.catalog_name)
UNION ALL
SELECT 'schemas_without_tables', count(DISTINCT schema_id)
FROM meta_schemas s WHERE NOT EXISTS (SELECT 1 FROM meta_tables t WHERE t.schema_id = s.schema_id)
UNION ALL
SELECT 'tables_without_schema', count(DISTINCT table_id)
FROM meta_tables t WHERE NOT EXISTS (SELECT 1 FROM meta_schemas s WHERE s.schema_id = t.schema_id)
UNION ALL
SELECT 'tables_under_other_name', count(DISTINCT t.table_id)
FROM meta_tables t JOIN meta_schemas s ON t.schema_id = s.schema_id
WHERE t.catalog_name IS DISTINCT FROM s.catalog_name OR t.schema_name IS DISTINCT FROM s.schema_name
UNION ALL
SELECT 'tables_sharing_name', count(DISTINCT table_id)
FROM (SELECT table_id, min(table_id) OVER (PARTITION BY catalog_name, schema_name, table_name) AS first_id,
             max(table_id) OVER (PARTITION BY catalog_name, schema_name, table_name) AS last_id
      FROM meta_tables) t
WHERE first_id <> last_id
UNION ALL
SELECT 'tables_without_columns', count(DISTINCT table_id)
FROM meta_tables t WHERE NOT EXISTS (SELECT 1 FROM meta_columns c WHERE c.table_id = t.table_id)
UNION ALL
SELECT 'columns_without_table', count(*)
FROM (SELECT DISTINCT table_id, ordinal_position FROM meta_columns) c
WHERE NOT EXISTS (SELECT 1 FROM meta_tables t WHERE t.table_id = c.table_id)
"""


def listing_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many catalogs, schemas, tables and columns of a listing refer to something missing.

    All tables of the folder are registered, and one SQL statement runs the checks.
    """
    tables = present_tables(spark, source_dir)
    schema = register_folder(spark, source_dir, tables)
    named = ", ".join(f"{quote(name)} AS (TABLE {quote(schema)}.{quote(name)})" for name in tables)
    return run_sql(spark, f"WITH {named} {LISTING_INTEGRITY_SQL}")


NEAR_COPY_TABLES_SQL = """
WITH n AS (SELECT DISTINCT table_id, lower(column_name) AS name FROM meta_columns_later WHERE column_name IS NOT NULL),
     k AS (SELECT table_id, count(*) AS size FROM n GROUP BY 1 HAVING count(*) >= 3),
     p AS (SELECT a.table_id AS table_a, b.table_id AS table_b, count(*) AS n_shared
           FROM n a JOIN n b ON a.name = b.name AND a.table_id < b.table_id GROUP BY 1, 2),
     t AS (SELECT DISTINCT table_id, catalog_name || '.' || schema_name || '.' || table_name AS name FROM meta_tables_later)
SELECT table_a, table_b, ta.name AS name_a, tb.name AS name_b, n_shared,
       n_shared / (ka.size + kb.size - n_shared) AS similarity
FROM p JOIN k ka ON table_a = ka.table_id JOIN k kb ON table_b = kb.table_id
LEFT JOIN t ta ON table_a = ta.table_id LEFT JOIN t tb ON table_b = tb.table_id
WHERE n_shared / (ka.size + kb.size - n_shared) >= 0.8
"""


def near_copy_tables(
    spark: SparkSession, source_dir: str, min_columns: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Pairs of tables in the later listing whose sets of column names are nearly equal.

    Tables with the same names are compared once, as one set.  Two sets can only be
    similar enough if they share one of their rarest names, so only those are joined.
    """
    listing = read_listing(spark, source_dir, LATER)
    tables = (
        listing.raw_columns.filter("column_name IS NOT NULL")
        .groupBy("table_id")
        .agg(F.sort_array(F.collect_set(F.lower("column_name"))).alias("names"))
        .filter(F.size("names") >= min_columns)
    )
    # A digest stands for the names, which would have to be moved along with each id.
    first_alike = F.min("table_id").over(Window.partitionBy("digest"))
    members = tables.select("table_id", F.sha2(F.to_json("names"), 256).alias("digest")).select(first_alike.alias("set"), "table_id")

    rarity = tables.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    sets = (
        tables.groupBy("names")
        .agg(F.min("table_id").alias("set"))
        .select("set", F.explode("names").alias("name"))
        .join(rarity, "name")
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(F.struct("n", "name")))["name"].alias("names"))
    )

    size = F.size("names")
    # A set's overlap with a similar one leaves out at most this many of its names.
    beyond = size - F.ceil(size * F.lit(min_similarity) - F.lit(1e-9)).cast("int")
    rare = sets.select("set", size.alias("size"), F.posexplode(F.slice("names", F.lit(1), beyond + 1)).alias("before", "name"))
    a, b = rare.toDF("a", "size_a", "before_a", "name"), rare.toDF("b", "size_b", "before_b", "name")
    # From the first shared name on, two sets share no more names than either has left.
    most = F.least(F.col("size_a") - F.col("before_a"), F.col("size_b") - F.col("before_b"))
    close = most / (F.col("size_a") + F.col("size_b") - most) >= min_similarity
    candidates = a.join(b, "name").filter((F.col("a") < F.col("b")) & close).select("a", "b").distinct()

    shared = F.size(F.array_intersect("names_a", "names_b"))
    compared = (
        candidates.join(sets.toDF("a", "names_a"), "a")
        .join(sets.toDF("b", "names_b"), "b")
        .select("a", "b", shared.alias("n_shared"), (F.size("names_a") + F.size("names_b") - shared).alias("n_all"))
    )
    similar = compared.union(sets.select("set", "set", size, size))
    similar = similar.withColumn("similarity", F.col("n_shared") / F.col("n_all")).filter(F.col("similarity") >= min_similarity)

    pairs = (
        similar.join(members.toDF("a", "id_a"), "a")
        .join(members.toDF("b", "id_b"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b")))
        .select(F.least("id_a", "id_b").alias("table_a"), F.greatest("id_a", "id_b").alias("table_b"), "n_shared", "similarity")
    )
    listed = listing.tables_with("catalog_name", "schema_name", "table_name")
    listed = listed.select("table_id", full_name("catalog_name", "schema_name", "table_name").alias("name"))
    return (
        pairs.join(listed.toDF("table_a", "name_a"), "table_a", "left")
        .join(listed.toDF("table_b", "name_b"), "table_b", "left")
        .select("table_a", "table_b", "name_a", "name_b", F.col("n_shared").cast("long").alias("n_shared"), "similarity")
    )
