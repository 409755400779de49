"""Questions about a catalog listing, answered as distributed DataFrame queries.

Every function takes a ``Listing`` -- the four listing tables -- so the same
code serves an exported listing and a live session catalog.  Listed copies
of a table or column count once.  Per-table column counts are aggregated
before they are joined to tables, so the join carries one row per table,
not one per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import (
    MICROS_PER_DAY,
    calendar_month,
    calendar_year,
    empty_if_null,
    full_name,
    is_blank,
    micros_between,
    strip_white_space,
    type_family,
)
from tablekit.sources.listing import Listing, name_condition

VIEW_TYPES = ("VIEW", "MATERIALIZED_VIEW")
DEFAULT_LIMIT = 50


class CatalogObjectNotFound(LookupError):
    """A catalog, schema or table named by the caller is not in the listing."""


def check_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")


def first_rows(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    """``df`` sorted by ``order``; the first ``limit`` rows, or all when ``limit`` is None."""
    check_limit(limit)
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)


def _require(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise CatalogObjectNotFound(f"{what} is not in the catalog listing")


def table_names(listing: Listing) -> DataFrame:
    """``table_id`` and ``full_name`` of every listed table."""
    return listing.tables_with("catalog_name", "schema_name", "table_name").select(
        "table_id", full_name("catalog_name", "schema_name", "table_name").alias("full_name")
    )


def columns_per_table(listing: Listing) -> DataFrame:
    """``table_id`` and ``n_columns``: distinct positions listed for the table."""
    return listing.raw_columns.groupBy("table_id").agg(
        F.count_distinct("ordinal_position").alias("n_columns")
    )


def list_catalogs(listing: Listing, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Catalog names and comments (empty when missing), by name in code-point order."""
    rows = listing.catalogs.select(
        F.col("catalog_name").alias("name"), empty_if_null("comment").alias("comment")
    )
    return first_rows(rows, [F.col("name")], limit)


def list_schemas(
    listing: Listing, catalog: str, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Schemas of ``catalog`` (matched exactly), by name then id; an unknown catalog raises."""
    check_limit(limit)
    _require(listing.catalogs.filter(F.col("catalog_name") == F.lit(catalog)), f"catalog {catalog!r}")
    rows = listing.schemas.filter(F.col("catalog_name") == F.lit(catalog))
    ordered = first_rows(rows, [F.col("schema_name"), F.col("schema_id")], limit)
    return ordered.select(
        F.col("schema_name").alias("name"), empty_if_null("comment").alias("comment")
    )


def list_tables(
    listing: Listing, catalog: str, schema: str, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Tables and views of one schema, by name then id; an unknown schema raises."""
    check_limit(limit)
    in_schema = (F.col("catalog_name") == F.lit(catalog)) & (F.col("schema_name") == F.lit(schema))
    _require(listing.schemas.filter(in_schema), f"schema {catalog}.{schema}")
    rows = listing.tables_with("table_name", "table_type", where=in_schema)
    ordered = first_rows(rows, [F.col("table_name"), F.col("table_id")], limit)
    return ordered.select(
        F.col("table_name").alias("name"), empty_if_null("table_type").alias("table_type")
    )


def describe_table(listing: Listing, name: str) -> DataFrame:
    """One row per table listed under the three-part ``name``, with its columns in order.

    ``columns`` is an array of (name, type, comment) structs by position; a
    table without column rows gets an empty array.  An unknown name raises.
    The matching table ids (one per listed table of that name) are looked up
    first, so only their column rows are read.
    """
    matches = listing.tables_with(
        "catalog_name", "schema_name", "table_name", "table_type", "comment",
        where=name_condition(name),
    )
    ids = [row["table_id"] for row in matches.select("table_id").collect()]
    if not ids:
        raise CatalogObjectNotFound(f"table {name!r} is not in the catalog listing")
    columns = listing.columns_of(ids, "column_name", "type_text", "comment").select(
        "table_id",
        F.struct(
            F.col("ordinal_position").alias("position"),
            F.col("column_name").alias("name"),
            F.col("type_text").alias("type"),
            empty_if_null("comment").alias("comment"),
        ).alias("column"),
    )
    described = (
        matches.join(columns, "table_id", "left")
        .groupBy("table_id", "catalog_name", "schema_name", "table_name", "table_type", "comment")
        .agg(F.array_sort(F.collect_list("column")).alias("columns"))
    )
    return described.select(
        full_name("catalog_name", "schema_name", "table_name").alias("name"),
        empty_if_null("table_type").alias("table_type"),
        empty_if_null("comment").alias("comment"),
        F.transform(
            "columns",
            lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"), c["comment"].alias("comment")),
        ).alias("columns"),
    )


def catalog_overview(listing: Listing) -> DataFrame:
    """Per catalog: distinct schemas, tables, views and columns; empty catalogs give zeros."""
    schemas = listing.schemas.groupBy("catalog_name").agg(
        F.count_distinct("schema_id").alias("n_schemas")
    )
    tables = (
        listing.tables_with("catalog_name", "table_type")
        .join(columns_per_table(listing), "table_id", "left")
        .groupBy("catalog_name")
        .agg(
            F.count(F.lit(1)).alias("n_tables"),
            F.count(F.when(F.upper("table_type").isin(*VIEW_TYPES), True)).alias("n_views"),
            F.sum("n_columns").alias("n_columns"),
        )
    )
    overview = (
        listing.catalogs.select("catalog_name")
        .join(schemas, "catalog_name", "left")
        .join(tables, "catalog_name", "left")
    )
    return overview.select(
        "catalog_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_schemas", "n_tables", "n_views", "n_columns")
        ],
    )


def owner_inventory(listing: Listing) -> DataFrame:
    """Per owner (NULL is one owner): tables owned and how many lack a comment."""
    return listing.tables_with("owner", "comment").groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.count(F.when(is_blank("comment"), True)).alias("n_undocumented"),
    )


def case_colliding_columns(listing: Listing) -> DataFrame:
    """Columns of one table whose names are equal when lower-cased, with their positions."""
    folded = listing.columns_with("column_name").select(
        "table_id", "ordinal_position", F.lower("column_name").alias("folded_name")
    )
    groups = (
        folded.groupBy("table_id", "folded_name")
        .agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.array_sort(F.collect_list("ordinal_position")).alias("positions"),
        )
        .filter(F.col("n_columns") >= 2)
    )
    return groups.join(table_names(listing), "table_id").select(
        "table_id", "full_name", "folded_name", "n_columns", "positions"
    )


def tables_created_by_month(listing: Listing) -> DataFrame:
    """Tables created per catalog and calendar month, by catalog, year and month."""
    return (
        listing.tables_with("catalog_name", "created_at")
        .select(
            "catalog_name",
            calendar_year("created_at").alias("created_year"),
            calendar_month("created_at").alias("created_month"),
        )
        .groupBy("catalog_name", "created_year", "created_month")
        .agg(F.count(F.lit(1)).alias("n_tables"))
        .orderBy("catalog_name", "created_year", "created_month")
    )


def column_inventory(listing: Listing) -> DataFrame:
    """One row per listed column of every listed table, with the table's full name."""
    columns = listing.columns_with("column_name", "type_text", "comment", "nullable")
    return columns.join(table_names(listing), "table_id").select(
        "table_id",
        "full_name",
        "ordinal_position",
        "column_name",
        "type_text",
        empty_if_null("comment").alias("comment"),
        "nullable",
    )


def schema_table_counts(listing: Listing) -> DataFrame:
    """Distinct tables per catalog, schema and upper-cased type (NULL type kept)."""
    return (
        listing.tables_with("catalog_name", "schema_name", "table_type")
        .select("catalog_name", "schema_name", F.upper("table_type").alias("table_type"))
        .groupBy("catalog_name", "schema_name", "table_type")
        .agg(F.count(F.lit(1)).alias("n_tables"))
    )


def undocumented_tables(listing: Listing) -> DataFrame:
    """Tables and views whose comment is missing, empty or only white space."""
    tables = listing.tables_with(
        "catalog_name", "schema_name", "table_name", "table_type", "owner", "comment"
    )
    return tables.filter(is_blank("comment")).select(
        "table_id",
        full_name("catalog_name", "schema_name", "table_name").alias("full_name"),
        "table_type",
        "owner",
    )


def column_search(listing: Listing, needle: str) -> DataFrame:
    """Columns whose name contains ``needle`` as plain text, ignoring case."""
    if not needle:
        raise ValueError("needle must be a non-empty text")
    matches = listing.columns_with(
        "column_name", "type_text", where=F.lower("column_name").contains(F.lower(F.lit(needle)))
    )
    return matches.join(table_names(listing), "table_id").select(
        "table_id", "full_name", "ordinal_position", "column_name", "type_text"
    )


def column_type_census(listing: Listing) -> DataFrame:
    """Columns and tables per declared type family (``decimal``, ``map``, ``string``...).

    Columns are counted per (family, table) first and those counts summed per
    family, so both figures come from plain partial aggregates; a family
    holding most columns still moves one row per table and split.
    """
    per_table = (
        listing.columns_with("type_text")
        .select("table_id", type_family("type_text").alias("type_family"))
        .groupBy("type_family", "table_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_table.groupBy("type_family").agg(
        F.sum("n").alias("n_columns"), F.count("table_id").alias("n_tables")
    )


def widest_tables(listing: Listing, k: int = 20) -> DataFrame:
    """The ``k`` listed tables with most columns; ties by full name, then id."""
    if k < 0:
        raise ValueError("k must not be negative")
    widths = table_names(listing).join(columns_per_table(listing), "table_id", "left").select(
        "table_id",
        "full_name",
        F.coalesce(F.col("n_columns"), F.lit(0)).cast("bigint").alias("n_columns"),
    )
    return widths.orderBy(F.desc("n_columns"), "full_name", "table_id").limit(k)


def stale_tables(listing: Listing, as_of: dt.datetime | str, days: int = 365) -> DataFrame:
    """Tables whose last change (update, else creation) is over ``days`` days before ``as_of``."""
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz")
    last_change = F.coalesce(F.col("updated_at"), F.col("created_at"))
    idle_micros = micros_between(last_change, cutoff)
    tables = listing.tables_with(
        "catalog_name", "schema_name", "table_name", "table_type", "owner", "created_at", "updated_at"
    )
    return tables.filter(idle_micros > F.lit(days * MICROS_PER_DAY)).select(
        "table_id",
        full_name("catalog_name", "schema_name", "table_name").alias("full_name"),
        "table_type",
        "owner",
        last_change.alias("last_change"),
        (idle_micros / F.lit(MICROS_PER_DAY)).cast("bigint").alias("idle_days"),
    )


def catalog_growth_by_schema(listing: Listing) -> DataFrame:
    """Tables created per schema and calendar month, with the schema's running total.

    The running total is a window over the monthly counts, so it sorts a few
    rows per schema, never the tables themselves.
    """
    monthly = (
        listing.tables_with("catalog_name", "schema_name", "created_at")
        .select(
            "catalog_name",
            "schema_name",
            calendar_year("created_at").alias("created_year"),
            calendar_month("created_at").alias("created_month"),
        )
        .groupBy("catalog_name", "schema_name", "created_year", "created_month")
        .agg(F.count(F.lit(1)).alias("n_created"))
    )
    growth = (
        Window.partitionBy("catalog_name", "schema_name")
        .orderBy("created_year", "created_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("n_total", F.sum("n_created").over(growth))


def column_documentation_by_schema(listing: Listing) -> DataFrame:
    """Per schema: listed columns of its listed tables, and how many carry a real comment.

    Column rows are counted per table first, so the join to the tables moves
    one row per table, however wide a table is.
    """
    per_table = (
        listing.columns_with("comment")
        .groupBy("table_id")
        .agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.count(F.when(~is_blank("comment"), True)).alias("n_documented"),
        )
    )
    tables = listing.tables_with("catalog_name", "schema_name")
    return (
        per_table.join(tables, "table_id")
        .groupBy("catalog_name", "schema_name")
        .agg(
            F.sum("n_columns").alias("n_columns"),
            F.sum("n_documented").alias("n_documented"),
        )
        .withColumn("documented_share", F.col("n_documented") / F.col("n_columns"))
    )


def _column_types(listing: Listing) -> DataFrame:
    """One row per column: ``column_key`` (table full name, column name) and its types.

    Types are trimmed and lower-cased, so a re-export that only changes case
    is not a change.  A name listed more than once in a table keeps all its
    types, sorted and joined by commas; a column without a type gets NULL.
    The key is one struct, never NULL itself, whose equality matches NULL
    parts; grouping and joining on it lets the join reuse the grouping's
    partitioning.
    """
    types = F.array_sort(F.collect_set(F.lower(strip_white_space("type_text"))))
    return (
        listing.columns_with("column_name", "type_text")
        .join(table_names(listing), "table_id")
        .groupBy(F.struct("full_name", "column_name").alias("column_key"))
        .agg(types.alias("types"))
        .select("column_key", F.when(F.size("types") > 0, F.array_join("types", ",")).alias("type"))
    )


def column_changes(before: Listing, after: Listing) -> DataFrame:
    """Columns added, dropped or retyped between two listings of the same catalog.

    Columns are matched by table full name and exact column name (NULL names
    match NULL).  ``change`` is ``added`` (only in ``after``), ``dropped``
    (only in ``before``) or ``retyped`` (normalized types differ).  Each side
    is first reduced to one row per column, so the full outer join pairs at
    most one row with one row, and both sides are shuffled once, by column.
    """
    old = _column_types(before).select(
        "column_key", F.col("type").alias("before_type"), F.lit(True).alias("_in_before")
    )
    new = _column_types(after).select(
        "column_key", F.col("type").alias("after_type"), F.lit(True).alias("_in_after")
    )
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("added"))
        .when(F.col("_in_after").isNull(), F.lit("dropped"))
        .when(~F.col("before_type").eqNullSafe(F.col("after_type")), F.lit("retyped"))
    )
    return (
        old.join(new, "column_key", "full_outer")
        .select(
            F.col("column_key.full_name").alias("full_name"),
            F.col("column_key.column_name").alias("column_name"),
            change.alias("change"),
            "before_type",
            "after_type",
        )
        .filter(F.col("change").isNotNull())
    )


def schema_ownership_spread(listing: Listing) -> DataFrame:
    """Per listed schema: tables it holds, how many another principal owns, and how many owners.

    A table counts as owned by another principal when its owner differs from
    the schema's (NULL differs from a name; two NULLs match).  Tables are
    counted per (schema, owner) before the join to the schemas, so the join
    carries one row per owner of a schema.  A schema without tables gets zeros.
    """
    per_owner = (
        listing.tables_with("schema_id", "owner")
        .groupBy("schema_id", F.col("owner").alias("table_owner"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    schemas = listing.schemas.select(
        "schema_id", "catalog_name", "schema_name", F.col("owner").alias("schema_owner")
    )
    foreign = F.col("n").isNotNull() & ~F.col("table_owner").eqNullSafe(F.col("schema_owner"))
    return (
        schemas.join(per_owner, "schema_id", "left")
        .groupBy("schema_id", "catalog_name", "schema_name", "schema_owner")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("n_tables"),
            F.coalesce(F.sum(F.when(foreign, F.col("n"))), F.lit(0).cast("bigint")).alias(
                "n_foreign_owned"
            ),
            F.count("table_owner").alias("n_table_owners"),
        )
    )
