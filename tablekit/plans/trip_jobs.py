"""Jobs over the raw trip feed: yearly ETL, SQL report, ranking, dedup, validation, profiling.

Jobs that store results write Parquet tables by name and return the stored
table read back, so the caller's next action reads the written result
instead of recomputing the plan from the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit import workspace
from tablekit.functions.columns import strip_white_space
from tablekit.plans.trip_reports import DROPOFF, PICKUP, trips_by_year_and_vendor, zip_ranking
from tablekit.sources.listing import name_condition, read_listing
from tablekit.sources.tables import (
    quote,
    records,
    register_parquet,
    results_schema,
    write_table,
)
from tablekit.sources.trips import TRIP_COLUMNS, TRIPS, TRIPS_SCHEMA, check_schema, read_trips


def _trips_table(spark: SparkSession, source_dir: str) -> str:
    """Register the feed's Parquet file in the catalog and return its table name."""
    schema = register_parquet(spark, source_dir, [TRIPS])
    return f"{quote(schema)}.{quote(TRIPS)}"


def _result_table(spark: SparkSession, name: str) -> str:
    return f"{quote(results_schema(spark))}.{quote(name)}"


# ---------------------------------------------------------------- yearly ETL

TRIPS_YEARLY_ETL_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, vendor_id,
       count(*) AS total_trips, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


@dataclass(frozen=True)
class EtlReport:
    input_rows: int
    output_table: str


def run_yearly_etl(
    spark: SparkSession, source_table: str, output_table: str, show_rows: int = 50
) -> EtlReport:
    """Read ``source_table`` by name, summarize per pickup year and vendor, store it.

    Reports the input row count, replaces ``output_table`` with the summary,
    and shows its first ``show_rows`` rows from the stored table, so the
    summary is computed once.
    """
    trips = spark.read.table(source_table)
    input_rows = trips.count()
    print(f"Row count: {input_rows}")
    write_table(trips_by_year_and_vendor(trips), output_table, mode="overwrite")
    spark.read.table(output_table).orderBy(
        F.asc_nulls_first("trip_year"), F.asc_nulls_first("vendor_id")
    ).show(show_rows)
    return EtlReport(input_rows, output_table)


def trips_yearly_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly trips-per-vendor ETL over the feed in ``source_dir``; returns the stored summary."""
    report = run_yearly_etl(
        spark, _trips_table(spark, source_dir), _result_table(spark, "trips_yearly_summary")
    )
    return spark.read.table(report.output_table).orderBy(
        F.asc_nulls_first("trip_year"), F.asc_nulls_first("vendor_id")
    )


# ------------------------------------------------------- SQL vendor report

VENDOR_TRIP_REPORT_SQL = """
SELECT vendor_id, count(*) AS trips, avg(trip_distance) AS avg_dist
FROM trips GROUP BY vendor_id
"""


def vendor_report_statement(table: str) -> str:
    """The vendor summary as one SQL statement over ``table``."""
    return (
        "SELECT vendor_id, COUNT(*) AS trips, AVG(trip_distance) AS avg_dist "
        f"FROM {table} GROUP BY vendor_id"
    )


def deliver(df: DataFrame, on_record=print) -> DataFrame:
    """Materialize ``df`` once, hand each row to ``on_record`` as a dict, return it.

    The result is checkpointed to the shared folder, so handing out the records
    and any later action read the stored rows instead of re-running the query.
    """
    workspace.ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    for record in records(stored):
        on_record(record)
    return stored


def vendor_trip_report(spark: SparkSession, source_dir: str, on_record=print) -> DataFrame:
    """Preview ten trips, summarize trips per vendor in SQL, deliver every row as a record."""
    table = _trips_table(spark, source_dir)
    spark.read.table(table).show(10)
    return deliver(spark.sql(vendor_report_statement(table)), on_record)


# ------------------------------------------------------------ zip ranking

ZIP_RANKING_REPORT_SQL = """
SELECT pickup_zip, count(*) AS trips, round(avg(trip_distance), 2) AS avg_dist
FROM trips GROUP BY pickup_zip ORDER BY trips DESC, pickup_zip NULLS FIRST
"""


def zip_ranking_report(spark: SparkSession, source_dir: str, shown: int = 20) -> DataFrame:
    """Check the session, preview five trips, rank every pickup zip, display the top rows."""
    spark.sql("SELECT 1 AS ok").collect()
    trips = spark.read.table(_trips_table(spark, source_dir))
    trips.show(5)
    workspace.ensure_checkpoint_dir(spark)
    ranked = zip_ranking(trips).checkpoint(eager=True)
    ranked.show(shown)
    return ranked


# ------------------------------------------------------------------ dedup

TRIPS_DEDUP_SQL = "SELECT DISTINCT * FROM trips"


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip.  Re-deliveries of a trip are identical rows, so this is a distinct.

    Planned as a hash aggregate keyed by the row with a partial step per input
    split, so copies meeting in one split, however many, collapse before the
    shuffle; no sort is involved.
    """
    return trips.distinct()


def trips_dedup(spark: SparkSession, source_dir: str, output_name: str = "trips_deduped") -> DataFrame:
    """Store the feed without repeated deliveries as a table and return it."""
    table = _result_table(spark, output_name)
    write_table(dedupe_trips(read_trips(spark, source_dir)), table, mode="overwrite")
    return spark.read.table(table)


# ------------------------------------------------------------ clean load

# Reasons a record is quarantined, in the order the rules are tried.
REJECT_REASONS = ("missing_pickup", "dropoff_before_pickup", "negative_distance")

TRIPS_CLEAN_LOAD_SQL = """
SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       fare_amount, pickup_zip, dropoff_zip, upper(trim(store_and_fwd_flag)) AS store_and_fwd_flag,
       ingested_at
FROM (SELECT DISTINCT * FROM trips) t
WHERE tpep_pickup_datetime IS NOT NULL
  AND NOT coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false)
  AND NOT coalesce(trip_distance < 0, false)
"""


def reject_reason() -> Column:
    """The first broken rule of a trip record, or NULL when it is clean."""
    return (
        F.when(F.col(PICKUP).isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col(DROPOFF) < F.col(PICKUP), F.lit(REJECT_REASONS[1]))
        .when(F.col("trip_distance") < 0, F.lit(REJECT_REASONS[2]))
    )


@dataclass(frozen=True)
class LoadReport:
    clean_rows: int
    rejected_rows: int
    clean_table: str
    quarantine_table: str
    location: str


QUARANTINE_SCHEMA = T.StructType(TRIPS_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def point_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Make ``name`` an external Parquet table with ``schema`` over the files at ``location``.

    An earlier table of that name is dropped from the catalog; being external,
    its files are left where they are.
    """
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '"
        + location.replace("'", "\\'")
        + "'"
    )


def clean_load(
    spark: SparkSession,
    trips: DataFrame,
    clean_table: str,
    quarantine_table: str,
    location: str | None = None,
) -> LoadReport:
    """Validate the feed, quarantine bad records with a reason, store the clean trips.

    The schema is checked before any row is read.  The feed is deduplicated
    and classified in one pass and written once, partitioned by status; the
    clean and quarantine tables are the two partitions, so the data is neither
    read nor written twice.  Each run writes to a fresh ``location`` and then
    repoints both tables at it.
    """
    check_schema(trips)
    location = location or workspace.fresh_folder(spark, "trips-clean-load")
    reason = F.col("reason")
    classified = dedupe_trips(trips).withColumn("reason", reject_reason())
    flag = F.when(
        reason.isNull(), F.upper(strip_white_space("store_and_fwd_flag"))
    ).otherwise(F.col("store_and_fwd_flag"))
    classified.select(
        *[flag.alias(c) if c == "store_and_fwd_flag" else F.col(c) for c in TRIP_COLUMNS],
        reason,
        F.when(reason.isNull(), "clean").otherwise("quarantine").alias("status"),
    ).write.partitionBy("status").parquet(location)
    point_table(spark, clean_table, f"{location}/status=clean", TRIPS_SCHEMA)
    point_table(spark, quarantine_table, f"{location}/status=quarantine", QUARANTINE_SCHEMA)
    report = LoadReport(
        spark.read.table(clean_table).count(),
        spark.read.table(quarantine_table).count(),
        clean_table,
        quarantine_table,
        location,
    )
    print(f"clean rows: {report.clean_rows}, rejected rows: {report.rejected_rows}")
    return report


def trips_clean_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the clean load on the feed in ``source_dir``; return the clean trips table."""
    report = clean_load(
        spark,
        read_trips(spark, source_dir, declared=False),
        _result_table(spark, "trips_clean"),
        _result_table(spark, "trips_quarantine"),
    )
    return spark.read.table(report.clean_table)


# -------------------------------------------------------- reconciliation

LOAD_RECONCILIATION_SQL = f"""
WITH loaded AS (
  SELECT * FROM ({TRIPS_CLEAN_LOAD_SQL}) c
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM trips) t
  WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime < tpep_pickup_datetime OR trip_distance < 0)
SELECT {", ".join(TRIP_COLUMNS)}, sum(feed) AS n_feed, sum(1 - feed) AS n_loaded
FROM (SELECT *, 1 AS feed FROM trips UNION ALL SELECT *, 0 FROM loaded) u
GROUP BY ALL HAVING n_feed <> n_loaded
"""


def unequal_counts(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Records that two sets of rows hold a different number of times, with both numbers.

    Rows are the same if all columns are equal, NULLs included.  Both sides are counted in
    one aggregation, so copies collapse before the shuffle and nothing is joined.
    """
    def counted(rows: DataFrame, in_feed: int) -> DataFrame:
        return rows.select(*feed.columns, F.lit(in_feed).alias("n_feed"), F.lit(1 - in_feed).alias("n_loaded"))

    both = counted(feed, 1).unionAll(counted(loaded, 0)).groupBy(*feed.columns)
    return both.agg(F.sum("n_feed").alias("n_feed"), F.sum("n_loaded").alias("n_loaded")).filter("n_feed <> n_loaded")


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed into a clean and a quarantine table; report every record that differs from it.

    Repeated deliveries appear as records that the feed holds more often, and a flag that
    the load rewrote as two records, one as delivered and one as stored.
    """
    names = [_result_table(spark, name) for name in ("trips_reconciled_clean", "trips_reconciled_quarantine")]
    report = clean_load(spark, read_trips(spark, source_dir, declared=False), *names)
    loaded = [spark.read.table(name).select(*TRIP_COLUMNS) for name in (report.clean_table, report.quarantine_table)]
    workspace.ensure_checkpoint_dir(spark)
    differing = unequal_counts(read_trips(spark, source_dir), loaded[0].unionAll(loaded[1])).checkpoint()
    print(f"records that differ: {differing.count()}")
    return differing


# -------------------------------------------------------- quality profile

# Per-row checks of the quality profile, as SQL predicates over one trip row.
QUALITY_RULES_SQL = [
    ("rows", "true"),
    ("null_trip_id", "trip_id IS NULL"),
    ("null_vendor_id", "vendor_id IS NULL"),
    ("null_tpep_pickup_datetime", "tpep_pickup_datetime IS NULL"),
    ("null_tpep_dropoff_datetime", "tpep_dropoff_datetime IS NULL"),
    ("null_trip_distance", "trip_distance IS NULL"),
    ("null_fare_amount", "fare_amount IS NULL"),
    ("null_pickup_zip", "pickup_zip IS NULL"),
    ("null_dropoff_zip", "dropoff_zip IS NULL"),
    ("null_store_and_fwd_flag", "store_and_fwd_flag IS NULL"),
    ("null_ingested_at", "ingested_at IS NULL"),
    ("dropoff_before_pickup", "tpep_dropoff_datetime < tpep_pickup_datetime"),
    ("nonpositive_distance", "trip_distance <= 0"),
    ("negative_fare", "fare_amount < 0"),
    ("flag_not_yn", "store_and_fwd_flag NOT IN ('Y', 'N')"),
]

TRIPS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {rule}) AS n_rows FROM trips"
        for name, rule in QUALITY_RULES_SQL
    ]
    + [
        "SELECT 'repeated_rows' AS \"check\", "
        "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips) d) AS n_rows FROM trips"
    ]
)


def quality_checks(trips: DataFrame) -> DataFrame:
    """One row per check (``check``, ``n_rows``) profiling a trip feed.

    The per-row checks are one single-pass aggregate.  Repeated rows need the
    rows grouped by trip id; only ``trip_id`` is shuffled for that, with copies
    pre-counted per input split.
    """
    row_checks = {name: F.expr(rule) for name, rule in QUALITY_RULES_SQL}
    counted = trips.agg(
        *[F.count(F.when(rule, True)).alias(name) for name, rule in row_checks.items()]
    )
    per_row = counted.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), F.col(name).alias("n_rows"))
                    for name in row_checks
                ]
            )
        ).alias("c")
    ).select("c.check", "c.n_rows")
    repeated = (
        trips.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("repeated_rows").alias("check"), "n_rows")
    )
    return per_row.unionByName(repeated)


def trips_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the trip feed in ``source_dir``: sixteen counted checks."""
    return quality_checks(read_trips(spark, source_dir))


# ---------------------------------------------------------- schema drift

TRIPS_SCHEMA_DRIFT_SQL = """
WITH listed AS (
  SELECT min(c.column_name) AS column_name,
         string_agg(DISTINCT c.type_text, ', ' ORDER BY c.type_text) AS type_text,
         min(lower(trim(c.type_text))) AS first_type, max(lower(trim(c.type_text))) AS last_type
  FROM meta_columns c JOIN meta_tables t USING (table_id)
  WHERE t.catalog_name = 'main' AND t.schema_name = 'taxi' AND t.table_name = 'trips'
  GROUP BY lower(c.column_name)),
actual AS (
  SELECT column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean'
                        ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'trips')
SELECT coalesce(a.column_name, l.column_name) AS column_name, l.type_text AS listed_type,
       a.actual_type,
       CASE WHEN a.column_name IS NULL THEN 'missing_in_data'
            WHEN l.column_name IS NULL THEN 'missing_in_listing'
            WHEN l.first_type <> a.actual_type OR l.last_type <> a.actual_type THEN 'type_differs'
            ELSE 'match' END AS status
FROM listed l FULL OUTER JOIN actual a ON lower(l.column_name) = lower(a.column_name)
"""


def schema_drift(
    spark: SparkSession, data: DataFrame, listed_columns: DataFrame
) -> DataFrame:
    """Compare a table's actual columns with its listed ones, names compared ignoring case.

    ``listed_columns`` has ``column_name`` and ``type_text``.  Names that differ only in
    case are one row with all their listed types; it matches only if each of them does.
    The actual side is the table's schema -- metadata, a handful of rows -- never its data.
    """
    actual = spark.createDataFrame(
        [(f.name, f.dataType.simpleString().lower()) for f in data.schema.fields],
        T.StructType(
            [
                T.StructField("actual_name", T.StringType()),
                T.StructField("actual_type", T.StringType()),
            ]
        ),
    )
    types = F.array_sort(F.collect_set("type_text"))
    listed = listed_columns.groupBy(F.lower("column_name").alias("folded_name")).agg(
        F.min("column_name").alias("listed_name"),
        F.when(F.size(types) > 0, F.array_join(types, ", ")).alias("listed_type"),
        F.collect_set(F.lower(strip_white_space("type_text"))).alias("listed_types"),
    )
    joined = listed.join(
        actual, F.col("folded_name") == F.lower(F.col("actual_name")), "full_outer"
    )
    status = (
        F.when(F.col("actual_name").isNull(), "missing_in_data")
        .when(F.col("listed_name").isNull(), "missing_in_listing")
        .when(
            F.exists("listed_types", lambda listed_type: listed_type != F.col("actual_type")),
            "type_differs",
        )
        .otherwise("match")
    )
    return joined.select(
        F.coalesce("actual_name", "listed_name").alias("column_name"),
        "listed_type",
        "actual_type",
        status.alias("status"),
    )


def trips_schema_drift(
    spark: SparkSession, source_dir: str, full_name: str = "main.taxi.trips"
) -> DataFrame:
    """Differences between the trips table's real columns and its listed description."""
    listing = read_listing(spark, source_dir)
    ids = [row["table_id"] for row in listing.tables_with(where=name_condition(full_name)).collect()]
    listed = listing.columns_of(ids, "column_name", "type_text").select("column_name", "type_text")
    return schema_drift(spark, read_trips(spark, source_dir, declared=False), listed)
