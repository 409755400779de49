"""The trip summaries run on the shared order-line table, read as a stand-in for trips.

Order lines map to trips as: ship date for pickup time, supplier for vendor,
part for pickup zip and quantity for distance.  The summaries are the same
functions the trip reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.operators.summaries import ranked_summary, summarize, yearly_summary
from tablekit.sources.tables import read_parquet

# Columns of the order-line table the stand-in summaries use.
LINEITEM_COLUMNS = T.StructType(
    [
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]
)


def read_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, source_dir, "lineitem", LINEITEM_COLUMNS)

LINEITEM_YEARLY_SUMMARY_SQL = """
SELECT CAST(year(l_shipdate) AS INTEGER) AS trip_year, l_suppkey AS vendor_id,
       count(*) AS total_trips, avg(l_quantity) AS avg_distance
FROM lineitem GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def lineitem_yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in trips per ship year and supplier, with mean quantity."""
    lines = read_lineitem(spark, source_dir)
    return yearly_summary(lines, "l_shipdate", "l_suppkey", "l_quantity", key_name="vendor_id")


LINEITEM_GROUP_SUMMARY_SQL = """
SELECT l_suppkey AS vendor_id, count(*) AS trips, avg(l_quantity) AS avg_dist
FROM lineitem GROUP BY 1
"""


def lineitem_group_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in trips and mean quantity per supplier."""
    lines = read_lineitem(spark, source_dir).withColumnRenamed("l_suppkey", "vendor_id")
    return summarize(lines, ["vendor_id"], "l_quantity", "trips", "avg_dist")


LINEITEM_RANKED_SUMMARY_SQL = """
SELECT l_partkey AS pickup_zip, count(*) AS trips, round(avg(l_quantity), 2) AS avg_dist
FROM lineitem GROUP BY 1 ORDER BY trips DESC, pickup_zip NULLS FIRST
"""


def lineitem_ranked_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts ranked by stand-in trips, mean quantity rounded to two decimals."""
    lines = read_lineitem(spark, source_dir)
    return ranked_summary(lines, "l_partkey", "l_quantity", key_name="pickup_zip")
