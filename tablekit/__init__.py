"""tablekit: table reads, SQL, trip summaries, catalog metadata and streams on Apache Spark.

Every public function takes a ``SparkSession`` or ``DataFrame`` supplied by the
caller and returns a ``DataFrame`` (sinks and record delivery aside).  Nothing
here creates a session or changes session-wide settings.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
