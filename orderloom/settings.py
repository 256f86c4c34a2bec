"""SparkSession defaults for CLI runs, and size thresholds read from any session's config."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.orderloom.broadcastBytes"
SKEW_THRESHOLD_ROWS = "spark.orderloom.heavyKeyRows"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes; larger data is shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def skew_threshold_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_ROWS, "200000"))


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the project defaults. None of them affect results."""
    return (
        SparkSession.builder.appName("orderloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
