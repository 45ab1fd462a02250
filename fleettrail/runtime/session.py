"""SparkSession setup for the command-line interface."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or spark-defaults.conf.
_DEFAULTS = {
    # Long-running streams would otherwise keep every checkpointed intermediate result.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = SparkConf().setAppName(app_name)
    for key, value in _DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
