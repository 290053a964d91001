"""SparkSession builders for the CLI and tests. Jobs accept any session."""

from pyspark.sql import SparkSession

# Model jobs build large plans with few stages. Capturing a Python call site for every column and
# recompiling code evicted from the codegen cache would add seconds to each fit.
PLANNING_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster configured through ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfcast")
    return builder.config(map=PLANNING_CONFIG | (config or {})).getOrCreate()


def local_session(cores: int, config: dict[str, str] | None = None) -> SparkSession:
    """Get or create a local session tuned to use all its cores even on small files."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session(local_config | (config or {}))
