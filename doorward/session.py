"""A Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution handles joins that are skewed on a token, email or user.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds jars to its session, and a class loader per session slows down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "doorward", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
