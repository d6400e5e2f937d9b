"""SparkSession helpers shared by the CLI and the tests."""

import platform
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from paireval import __version__

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure resources through ``spark-submit`` or ``options``."""
    builder = SparkSession.builder.appName("paireval").config(
        map={**_DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def describe_environment(spark: SparkSession) -> dict[str, str]:
    """Return the software versions and application ID, to help debug reproducibility issues."""
    return {
        "paireval": __version__,
        "spark": spark.version,
        "python": platform.python_version(),
        "numpy": np.__version__,
        "application": spark.sparkContext.applicationId,
    }
