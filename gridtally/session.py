"""The Spark settings that the jobs are tuned for."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit coalescing: a few gaps explode into many slots, and a few rows may go to many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs that rerun a plan for each batch exceed the default cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation on, each stream start gets a new class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "gridtally") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``; master, memory and directories come from the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_job_session(app_name: str) -> SparkSession:
    """Return a session using ``SETTINGS`` for keys not set by ``spark-submit`` or site config."""
    conf = SparkContext.getOrCreate(SparkConf().setAppName(app_name)).getConf()
    defaults = {key: value for key, value in SETTINGS.items() if not conf.contains(key)}
    return SparkSession.builder.config(map=defaults).getOrCreate()
