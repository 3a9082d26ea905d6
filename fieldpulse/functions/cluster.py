"""What the jobs need to know about the cluster they run on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LEAST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def parallelism(spark: SparkSession) -> int:
    """Cores available to a stage: the default parallelism, else the shuffle partition count."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scan_partitions(df: DataFrame) -> int | None:
    """Partitions a DataFrame's plan produces, from planning only; None if unknown."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def application_id(spark: SparkSession) -> str:
    """The running application's id."""
    app = spark.conf.get("spark.app.id", None)
    return app or spark.sparkContext.applicationId


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution keep a task for each core, however few bytes a shuffle has.

    By default it merges tasks of less than a megabyte. Writing a table with many partitions
    takes its time for each file, not for each byte, so few tasks would leave most cores idle.
    Streams keep the setting with which they start.
    """
    before = spark.conf.get(_LEAST_TASK, None)
    spark.conf.set(_LEAST_TASK, "1b")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LEAST_TASK)
        else:
            spark.conf.set(_LEAST_TASK, before)
