"""Starting and running streaming queries.

Every query writes through a checkpoint, so a restart resumes where it
stopped: the file sink's commit log plus the checkpoint make each micro-batch
land exactly once. Triggers are given as an interval such as ``"5 seconds"``,
or ``None`` to process what is available now and stop (backfills, tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.functions.cluster import small_tasks
from fieldpulse.sources.tables import checkpoint_for, is_committed

# Default micro-batch cadence of each query.
RAW_TRIGGER = "5 seconds"
CONSOLIDATION_TRIGGER = "60 seconds"
AVERAGE_TRIGGER = "10 seconds"
UNMAPPED_TRIGGER = "20 seconds"
SLIDING_COUNT_TRIGGER = "30 seconds"
EXPORT_TRIGGER = "10 seconds"

# Refreshes of a complete-mode result that are kept. A reader has until the third
# refresh after the one it reads.
SNAPSHOTS_KEPT = 3


def _with_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_table_sink(
    df: DataFrame,
    path: str,
    trigger: str | None,
    name: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    output_mode: str = "append",
    checkpoint: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to a file table at ``path`` with checkpoint ``<path>_chk``."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint or checkpoint_for(path))
        .option("path", path)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if name:
        writer = writer.queryName(name)
    writer = _with_trigger(writer, trigger)
    if not partition_by:
        return writer.start()
    with small_tasks(df.sparkSession):
        return writer.partitionBy(*partition_by).start()


def snapshot_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores the newest results under ``path``.

    Used for complete mode, where every micro-batch carries the whole current
    answer. Each writer has a folder of its own with ``SNAPSHOTS_KEPT`` slots that
    it fills in turn, so it only overwrites what it wrote itself. What an attempt
    left behind that died while writing has no success marker, and readers skip it.
    """
    own = f"{path.rstrip('/')}/run=r{uuid.uuid4().hex}"

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").format(fmt).save(f"{own}/slot={batch_id % SNAPSHOTS_KEPT}")

    return write


def read_latest_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete-mode result stored by ``snapshot_writer``."""
    stored = spark.read.option("ignoreMissingFiles", True).format(fmt).load(path)
    slots = stored.groupBy("run", "slot").agg(F.max("batch_id").alias("batch_id")).orderBy(F.desc("batch_id"), "run")
    for slot in slots.toLocalIterator():
        folder = f"{path.rstrip('/')}/run={slot['run']}/slot={slot['slot']}"
        if is_committed(spark, folder):
            return spark.read.format(fmt).load(folder).drop("batch_id")
    return stored.where(F.lit(False)).drop("run", "slot", "batch_id")


def start_snapshot_sink(
    df: DataFrame,
    path: str,
    trigger: str | None,
    name: str | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Run an aggregate in complete mode, storing each refresh under ``path``.

    Read the current result with ``read_latest_snapshot``. The last few refreshes
    are kept, and those of earlier runs of the query.
    """
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint or checkpoint_for(path))
        .foreachBatch(snapshot_writer(path))
    )
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start()


def start_batch_sink(df: DataFrame, path: str, write: Callable[[DataFrame, int], None], trigger: str | None) -> StreamingQuery:
    """Hand each micro-batch to ``write``, which may get one again after a failure."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_for(path)).foreachBatch(write)
    return _with_trigger(writer, trigger).start()


def start_console_sink(df: DataFrame, trigger: str | None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Print each micro-batch without truncating cells (interactive monitoring)."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", False)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for bounded queries to finish; on the first failure stop the rest and raise it."""
    pending = list(queries)
    for query in pending:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            for other in pending:
                other.stop()
            raise error


def drain_and_stop(queries: Sequence[StreamingQuery]) -> None:
    """Process all input now available in each query, in order, then stop them.

    Order upstream writers before their readers, so each reader sees what its
    writer committed. Any failure is raised; every query is stopped either way.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error
