"""Topic dumps and message streams.

Each topic is a table of broker records: partition, offset, key, payload text
and envelope time. The same schema serves batch reads and file streams; a
stream must be given its schema, never infer it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fieldpulse.functions.cluster import parallelism, scan_partitions
from fieldpulse.kinds import KINDS, SensorKind
from fieldpulse.sources.tables import MAX_FILES_PER_TRIGGER

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

ZONE_SCHEMA = StructType([StructField("sensor_id", StringType()), StructField("zone_id", StringType())])

ZONE_TABLE = "sensor_zones"

# Records that one micro-batch takes from a Kafka topic at most.
MAX_OFFSETS_PER_TRIGGER = 100_000_000


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_messages(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """A topic dump as a batch DataFrame with the message schema.

    With ``spread``, a dump that scans into fewer partitions than the cluster
    has cores (a single file with one row group, say) is dealt round-robin
    over the cores, so the per-row parsing that follows runs in parallel; even
    a record copied many times cannot pile up in one task. A large dump
    already scans into many partitions and is left as it is.
    """
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin to the default parallelism if it has fewer partitions.

    The partition count comes from planning the scan; no job runs.
    """
    target = parallelism(df.sparkSession)
    partitions = scan_partitions(df)
    return df.repartition(target) if partitions is not None and partitions < target else df


def _stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``, whether a file or a folder.

    The file stream source lists a folder or a glob; a path naming a single
    file is rejected, so the last character is wrapped in a character class.
    Paths that already hold glob characters are used as given.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    partitions: int | None = None,
) -> DataFrame:
    """A topic dump (file or folder of Parquet files) as a message stream.

    New files appearing under a folder are picked up by later micro-batches,
    which take ``max_files_per_trigger`` files each; the source records the files
    it has read in the query's checkpoint. Files with a single row group can't be
    split by the scan; for these, ``partitions`` deals each micro-batch round-robin
    over that many tasks before parsing.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(_stream_glob(path))
    return stream.repartition(partitions) if partitions else stream


def read_kafka_stream(
    spark: SparkSession,
    bootstrap: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """A Kafka topic as a message stream with the same columns as the dumps.

    A micro-batch takes at most ``max_offsets_per_trigger`` records.

    Needs the Kafka connector on the classpath; the file-based readers above
    are the offline equivalent.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_rate_events(spark: SparkSession, rows_per_second: int = 100, partitions: int | None = None) -> DataFrame:
    """A stream of numbered rows (``timestamp``, ``value``) at a fixed rate.

    Spark's rate source, used to exercise windowing and watermarks without a
    broker.
    """
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions is not None:
        reader = reader.option("numPartitions", partitions)
    return reader.load()


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone registry: ``sensor_id`` and ``zone_id`` as stored."""
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def labelled_topics(
    spark: SparkSession,
    data_dir: str,
    kinds: Iterable[SensorKind] = KINDS,
    columns: Iterable[str] = ("msg_partition", "msg_offset", "msg_key", "value", "timestamp"),
) -> DataFrame:
    """All topic dumps in one DataFrame with a leading ``topic`` column.

    Only ``columns`` are read, so the scans stay pruned.
    """
    cols = list(columns)
    frames = [
        read_messages(spark, table_path(data_dir, kind.table)).select(F.lit(kind.topic).alias("topic"), *cols)
        for kind in kinds
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
