"""Output tables: names, paths, checkpoints, creation and readers.

Tables written by streams are Parquet folders written through Spark's file
sink, whose commit log (``_spark_metadata``) makes each micro-batch appear
exactly once; readers of such a folder see committed files only. Checkpoints
sit beside their table, at ``<table path>_chk``.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fieldpulse.functions.cluster import application_id

RAW_TABLE = "raw_temperature_humidity_zone"
CHECKED_TABLE = "checked_temperature_humidity"
BACKFILL_TABLE = "backfilled_temperature_humidity"
MERGE_TABLE = "temperature_humidity_zone_merge"
QUARANTINE_TABLE = "quarantine_temperature_humidity"
JSON_EXPORT = "temperature_humidity_zone_json"

READING_SCHEMA = StructType(
    [
        StructField("sensorId", StringType()),
        StructField("temperature", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("timestamp", TimestampType()),
        StructField("zoneId", StringType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("value", StringType()),
        StructField("envelope_time", TimestampType()),
        StructField("error_code", StringType()),
        StructField("error", StringType()),
    ]
)

DEFAULT_PARTITIONS = ("zoneId", "sensorId")

# Files that one micro-batch of a message stream takes at most. At 128 MB a file this is
# some 128 GB, so a failure repeats that much and not the whole backlog.
MAX_FILES_PER_TRIGGER = 1000

# The same bound for the streams between tables. It counts bytes, as a partitioned table
# has a small file for each sensor, and every micro-batch lists the table's whole log.
MAX_BYTES_PER_TRIGGER = 128 << 30


def table_at(base: str, name: str) -> str:
    """Path of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}"


def checkpoint_for(table_path: str) -> str:
    """Checkpoint folder of the query that writes ``table_path``."""
    return f"{table_path.rstrip('/')}_chk"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a machine-local
    folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder for one job's tables under the shared folder.

    It is stable within one application for the same job and keys, so rerunning
    a job resumes from its checkpoints and adds nothing; a new application gets
    a fresh folder.
    """
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:12]
    app = application_id(spark)
    return f"{shared_dir(spark)}/fieldpulse/{app}/{job}/{digest}"


def table_exists(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> bool:
    """True when a table folder exists at ``path``."""
    try:
        spark.read.schema(schema).format(fmt).load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """A file table as a stream of its new rows, about ``max_bytes`` per micro-batch at most."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).format(fmt).load(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a batch write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.format("binaryFile").load(f"{path.rstrip('/')}/_SUCCESS").limit(0).collect()
        return True
    except AnalysisException:
        return False


def create_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> bool:
    """Create an empty table at ``path`` unless one exists; True if created.

    Readers given the schema can then start before the first rows arrive.
    The empty file that records the schema goes in the hidden ``_empty``
    folder, which Spark's listings skip: a stream reader that lists the table
    before its writer's first commit then finds no data file, and still
    switches to the writer's commit log once it appears. Existing tables are
    never replaced or deleted.
    """
    if table_exists(spark, path, schema, fmt):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path.rstrip('/')}/_empty")
    return True


def folder_key(value: Column) -> Column:
    """The folder name of a partition value: its first 40 characters, ``~`` and a 64-bit hash.

    File systems cap a folder name at 255 bytes and ids may be longer, so every
    value gets a name by this one rule; the table keeps the exact value as data.
    """
    return F.concat(F.substring(value, 1, 40), F.lit("~"), F.lower(F.hex(F.xxhash64(value))))


def exact_value_column(key: str) -> str:
    """Name of the data column that holds a partition value exactly."""
    return f"{key}__value"


def to_partitioned_layout(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows for a table partitioned by ``keys``: exact values as data, folder names as keys."""
    exact = {exact_value_column(k): F.col(k) for k in keys}
    return df.withColumns(exact).withColumns({k: folder_key(F.col(k)) for k in keys})


def layout_schema(schema: StructType, keys: tuple[str, ...]) -> StructType:
    """Schema of a partitioned table: data columns, exact key values, then the folder keys."""
    data = [f for f in schema.fields if f.name not in keys]
    exact = [StructField(exact_value_column(k), StringType()) for k in keys]
    parts = [StructField(k, StringType()) for k in keys]
    return StructType(data + exact + parts)
