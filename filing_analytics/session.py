"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, NumericType, StringType, StructType, VariantType

# Settings every job relies on: adaptive execution (runtime broadcast of
# small join sides, skew-join splitting of hot keys, partition coalescing)
# and a fixed UTC session zone for epoch conversions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Largest size of a table that is sent to every task.
BROADCAST_BYTE_LIMIT = 256 << 20

# Largest number of rows a caller-supplied list (vocabulary, label table,
# model centres) may have before it is joined by shuffle instead of being
# broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "filing-analytics",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``; only when the setting is absent (as in
    a bare local test session) a fresh folder is made and registered. On a
    cluster the setting is required, as executors can't see such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="filing-analytics-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str, run_id: str | None = None) -> str:
    """A fresh folder under the shared checkpoint root for one job run.

    Outputs of sinks (document store, index, text files) and stream
    checkpoints live here, so every executor can reach them.
    """
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/filing-analytics/{purpose}/{run}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` (``file:`` URI or plain path); None for other schemes."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        return None
    return path


def jdbc_url(spark: SparkSession, out_dir: str) -> str:
    """JDBC URL of the relational store jobs append to.

    Taken from ``spark.filing_analytics.jdbc.url`` when set; otherwise an
    embedded Derby database under ``out_dir``, which only a local session can
    use (it lives inside the driver process).
    """
    url = spark.conf.get("spark.filing_analytics.jdbc.url", None)
    if url:
        return url
    local = local_path(out_dir)
    if local is None:
        raise ValueError("set spark.filing_analytics.jdbc.url to write relational output on a cluster")
    return f"jdbc:derby:{local}/db;create=true"


def row_bytes(df: DataFrame) -> Column:
    """Size of a row of ``df`` in memory, about: the length of its texts and 8 bytes for each number."""
    def size(value: Column, kind: DataType) -> Column:
        if isinstance(kind, (StringType, BinaryType)):
            return F.octet_length(value)
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, (StringType, NumericType)):
            # Elements of text are counted with what separates them.
            return F.octet_length(F.array_join(value, "12345678")) if isinstance(kind.elementType, StringType) else 8 * F.size(value)
        return F.octet_length(F.to_json(F.struct(value))) if isinstance(kind, (ArrayType, MapType, StructType, VariantType)) else F.lit(8)

    # Names may hold dots.
    sizes = [F.coalesce(size(F.col(f"`{f.name}`"), f.dataType), F.lit(0)).cast("long") for f in df.schema]
    return sum(sizes, F.lit(8).cast("long"))


def _size(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes")]


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes."""
    found = df.agg(*_size(df)).first()
    return found["rows"] <= max_rows and found["bytes"] <= max_bytes


def stored_with_size(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """``df`` computed once into the checkpoint folder, and whether it may be broadcast; the rows are measured as they are stored."""
    checkpoint_root(df.sparkSession)
    seen = Observation()
    stored = df.observe(seen, *_size(df)).checkpoint(eager=True)
    return stored, seen.get["rows"] <= max_rows and seen.get["bytes"] <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    Beyond the limit the frame is returned unhinted, so the join falls back to
    a shuffle (sort-merge) join and adaptive execution decides at run time.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
