"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 64
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_MAX_PARTITION_BYTES = 16 << 20
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create a tuned one. The tuning does not affect job results."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("feederlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feederlake-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compact: bool = True) -> DataFrame:
    """Write `df` to the checkpoint directory and read it back, so it survives executor loss.

    If `compact` is False, use Spark's own compression codec instead of `parquet_options`.
    """
    path = new_workspace_path(df.sparkSession, "rows")
    df.write.options(**(parquet_options(df.sparkSession) if compact else {})).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet write options, using Zstandard unless the session configures a codec."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    }


def concurrent_file_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers so partitioned writes avoid sorting and spilling.

    An explicit session setting takes precedence. Otherwise, the setting is unset when the last
    write ends. Unsetting it fails any partitioned write still in progress, so all partitioned
    writes must run inside this context manager.
    """
    return _temporary_default_setting(
        spark, _MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS
    )


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit scan partition size so tasks can shuffle full-width rows without spilling.

    A shuffle into more than 200 partitions buffers all of a task's rows, at about 15 times their
    on-disk size. An explicit session setting takes precedence.
    """
    return _temporary_default_setting(
        spark, _MAX_PARTITION_BYTES_SETTING, _MAX_PARTITION_BYTES
    )


@contextmanager
def _temporary_default_setting(
    spark: SparkSession, conf_key: str, value: int
) -> Iterator[None]:
    """Temporarily set a config key if it is unset, using reference counting across threads."""
    ref_key = spark, conf_key
    with _setting_ref_counts_lock:
        is_managed = (
            ref_key in _setting_ref_counts or spark.conf.get(conf_key, None) is None
        )
        if is_managed:
            spark.conf.set(conf_key, value)
            _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(conf_key)
