"""Helpers for processing Arrow batches on executors and materializing intermediate results."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feederlake.session import materialize, new_workspace_path
from feederlake.sources.files import Location

type Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-workers.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
                )
        target = Location(spark, new_workspace_path(spark, "code")) / _ARCHIVE
        target.write(buffer.getvalue())
        sc.addPyFile(target.path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator], schema: str
) -> DataFrame:
    """Apply `func` to each partition. Each item it yields has one array or list per column."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compact=False)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_task_count(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return a task count targeting `size_per_task` each, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def compute_corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the document count and the total text size in bytes."""
    num_documents, num_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    return num_documents, num_bytes or 0
