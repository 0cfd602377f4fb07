"""Spark session configuration, shared scratch storage and common job utilities."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.filesystem import Folder, ManagedFolder

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 3
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"
_intermediates: ContextVar[list[ManagedFolder]] = ContextVar("intermediates")

SESSION_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of rejecting the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write several date partitions concurrently to avoid sorting and spilling rows.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
}


def build_session(
    app_name: str = "tillhouse", settings: dict | None = None
) -> SparkSession:
    """Start a session for batch use. Master and sizing come from spark-submit or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column expression slows down building a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A daily run generates several hundred classes; the default cache size forces recompiles.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the jobs to an existing session."""
    for name, value in SESSION_SETTINGS.items():
        spark.conf.set(name, value)
    # Use several splits per core: in a multi-load file, only some splits contain the queried load.
    min_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(
        _MIN_SPLITS, max(min_splits, int(spark.conf.get(_MIN_SPLITS, None) or 0))
    )
    return spark


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python at about ``max_bytes``, keeping any lower existing limit."""
    if _get_conf_bytes(spark, _ARROW_BATCH_BYTES) > max_bytes:
        spark.conf.set(_ARROW_BATCH_BYTES, max_bytes)


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    folder = ManagedFolder(
        Folder(spark, root) / f"tillhouse-{sc.applicationId}", purpose
    )
    _intermediates.get([]).append(folder)
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit.

    Results used after the context exits must not depend on those folders.
    """
    folders = []
    token = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    The copy survives executor loss. Parquet also enables column pruning downstream and gives
    Spark size statistics for choosing join strategies.
    """
    path = scratch_folder(df.sparkSession, "step").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a result of ``materialize`` is within the auto-broadcast join threshold."""
    spark = materialized_df.sparkSession
    folders = {
        unquote(path.rpartition("/")[0]) for path in materialized_df.inputFiles()
    }
    size_bytes = sum(Folder(spark, folder).size() for folder in folders)
    broadcast_enabled = not spark.conf.get(_BROADCAST_BYTES).startswith("-")
    return broadcast_enabled and size_bytes <= _get_conf_bytes(spark, _BROADCAST_BYTES)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan to one partition per core if it has fewer partitions than cores.

    Use when per-row processing costs far more than a shuffle. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns to identify each row's source after a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key))
