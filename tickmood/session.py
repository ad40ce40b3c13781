"""Spark session configuration, the shared directory for intermediate results, and helpers for running jobs."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Keep streaming state that never expires on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 has no usable statistics, so time filters could not skip row groups within a daily partition.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A long-running service would otherwise fill the shared directory with unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch rebuilds its column expressions, and capturing their call sites costs more than building them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, the service's batches and refreshes exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **ROCKSDB_STATE_SETTINGS,
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tickmood", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then works in a subfolder of its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``rows`` as Parquet partitioned by ``partition_col`` to enable partition pruning."""
    path = new_workspace_path(rows.sparkSession, "divided")
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL ``settings``. On exit, restore previous values and unset the keys that had none."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            elif value != settings[name]:
                spark.conf.set(name, value)


def ensure_min_parallelism(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it has more partitions than cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > num_cores
        else rows.repartition(num_cores, unique_key)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent actions concurrently to use otherwise idle cores, and return their results in order."""
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .where("false")
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids the Python workers that a list would need."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
