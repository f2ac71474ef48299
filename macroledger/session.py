"""SparkSession setup and helpers for task sizing and concurrency."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_TASK_ROWS = "spark.macroledger.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 500_000

# A row of a series takes about 4 bytes in Parquet, so this is about a million rows.
TASK_INPUT_BYTES = "spark.macroledger.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 4 * 1024 * 1024

_UNKNOWN_SIZE = 2**63 - 1
_MIN_REPARTITION_BYTES = 256 * 1024
_BYTES_PER_CORE = 2 * 1024 * 1024


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Time series compress so well that even a small shuffle partition justifies a separate task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.files.openCostInBytes": "1m",
        # Capturing the Python call site of every column expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName("macroledger").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings. Values already set on the session take precedence."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_TASK_ROWS, str(DEFAULT_MAX_TASK_ROWS)))


def source_bytes(rows: DataFrame) -> int:
    """Estimate the source tables' total size from plan statistics, without a scan. Unknown sizes are ignored."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[bool]:
    """Temporarily scale the task count to the input size, and yield whether tuning was needed.

    Spark sizes tasks by compressed bytes, and time series compress so well that a task would sort or aggregate
    gigabytes. No tuning is applied if the input needs at most one task per core. Values already set on the session
    or by an enclosing context take precedence.
    """
    spark = rows.sparkSession
    task_bytes = int(spark.conf.get(TASK_INPUT_BYTES, str(DEFAULT_TASK_INPUT_BYTES)))
    num_tasks = math.ceil(source_bytes(rows) / task_bytes)
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        # A shuffled row takes at least twice the bytes of a stored one.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * task_bytes),
    }
    needs_tuning = num_tasks > spark.sparkContext.defaultParallelism
    with default_settings(spark, settings if needs_tuning else {}):
        yield needs_tuning


def repartition_small_input(
    rows: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition input from a few small files to parallelize expensive per-row work.

    Other inputs have enough splits and are returned without a shuffle. Hash partitioning on high-cardinality `keys`
    is cheaper than round-robin. Streams have no size statistics, so pass a comparable table as `sized_like`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_reference = rows if sized_like is None else sized_like
    size_bytes = int(
        size_reference._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        _MIN_REPARTITION_BYTES < size_bytes < num_cores * _BYTES_PER_CORE
        and len(size_reference.inputFiles()) < num_cores / 2
    ):
        return rows.repartition(num_cores, *keys)
    return rows


class SparkThreadPool(ThreadPoolExecutor):
    """Runs Spark actions in threads that inherit the caller's job group, scheduler pool and tags."""

    def __init__(self, spark: SparkSession):
        super().__init__(max_workers=8)
        self._inheriting = inheritable_thread_target(spark)

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        """Schedule an action and return its future."""
        return super().submit(self._inheriting(action), *args, **kwargs)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply an action to all items concurrently, wait for completion, and re-raise the first failure."""
    with SparkThreadPool(spark) as pool:
        return list(pool.map(action, items))
