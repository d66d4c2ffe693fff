"""Spark session configuration, the shared scratch directory, and checkpointing, caching and concurrency helpers."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from leadloom.functions.sql import aliased_columns

SQL_DEFAULTS = {
    # Split skewed join partitions at twice the median size, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small result produces one file per project, and several tasks write those faster than one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few dozen project directories does not need a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # The JVM does not JIT-compile longer methods, so Spark should split the generated code for wide rows instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use the JVM's case mappings to save each executor the seconds it takes to load the ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON objects with duplicate keys are valid input.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only take effect at session startup. The codegen cache must fit a run's several hundred expressions.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the number of tasks that parse JSON and CSV text. If unset, text is parsed without repartitioning.
PARSER_TASKS_CONF = "spark.leadloom.parserTasks"

# Config key and default for the on-disk size up to which a shuffle is cheaper than avoiding one.
SMALL_TABLE_BYTES_CONF = "spark.leadloom.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 4 << 20

_SCRATCH_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("leadloom").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=settings or {}).getOrCreate()
    apply_defaults(spark)
    return spark


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default SQL settings that the jobs expect."""
    set_if_unset(spark, SQL_DEFAULTS)


def set_if_unset(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_in_bytes(rows: DataFrame) -> int:
    """Return the size of the source files of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the source files of ``rows`` are within the ``SMALL_TABLE_BYTES_CONF`` size threshold."""
    return get_size_in_bytes(rows) <= int(
        rows.sparkSession.conf.get(SMALL_TABLE_BYTES_CONF, None)
        or _DEFAULT_SMALL_TABLE_BYTES
    )


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition to ``PARSER_TASKS_CONF`` partitions, if set, for input files that Spark cannot split finely enough."""
    num_tasks = rows.sparkSession.conf.get(PARSER_TASKS_CONF, None)
    return rows.repartition(int(num_tasks)) if num_tasks else rows


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SCRATCH_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlsplit(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not _is_local(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
        return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # Assign new column IDs to avoid ambiguous references when the result is joined back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet in the shared directory, for DataFrames that are joined repeatedly.

    A regular checkpoint inherits its plan's size estimate. Each self-join squares that estimate, so after a few
    iterations big-integer arithmetic dominates planning time. Reading from files resets it to the actual size.
    """
    return LoopState().save(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the Parquet checkpoints and the tables of each ``LoopState`` created in the block on exit, even on error.

    Results that depend on them must be saved first, for example by a ``LoopState`` created outside the block.
    Tables created by other threads are not tracked.
    """
    with ExitStack() as stack:
        stack.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(stack))
        yield


class LoopState:
    """A Parquet checkpoint that is replaced on each loop iteration, so at most two copies exist at a time.

    As a context manager, it also deletes its last checkpoint on exit. It only deletes directories that it created.
    """

    def __init__(self) -> None:
        self._written: tuple[SparkSession, str] | None = None
        if scope := _SCRATCH_SCOPE.get():
            scope.enter_context(self)

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows``, then delete the previous checkpoint. Nothing but ``rows`` may still depend on that one.

        Filters on the ``partition_by`` columns of the result benefit from partition pruning.
        """
        spark = rows.sparkSession
        path = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
        self._remove_written()
        self._written = spark, path
        return spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "LoopState":
        return self

    def __exit__(self, *_: object) -> None:
        self._remove_written()

    def _remove_written(self) -> None:
        if self._written:
            spark, path = self._written
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
            self._written = None


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and return the result together with the ``aggregates`` computed over it."""
    checkpointed_df = checkpoint(rows)
    return (
        checkpointed_df,
        checkpointed_df.agg(*aliased_columns(**aggregates)).first().asDict(),
    )


@contextmanager
def observed(rows: DataFrame, **aggregates: str) -> Iterator[tuple[DataFrame, dict]]:
    """Yield an observed DataFrame for the block to write, and a dict that is filled with ``aggregates`` on exit."""
    observation, metrics = Observation(), {}
    yield rows.observe(observation, *aliased_columns(**aggregates)), metrics
    metrics.update(observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for the actions inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small stages do not leave executors idle.

    Returns the results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Each step needs its own copy of the caller's local properties, where Spark stores the query execution ID.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def pickle_by_value(func: Callable) -> Callable:
    """Pickle ``func`` and the package code it calls by value, so executors do not need this package installed."""
    for module_name in (func.__module__, __package__):
        cloudpickle.register_pickle_by_value(sys.modules[module_name])
    return func
