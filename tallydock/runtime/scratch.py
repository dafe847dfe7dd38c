"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Paths of the scratch tables written inside the innermost `discarding_scratch` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("written")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return (
        f"{_checkpoint_dir(spark).rstrip('/')}/tallydock/{purpose}-{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a fully qualified `new_work_folder`, deleted when the enclosing `discarding_scratch` block exits."""
    path = spark._jvm.org.apache.hadoop.fs.Path(_scratch_path(spark, purpose))
    qualified_path = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
    _scratch_paths.get([]).append(qualified_path)
    return qualified_path


def materialize(
    rows: DataFrame, purpose: str, **writer_options: str | int
) -> DataFrame:
    """Write the DataFrame to a Parquet table in the checkpoint directory and read it back.

    This computes it once, truncates the lineage and survives executor loss. Unlike a cache or an RDD
    checkpoint, it also gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = _scratch_path(spark, purpose)
    rows.write.options(**writer_options).parquet(path)
    _scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(**dfs_by_purpose: DataFrame) -> list[DataFrame]:
    """`materialize` independent DataFrames concurrently and return them in argument order."""
    spark = next(iter(dfs_by_purpose.values())).sparkSession
    return run_concurrently(
        spark,
        *(partial(materialize, df, purpose) for purpose, df in dfs_by_purpose.items()),
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent job steps concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [submit_step(pool, spark, step) for step in steps]
    return [future.result() for future in futures]


def submit_step[Result](
    pool: ThreadPoolExecutor, spark: SparkSession, step: Callable[[], Result]
) -> Future[Result]:
    """Submit a step to the thread pool, inheriting the caller's job group and scratch table tracking."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(step))


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` created inside the block.

    A job's result may read from them, so consume it inside the block.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def releasing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables when it ends. Its result must read from published tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with discarding_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _scratch_path(spark: SparkSession, purpose: str) -> str:
    return new_work_folder(
        spark, f"scratch/{spark.sparkContext.applicationId}/{purpose}"
    )


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydock-"))
    return sc.getCheckpointDir()
