"""Helpers for storing intermediate results and scheduling independent steps on the cluster.

Lineage is truncated by writing Parquet under the shared directory set in ``spark.checkpoint.dir``. A materialized
table survives executor loss, gives the optimizer accurate size statistics and enables column pruning.
"""

import gc
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starweave.sources.folders import CommittableFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[CommittableFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_fallback_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _fallback_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            fallback_dir = CommittableFolder(
                spark, f"file://{tempfile.gettempdir()}/starweave-{uuid.uuid4().hex}"
            )
            fallback_dir.create_temporary()
            sc.setCheckpointDir(fallback_dir.path)
        return sc.getCheckpointDir()


def create_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_dir(spark)}/output/{name}-{uuid.uuid4().hex}"


def create_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in a new directory that is deleted when the enclosing scope or the application ends."""
    return f"{_create_scratch_dir(spark, _scratch_scope.get()).path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they don't accumulate in loops and streams."""
    scratch_dirs: list[CommittableFolder] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove_temporary()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it, so that it is computed only once."""
    return _store(frame, create_scratch_path(frame.sparkSession))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. An already persisted DataFrame is left as is."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class IterationCheckpoint:
    """Checkpoint loop state to a scratch table, retaining only the latest version.

    The checkpoint belongs to the scope in which it was created, so it outlives the per-iteration scopes.
    """

    def __init__(self):
        self._owner = _scratch_scope.get()
        self._folder: CommittableFolder | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Write ``frame``, which may depend on the previous checkpoint, and then delete that checkpoint."""
        previous_dir, self._folder = self._folder, _create_scratch_dir(
            frame.sparkSession, self._owner
        )
        checkpointed = _store(frame, f"{self._folder.path}/data")
        if previous_dir:
            previous_dir.remove_temporary()
            if self._owner is not None:
                self._owner.remove(previous_dir)
        return checkpointed


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def materialize_sequentially(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Materialize large steps one at a time, cleaning up intermediate files in between to limit peak disk usage."""
    results = []
    for step in steps:
        cleanup_shuffle_files(spark)
        checkpoint = IterationCheckpoint()
        with scratch_scope():
            results.append(checkpoint.replace(step()))
    return results


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, without which Spark won't delete finished jobs' shuffle files."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _create_scratch_dir(
    spark: SparkSession, owner: list[CommittableFolder] | None
) -> CommittableFolder:
    scratch_dir = CommittableFolder(
        spark, f"{get_shared_dir(spark)}/scratch/{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    if owner is not None:
        owner.append(scratch_dir)
    return scratch_dir


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
