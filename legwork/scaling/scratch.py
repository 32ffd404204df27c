"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from legwork.paths import ManagedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for booking tables. Most of their bytes are hexadecimal references, which Snappy cannot compress.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_parent_scratch_dir: ContextVar[str | None] = ContextVar(
    "enclosing_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="legwork-"))
    return sc.getCheckpointDir()


def _new_managed_dir(spark: SparkSession) -> ManagedDirectory:
    parent = _parent_scratch_dir.get() or get_checkpoint_dir(spark)
    return ManagedDirectory(spark, f"{parent.rstrip('/')}/legwork-{uuid.uuid4().hex}")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, removed when the application or the enclosing :func:`scratch_scope` exits."""
    return str(_new_managed_dir(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's scratch tables on exit, so they do not accumulate in a long-running stream."""
    scope_dir = _new_managed_dir(spark)
    token = _parent_scratch_dir.set(str(scope_dir))
    try:
        yield
    finally:
        _parent_scratch_dir.reset(token)
        scope_dir.remove()


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``spark`` session if given.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(df, create_scratch_dir(df.sparkSession), spark, options)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and remove its intermediate scratch tables."""
    result_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), result_dir)


class IterationCheckpointer:
    """Checkpoints a computation in which each iteration builds on the previous one, keeping only the latest."""

    def __init__(self):
        self._folder: ManagedDirectory | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, _new_managed_dir(df.sparkSession)
        checkpointed = _write_and_reload(df, str(self._folder))
        if previous_dir:
            previous_dir.remove()
        return checkpointed


def _write_and_reload(
    df: DataFrame,
    directory: str,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    df.write.options(**(options or {})).parquet(f"{directory}/rows")
    return (
        (spark or df.sparkSession).read.schema(df.schema).parquet(f"{directory}/rows")
    )
