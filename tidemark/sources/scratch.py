"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import TemporaryFolder

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Parquet's default row group size, which is buffered for each open file.
_ROW_GROUP_BYTES = 128 << 20

_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a folder that ends with this process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{_get_local_root().name}"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for the output of a one-off run."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for join planning. The data is deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    return _write_and_read(df, _scope_folders.get())


def materialize_partitioned(
    df: DataFrame, partition_cols: Sequence[str], groups: int
) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``partition_cols`` to enable partition pruning.

    ``groups`` is the maximum number of partitions and must be small. To avoid a sort, each task keeps
    one writer open per partition, and the default row group buffer is divided among them.
    """
    spark = df.sparkSession
    scope = _scope_folders.get()
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
    if scope is not None:
        scope.append(temp_dir)
    writer = df.write.mode("append").option(
        "parquet.block.size", _ROW_GROUP_BYTES // groups
    )
    # The writer limit can only be set per session, and Spark falls back to sorting on reaching it.
    original_limit = spark.conf.get(_MAX_FILE_WRITERS_CONF)
    spark.conf.set(_MAX_FILE_WRITERS_CONF, groups + 1)
    try:
        writer.partitionBy(*partition_cols).parquet(temp_dir.path)
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_CONF, original_limit)
    return spark.read.schema(df.schema).parquet(temp_dir.path).select(*df.columns)


def materialize_result(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch data."""
    outer_scope = _scope_folders.get()
    with scratch_scope():
        return _write_and_read(job(*args), outer_scope)


def materialize_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    max_iterations: int,
) -> tuple[DataFrame, bool]:
    """Iterate ``step`` and return ``(result, converged)``, keeping only the last result."""
    outer_scope = _scope_folders.get()
    result_dirs = []
    try:
        for _ in range(max_iterations):
            with scratch_scope():
                df = _write_and_read(step(df), result_dirs)
            if len(result_dirs) > 1:
                result_dirs.pop(0).remove()
            if has_converged(df):
                return df, True
        return df, False
    finally:
        if outer_scope is not None:
            outer_scope.extend(result_dirs)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit. Required for long-running streams."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scope_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def _write_and_read(df: DataFrame, scope: list[TemporaryFolder] | None) -> DataFrame:
    spark = df.sparkSession
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
    if scope is not None:
        scope.append(temp_dir)
    df.write.mode("append").parquet(temp_dir.path)
    return spark.read.schema(df.schema).parquet(temp_dir.path)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tidemark-", ignore_cleanup_errors=True)
