"""Helpers for running vectorised Python inside Spark tasks on slices of bounded size."""

import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than their slice and should fit in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 256

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to all current and future executors, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was submitted as an archive and is already distributed.
    if package.is_dir():
        archive = Path(
            SparkFiles.getRootDirectory(), f"{package.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        context.addPyFile(str(archive))
    _contexts_with_library.add(context)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from equal-length columns, casting them to ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return its output as a DataFrame."""
    ship_library(rows.sparkSession)
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_nonempty_batches(batches)):
            yield to_record_batch(columns, schema)

    return rows.mapInArrow(run, ddl)


def map_text_slices(
    rows: DataFrame,
    text: Column,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of whole texts, without a shuffle.

    Each text must be a non-null string, binary value or array of token IDs.
    """
    ship_library(rows.sparkSession)
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_nonempty_batches(batches):
            for chunk in text_slices(texts, slice_bytes, slice_rows):
                yield to_record_batch(func(chunk), schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a downstream filter.
    udf = F.arrow_udf(run, StructType.fromDDL(ddl)).asNondeterministic()
    result_col = unique_column_name(rows, "described")
    return (
        rows.withColumn(result_col, udf(text))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = 1 << 30
) -> Iterator[slice]:
    """Yield slices within the size and row limits. An oversized item gets its own slice."""
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Split an array of texts into bounded slices, keeping each text intact."""
    if pa.types.is_list(texts.type):
        sizes = texts.value_lengths().to_numpy() * np.int64(
            texts.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(texts).to_numpy()
    return (texts[chunk] for chunk in bounded_slices(sizes, max_bytes, max_rows))


def _iter_nonempty_batches[Batch: (pa.RecordBatch, pa.Array)](
    batches: Iterator[Batch],
) -> Iterator[Batch]:
    """Yield non-empty batches, releasing unused Arrow memory to the OS after each one.

    Workers are reused across tasks and would otherwise retain their peak memory in later stages.
    """
    for batch in filter(len, batches):
        yield batch
        pa.default_memory_pool().release_unused()
