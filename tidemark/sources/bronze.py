"""Read the bronze layer: raw JSON, one file per endpoint and run.

Bronze is either a directory, ``<root>/<endpoint>/dt=<day>/<file>.json``, or a Parquet table with
one row per file. Both are read into the same schema: ``object_key``, ``endpoint_name``, ``dt``,
``landed_at`` and ``body``.
"""

import datetime as dt
from collections.abc import Collection, Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import from_epoch_micros
from tidemark.sources import files
from tidemark.sources.splits import (
    configure_listing_parallelism,
    coalesce_small_files,
    repartition_small_scan,
)
from tidemark.sources.tables import SCHEMAS, file_stream_options, table_path

KEY_PREFIX = "bronze"
FILES_PER_BATCH = 100_000

# Unlike the text source, binaryFile only opens a file when its content column is selected.
_JSON_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": True,
}


def object_key(endpoint_name: Column, day: Column, file_name: Column) -> Column:
    """Build the object key of a bronze file."""
    return F.format_string(
        f"{KEY_PREFIX}/%s/dt=%s/%s", endpoint_name, day.cast("string"), file_name
    )


def read_bronze(
    spark: SparkSession,
    root: str,
    endpoints: Collection[str] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Read the bronze files under ``root``; a root ending in ``.parquet`` is read as a table.

    Partitions outside ``endpoints`` or the dates ``first`` to ``last`` are pruned before listing.
    Files excluded by a downstream filter on ``endpoint_name`` or ``dt`` are listed but never opened.
    """
    if root.rstrip("/").endswith(".parquet"):
        df = spark.read.schema(SCHEMAS["bronze_files"]).parquet(root)
        if endpoints is not None:
            df = df.where(F.col("endpoint_name").isin(list(endpoints)))
        df = df.where(F.col("dt") >= first) if first else df
        df = df.where(F.col("dt") <= last) if last else df
        return repartition_small_scan(df, "object_key")
    partitions = _list_day_partitions(spark, root, endpoints, first, last)
    if not partitions:
        return spark.createDataFrame([], SCHEMAS["bronze_files"])
    paths = [f"{root}/{endpoint}/dt={day}" for endpoint, day in partitions]
    nonempty_files_df = _to_bronze_schema(
        coalesce_small_files(spark.read.load(paths, **_JSON_READ_OPTIONS))
    )
    return nonempty_files_df.unionByName(_find_empty_files(spark, root, partitions))


def read_bronze_table(
    spark: SparkSession, data_dir: str, name: str = "bronze_files"
) -> DataFrame:
    """Read a table of bronze files from the input data directory."""
    return read_bronze(spark, table_path(data_dir, name))


def read_empty_files(spark: SparkSession, root: str, endpoint_name: str) -> DataFrame:
    """List an endpoint's zero-byte files, which :func:`stream_bronze` skips."""
    return _find_empty_files(
        spark, root, _list_day_partitions(spark, root, [endpoint_name])
    )


def upsert_bronze_files(existing_df: DataFrame, root: str) -> DataFrame:
    """Upsert the files under ``root`` into ``existing_df`` by ``object_key``.

    The key includes the date, so only date partitions present on both sides are joined.
    """
    spark = existing_df.sparkSession
    day = F.col("dt").cast("string")
    incoming_df = read_bronze(spark, root)
    existing_days = {value for (value,) in existing_df.select(day).distinct().collect()}
    is_shared_day = day.isin(
        sorted(
            existing_days & {value for _, value in _list_day_partitions(spark, root)}
        )
    )
    unmatched_df = existing_df.where(is_shared_day).join(
        incoming_df.where(is_shared_day), "object_key", "left_anti"
    )
    return incoming_df.unionByName(existing_df.where(~is_shared_day)).unionByName(
        unmatched_df
    )


def stream_bronze(
    spark: SparkSession,
    root: str,
    endpoint_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an endpoint's JSON files as a stream, creating its directory if needed.

    Planning uses memory per file, so a backlog is split into micro-batches of at most
    ``files_per_batch`` files (default: ``FILES_PER_BATCH``).
    """
    files.make_folder(spark, f"{root}/{endpoint_name}")
    configure_listing_parallelism(spark)
    options = _JSON_READ_OPTIONS | file_stream_options(
        files_per_batch or FILES_PER_BATCH
    )
    # Disable the listing cache, or files left over from a full batch form an undersized batch.
    options["maxCachedFiles"] = 0
    return _to_bronze_schema(
        spark.readStream.load(f"{root}/{endpoint_name}", **options)
    )


def _to_bronze_schema(files_df: DataFrame) -> DataFrame:
    """Map files to the bronze schema, parsing paths from ``_metadata`` to allow filter pushdown."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    endpoint_name, partition_dir, file_name = (
        F.split_part(path, F.lit("/"), F.lit(index)) for index in (-3, -2, -1)
    )
    day = F.substring_index(partition_dir, "dt=", -1).try_cast("date")
    return files_df.where(day.isNotNull()).select(
        object_key(endpoint_name, day, file_name).alias("object_key"),
        endpoint_name.alias("endpoint_name"),
        day.alias("dt"),
        from_epoch_micros(F.unix_micros("modificationTime")).alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def _list_day_partitions(
    spark: SparkSession,
    root: str,
    endpoints: Collection[str] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> list[tuple[str, str]]:
    """List the ``(endpoint, day)`` partitions for the given endpoints and date range."""
    return [
        (endpoint, partition_dir.removeprefix("dt="))
        for endpoint in (
            files.list_names(spark, root) if endpoints is None else endpoints
        )
        for partition_dir in files.list_names(spark, f"{root}/{endpoint}")
        if f"dt={first or dt.date.min}" <= partition_dir <= f"dt={last or dt.date.max}"
    ]


def _find_empty_files(
    spark: SparkSession, root: str, partitions: list[tuple[str, str]]
) -> DataFrame:
    """Find zero-byte files, which Spark's readers skip. Listing is distributed across tasks."""
    root_uri = files.to_pyarrow_uri(spark, root)

    def list_empty_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for endpoint, day in (partitions[index] for index in batch["id"]):
                selector = pyarrow.fs.FileSelector(f"{base_path}/{endpoint}/dt={day}")
                empty_files = [
                    (endpoint, day, info.base_name, info.mtime.replace(tzinfo=None))
                    for info in file_system.get_file_info(selector)
                    if info.size == 0 and info.extension == "json"
                ]
                if empty_files:
                    yield pd.DataFrame(
                        empty_files,
                        columns=["endpoint_name", "dt", "name", "landed_at"],
                    )

    schema = "endpoint_name string, dt string, name string, landed_at timestamp_ntz"
    return (
        spark.range(len(partitions))
        .mapInPandas(list_empty_files, schema)
        .select(
            object_key(F.col("endpoint_name"), F.col("dt"), F.col("name")).alias(
                "object_key"
            ),
            "endpoint_name",
            F.col("dt").cast("date"),
            "landed_at",
            F.lit("").alias("body"),
        )
    )
