"""Tune parallelism for scans of text data where Spark's defaults perform poorly.

A scan is a plain file read or a micro-batch of files. Scans of many large files are left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_TASK = 32 << 20
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def repartition_small_scan(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores if the scan would leave at least half of them idle.

    Text compresses so well that a single Parquet split can be slow to parse.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() > num_cores:
        return scan_df
    return scan_df.repartition(num_cores, *keys)


def coalesce_small_files(scan_df: DataFrame) -> DataFrame:
    """Coalesce partitions by input size. By default, a task gets at most 32 files, however small."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(2 * num_cores, get_scan_size_bytes(scan_df) // _BYTES_PER_TASK)
    # Spark uses a huge estimate for unknown sizes, so cap the partition count at the int32 maximum.
    return scan_df.coalesce(min(num_partitions, 2**31 - 1))


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to a few tasks per core, unless already configured for the session.

    A file stream lists every file in a batch, and lists the last batch again on restart.
    By default, Spark launches one task per file, up to 10,000.
    """
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_CONF, 4 * spark.sparkContext.defaultParallelism
        )


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return a scan's input size from plan statistics, without reading the files."""
    return int(str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
