"""The corpus tables, read from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.splits import repartition_small_scan
from tidemark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. The ``embeddings`` schema is inferred to preserve vector precision."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small scans so that text processing uses all cores."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
