"""Training samples of full texts, limited by both row count and total bytes.

Texts are sampled in hash order, so a sample doesn't depend on partitioning, and duplicate texts are
sampled only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import valid_utf8_text
from tidemark.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of ``rows`` and total ``bytes`` of text in a sample."""

    rows: int
    bytes: int


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts whose ``doc_id`` is labelled 0 or 1 in ``label_col``; return texts and labels."""
    valid_labels = labels.where(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).alias("label")
    )
    candidates = (
        _select_sampling_metadata(docs, "doc_id")
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    texts, sampled_labels = _collect_sample(
        docs, candidates.orderBy("draw", "label"), limit
    )
    return texts, np.array(sampled_labels, bool)


@scratch_scope()
def sample_by_class(
    docs: DataFrame, label_col: str, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample roughly equally from each class in ``label_col``, as far as class sizes allow."""
    metadata = _select_sampling_metadata(docs.dropna(subset=label_col), label_col).toDF(
        "label", "draw", "size"
    )
    candidates = materialize(metadata.distinct())
    class_sizes = materialize(
        candidates.groupBy("label").agg(F.count("*").alias("class_size"))
    )
    # Estimate each text's rank within its class from its hash to avoid a per-class sort.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("class_size")
    texts, sampled_labels = _collect_sample(
        docs, candidates.join(class_sizes, "label").orderBy(approx_rank, "label"), limit
    )
    return texts, np.array(sampled_labels, object)


def annotated_sample(
    docs: DataFrame, column: str, limit: SampleLimit
) -> tuple[pa.Array, list]:
    """Sample texts where ``column`` is not null; return the texts and the column's values."""
    candidates = _select_sampling_metadata(docs.dropna(subset=column), column).toDF(
        "label", "draw", "size"
    )
    return _collect_sample(docs, candidates.distinct().orderBy("draw", "label"), limit)


def _select_sampling_metadata(docs: DataFrame, column: str) -> DataFrame:
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    return docs.select(
        column, F.xxhash64("text").alias("draw"), num_bytes.alias("size")
    )


def _collect_sample(
    docs: DataFrame, sorted_candidates: DataFrame, limit: SampleLimit
) -> tuple[pa.Array, list]:
    selected, remaining_bytes = [], limit.bytes
    for row in sorted_candidates.limit(limit.rows).collect():
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    if not selected:
        return pa.array([], pa.string()), []
    hashes = np.array([row.draw for row in selected])
    sample_keys = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"draw": hashes}))
    )
    texts = docs.select(F.xxhash64("text").alias("draw"), "text").join(
        sample_keys, "draw", "left_semi"
    )
    sample_table = (
        texts.dropDuplicates(["draw"]).withColumn("text", valid_utf8_text()).toArrow()
    )
    ordered_texts = sample_table["text"].take(
        pc.index_in(hashes, value_set=sample_table["draw"])
    )
    return ordered_texts.chunk(0), [row.label for row in selected]
