"""Remove repeated substrings from documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.suffixes.extension import MAX_GROUP_SIZE, repeated_windows
from tidemark.llm.suffixes.index import SuffixIndex
from tidemark.llm.suffixes.sampling import TEXT_KEY, MatchLengths, merge_ranges_by_text
from tidemark.llm.tasks import unique_column_name
from tidemark.llm.texts import text_bytes
from tidemark.sources.scratch import materialize_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Project documents to the input schema of :class:`SuffixIndex`."""
    return docs.select(*_text_key(), text_bytes()).toDF(*TEXT_KEY, "bytes")


def remove_repeats(
    docs: DataFrame,
    lengths: MatchLengths = MatchLengths(),
    batches: int = 4,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a window that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones within a text. Windows never span texts.
    A duplicate row counts as another occurrence. Ids may be null. Documents are indexed in
    ``batches``; more batches make each shuffle smaller without changing the result. Adds:

    - ``removed_spans``: the ``start`` and exclusive ``end`` of each maximal run of removed bytes.
    - ``kept_bytes``: the remaining bytes. Empty for a null text.
    - ``kept_text``: the remaining bytes as text, minus partial characters at span boundaries.
    """
    with _enable_shuffle_cleanup(docs.sparkSession):
        repeats = materialize_result(
            _find_repeats, keyed_texts(docs), lengths, batches, max_group
        )
    return _remove_spans(docs, repeats, lengths)


def remove_new_repeats(
    docs: DataFrame,
    indexed_docs: DataFrame,
    index: SuffixIndex,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Add ``docs`` to an open ``index`` as one batch and deduplicate them against the full index.

    ``indexed_docs`` holds the original documents of the index's other batches. They aren't sorted
    again, and only their long matches are compared. The result for the new documents matches running
    :func:`remove_repeats` on the full corpus. Write it before the index's ``with`` block exits.
    """
    texts = keyed_texts(docs)
    with _enable_shuffle_cleanup(docs.sparkSession):
        index.add(texts)
        corpus = keyed_texts(indexed_docs).union(texts)
        matches = index.matches()
        repeats = materialize_result(
            repeated_windows, corpus, matches, index.lengths, max_group
        )
    return _remove_spans(docs, repeats, index.lengths)


def _remove_spans(
    docs: DataFrame, repeats: DataFrame, lengths: MatchLengths
) -> DataFrame:
    *key_cols, ranges_col, bytes_col = (
        unique_column_name(docs, name) for name in (*TEXT_KEY, "ranges", "bytes")
    )
    merged_ranges = merge_ranges_by_text(repeats, reach=lengths.window).toDF(
        *key_cols, ranges_col
    )
    spans = F.transform(
        F.coalesce(ranges_col, F.array()),
        lambda run: F.struct(
            run.first.alias("start"), (run.last + lengths.window).alias("end")
        ),
    )
    retained_segments = _segments_between_spans(
        F.col(bytes_col), F.col("removed_spans")
    )
    return (
        docs.withColumns(dict(zip(key_cols, _text_key())))
        .join(merged_ranges, key_cols, "left")
        .withColumn("removed_spans", spans)
        .withColumn(bytes_col, text_bytes())
        .withColumns(
            {
                "kept_bytes": F.array_join(retained_segments, "").cast("binary"),
                "kept_text": F.array_join(
                    F.transform(retained_segments, _trim_partial_utf8), ""
                ),
            }
        )
        .drop(*key_cols, ranges_col, bytes_col)
    )


def _find_repeats(
    texts: DataFrame, lengths: MatchLengths, batches: int, max_group: int
) -> DataFrame:
    batch_id = F.pmod(F.xxhash64("doc"), F.lit(batches))
    with SuffixIndex(texts.sparkSession, lengths) as index:
        for batch in range(batches):
            index.add(texts.where(batch_id == batch))
    return repeated_windows(texts, index.matches(), lengths, max_group)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _text_key() -> list[Column]:
    """Build a key that distinguishes texts even if ids are null or duplicated.

    Rows with the same key have the same spans removed.
    """
    return [F.coalesce("doc_id", F.xxhash64("text")), F.hash("text")]


def _segments_between_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return segments.cast("array<string>")


def _trim_partial_utf8(segment: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(segment), segment).otherwise(trimmed)
