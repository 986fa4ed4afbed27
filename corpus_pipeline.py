"""Corpus preprocessing pipeline: toxicity filtering, deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, mixing, simhash, toxicity
from tidemark.llm.suffixes.dedup import remove_repeats
from tidemark.llm.tables import read_corpus_table, read_documents
from tidemark.sources.scratch import materialize_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity model on the labelled corpus and keep documents below the threshold.

    Null and empty texts are kept. If no training document is labelled toxic, nothing is dropped.
    """
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(examples, labels))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Null and blank texts form one cluster."""
    return simhash.deduplicate_by_simhash(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Documents without duplicate substrings, including
    those with null text, pass through unchanged.
    """
    is_unchanged = F.size("removed_spans") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    deduplicated = remove_repeats(docs.select(DOCUMENT_COLUMNS)).withColumns(
        updated_columns
    )
    return deduplicated.where(is_unchanged | F.col("text").rlike(r"\S")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, languages and topics. Nulls keep their share."""
    return mixing.balance_corpus(docs).where("drawn").select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and a round-trip check flag. Null text has no tokens."""
    encoded = byte_pairs.encode_and_decode(docs, byte_pairs.read_vocabulary())
    is_lossless = F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "packed_ids",
        is_lossless.alias("decodes_exactly"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs
