"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, language, mixing, quality, simhash, toxicity
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.projection_forest import cluster_embeddings
from tidemark.llm.suffixes.dedup import remove_repeats
from tidemark.llm.tables import read_corpus_table, read_documents
from tidemark.llm.texts import text_bytes


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded bytes."""
    docs = read_documents(spark, data_dir)
    return byte_pairs.encode_and_decode(docs, byte_pairs.read_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the rest."""
    num_bytes = F.length(text_bytes()).cast("bigint")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    model = quality.fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        _prediction_columns(held_out, "quality_score", quality.THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    prediction_cols = _prediction_columns(held_out, "toxicity", toxicity.THRESHOLD)
    return scored.select(*prediction_cols, F.col("toxicity_spans").alias("spans"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    return language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in a rebalanced mix, and whether it is sampled."""
    return mixing.balance_corpus(read_documents(spark, data_dir)).select(
        "doc_id",
        *mixing.DIMENSIONS,
        mixing.word_count().alias("n_tokens"),
        "probability",
        "drawn"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9; flag one embedding to keep in each."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _prediction_columns(
    held_out: Column, score_col: str, threshold: float
) -> list[Column]:
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    ]
