"""Nearest-centroid language identification, with several centroids per language.

Each text is encoded as a unit TF-IDF vector of hashed character n-grams. Each language's training
texts are clustered, so that one language may have several scripts or styles. A text is rejected if
its similarity to the nearest centroid is well below that expected for the language and text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.fitting import fit_spherical_kmeans, normalize_rows
from tidemark.llm.samples import SampleLimit, sample_by_class
from tidemark.llm.tasks import Columns, map_text_slices, map_batches, text_slices
from tidemark.llm.texts import Characters, categories, valid_utf8_text

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=2_000, bytes=16 << 20)
MAX_NGRAM_LENGTH = 3

# Reject texts that score at most this fraction of the similarity expected for their length.
_MIN_SIMILARITY = 0.5
# 2**32 divided by the golden ratio, rounded to an odd integer.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier over hashed n-gram features.

    Attributes:
        rarity: the inverse document frequency of each hash bucket.
        centroids: unit vectors, several per language.
        languages: the language of each centroid.
        half_lengths: for each centroid, the letter count ``h`` at which a text in its language has
            a squared cosine similarity of 0.5. At ``n`` letters, ``n / (n + h)`` is expected.
    """

    rarity: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    half_lengths: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language, cosine similarity and rejection flag."""
        if not len(self.languages):
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, True)]
        vectors, num_letters = _tfidf_vectors(texts, self.rarity)
        cosines = vectors @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        score = np.where(num_letters > 0, np.clip(cosines.max(axis=1), 0, 1), 0).astype(
            np.float64
        )
        expected_score = np.sqrt(
            num_letters / (num_letters + self.half_lengths[nearest])
        )
        language = np.where(num_letters > 0, self.languages[nearest], UNDETERMINED)
        return [language, score, score <= _MIN_SIMILARITY * expected_score]


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    hash_bits: int = 13,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
) -> LanguageModel:
    """Train a language classifier on the ``text`` of rows with a non-null ``lang``.

    Document frequencies are counted over all labelled rows. The centroids are fitted to a sample
    drawn round-robin across languages, up to ``sample_limit``. Texts without letters are ignored.
    """
    labelled_docs = docs.where(F.col("lang").isNotNull()).select("text", "lang")
    idf = _inverse_document_frequencies(labelled_docs, 1 << hash_bits)
    texts, labels = sample_by_class(labelled_docs, "lang", sample_limit)
    centroids, languages, half_lengths = [], [], []
    for language in sorted(set(labels)):
        features = [
            _tfidf_vectors(chunk, idf)
            for chunk in text_slices(texts.filter(labels == language))
        ]
        vectors, num_letters = map(np.concatenate, zip(*features))
        vectors = vectors[num_letters > 0]
        num_letters = num_letters[num_letters > 0]
        if len(vectors):
            lang_centroids = fit_spherical_kmeans(vectors, centroids_per_language)
            cosines = (vectors @ lang_centroids.T).max(axis=1)
            centroids.extend(lang_centroids)
            languages += [language] * len(lang_centroids)
            half_lengths += [
                max(1.0, np.median(num_letters * (1 / cosines**2 - 1)))
            ] * len(lang_centroids)
    arrays = np.array(centroids), np.array(languages, object), np.array(half_lengths)
    return LanguageModel(idf, *arrays)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, ``lang_score`` and ``lang_rejected``.

    The score is the cosine similarity. Rejected texts still get their nearest language, with ties
    broken alphabetically. Null texts and texts without letters are labelled ``und``, scored 0 and
    rejected, as is every text if the model has no languages.
    """
    added_schema = "lang_pred string, lang_score double, lang_rejected boolean"
    return map_text_slices(docs, valid_utf8_text(), model.judge, added_schema)


def _inverse_document_frequencies(docs: DataFrame, buckets: int) -> np.ndarray:
    count_fn = partial(_count_document_frequencies, buckets=buckets)
    counts = map_batches(
        docs.select(valid_utf8_text().alias("text")), count_fn, "bucket int, n bigint"
    )
    totals = np.zeros(buckets + 1)
    for bucket, doc_count in counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = doc_count
    return (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    """Count a partition's texts per hash bucket; an extra bucket counts all texts with letters."""
    totals = np.zeros(buckets + 1, np.int64)
    for batch in batches:
        for texts in text_slices(batch["text"]):
            counts, num_letters = _count_ngrams(texts, buckets)
            totals += np.append((counts > 0).sum(axis=0), np.count_nonzero(num_letters))
    yield [np.flatnonzero(totals), totals[totals > 0]]


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts, num_letters = _count_ngrams(texts, len(idf))
    return normalize_rows(np.sqrt(counts, dtype=np.float32) * idf), num_letters


def _count_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's n-grams per bucket, and its letters. N-grams stay within a padded word."""
    characters = Characters(texts)
    category = categories().view(np.uint8).take(characters.codes)
    is_letter = category == ord("L")
    num_letters = np.add.reduceat(is_letter, characters.offsets[:-1], dtype=np.int64)
    codes = characters.folded * (is_letter | (category == ord("M")))

    row_offsets = np.repeat(np.arange(len(texts)) * buckets, characters.sizes)
    flat_indices = np.empty((MAX_NGRAM_LENGTH, len(codes)), np.int64)
    hashes, in_word = np.zeros_like(codes), codes != 0
    for indices in flat_indices:
        hashes = (
            np.roll((hashes ^ hashes >> 15) * in_word, 1) + codes
        ) * _HASH_MULTIPLIER
        np.add(row_offsets, hashes >> (33 - buckets.bit_length()), out=indices)
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) * buckets).reshape(
        -1, buckets
    )
    # Discard bucket 0, which the separators between words hash to.
    counts[:, 0] = 0
    return counts, num_letters
