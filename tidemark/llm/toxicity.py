"""Detect toxic spans and documents with a word-level linear-chain conditional random field (CRF).

The CRF is trained on tagged words. With only document-level labels, the tags are inferred first: a
word in a toxic document is tagged if it, or its stem, is far more frequent in toxic documents than
expected by chance. Forward-backward marginals then identify the toxic spans, and are pooled and
adjusted for text length to score the document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import to_list_array, sizes_to_offsets, sigmoid
from tidemark.llm.chains import forward_backward, pair_marginals
from tidemark.llm.fitting import fit_logistic, minimize
from tidemark.llm.samples import SampleLimit, annotated_sample, labelled_sample
from tidemark.llm.tasks import Columns, bounded_slices, map_text_slices, text_slices
from tidemark.llm.texts import Characters, valid_utf8_text

THRESHOLD = 0.3
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=20_000, bytes=32 << 20)
STEM_LENGTHS = (5, 7)

# Priors: the factor by which a toxic word raises a text's odds, and the number of toxic words.
_ODDS_RATIO = 100
_EXPECTED_WORDS = 4
# In training, one weighted sequence replaces all words beyond this distance from a known feature.
_CONTEXT = 3
_UNTAGGED_SEQUENCE_LENGTH = 1000
_REGULARIZATION = 0.3
_WORDS_PER_BATCH = 1 << 16
# By default, one high-confidence toxic word makes a text toxic, regardless of its length.
_DEFAULT_CALIBRATION = np.array([-4.0, 4.0, 0.0])


class _Words(NamedTuple):
    """A sequence of words, each with its ``text`` index and hashed word and stem ``features``."""

    text: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, characters: Characters) -> "_Words":
        starts, ends = characters.words
        stems = [np.minimum(ends, starts + length) for length in STEM_LENGTHS]
        hashes = [
            characters.hashes(starts, end) + salt
            for salt, end in enumerate([ends, *stems])
        ]
        text_ids = np.repeat(
            np.arange(characters.count, dtype=np.int32), characters.word_counts
        )
        return cls(text_ids, np.stack(hashes))

    @classmethod
    def joined(cls, parts: list["_Words"]) -> "_Words":
        return cls(*(np.concatenate(field, axis=-1) for field in zip(*parts)))

    def slots(self, vocab: np.ndarray) -> np.ndarray:
        """Return each feature's index in ``vocab``, or ``len(vocab)`` if out of vocabulary."""
        ids = pc.index_in(self.features.ravel(), value_set=pa.array(vocab)).fill_null(
            len(vocab)
        )
        return ids.to_numpy().reshape(self.features.shape)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF and the logistic regression that maps its marginals to a document score.

    Attributes:
        features: hashes of the words and stems that were seen in toxic spans.
        weights: their log-potentials for the toxic tag, plus a trailing zero for unknown features.
        transitions: log-potentials of ``[from, to]`` pairs of tags.
        calibration: the intercept and the coefficients for pooled marginals and text length.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Return the toxicity score and toxic spans for each text."""
        characters = Characters(texts)
        words = _Words.of(characters)
        is_start = np.diff(words.text, prepend=-1) != 0
        emissions = self.weights[words.slots(self.features)].sum(axis=0)
        marginals = forward_backward(emissions, self.transitions, is_start).marked
        doc_features = _document_features(marginals, words.text, characters.word_counts)

        is_toxic = marginals >= 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_start
        first = is_toxic & ~continues_span
        last = is_toxic & ~np.roll(continues_span, -1)
        (starts, ends), text_offsets = (
            characters.words,
            characters.offsets[words.text[first]],
        )
        bounds = [starts[first] - text_offsets, ends[last] - text_offsets]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        span_counts = np.bincount(words.text[first], minlength=len(texts))
        return [
            sigmoid(doc_features @ self.calibration),
            to_list_array(spans, span_counts),
        ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limit``, of documents with ``labels.toxic`` 0 or 1.

    Labels that are null or match no document are ignored. If training finds no predictive words,
    for example because the tables are empty, the model classifies nothing as toxic.
    """
    texts, is_toxic = labelled_sample(docs, labels, "toxic", limit)
    words, keep_mask = _deduplicate_by_minhash(texts)
    # Only the hashes are needed from here on, so free the texts' memory for the next steps.
    del texts
    pa.default_memory_pool().release_unused()
    return _fit(words, _infer_word_tags(words, is_toxic), is_toxic, keep_mask)


def fit_toxicity_to_spans(
    docs: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> ToxicityModel:
    """Fit a model on a sample of annotated texts, tagging words that start in ``toxic_spans``.

    Spans use the format returned by :func:`score_toxicity`. An empty array marks a clean text, and
    rows with null ``toxic_spans`` are ignored.
    """
    texts, annotations = annotated_sample(docs, "toxic_spans", limit)
    word_chunks, tags, num_texts = [], [], 0
    for chunk in (texts[:0], *text_slices(texts)):
        characters = Characters(chunk)
        in_span = np.zeros(len(characters.codes), bool)
        for text_id, spans in enumerate(
            annotations[num_texts : num_texts + len(chunk)]
        ):
            text_mask = in_span[slice(*characters.offsets[text_id : text_id + 2])]
            for start, end in filter(None, spans):
                text_mask[start:end] = True
        words = _Words.of(characters)
        word_chunks.append(words._replace(text=num_texts + words.text))
        tags.append(in_span[characters.words[0]])
        num_texts += len(chunk)
    is_toxic = np.array([any(spans) for spans in annotations], bool)
    return _fit(
        _Words.joined(word_chunks),
        np.concatenate(tags),
        is_toxic,
        np.ones(num_texts, bool),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxicity_spans``, computed on the full ``text``.

    A span holds the ``start`` and exclusive ``end`` character offsets of a run of words with a
    toxicity probability of at least 0.5. Texts that are null or contain no words have no spans and
    are scored like short clean texts.
    """
    output_schema = (
        "toxicity double, toxicity_spans array<struct<start: int, end: int>>"
    )
    return map_text_slices(docs, valid_utf8_text(), model.judge, output_schema)


def _fit(
    words: _Words, tags: np.ndarray, is_toxic: np.ndarray, keep_mask: np.ndarray
) -> ToxicityModel:
    """Fit the CRF on word tags, then calibrate scores on the labels of texts in ``keep_mask``."""
    vocab = np.unique(words.features[:, tags])
    in_context = np.zeros(len(tags), bool)
    for feature in words.features:
        hits = np.flatnonzero(pc.is_in(feature, value_set=pa.array(vocab)))
        in_context[
            np.clip(
                hits[:, None] + np.arange(-_CONTEXT, _CONTEXT + 1),
                0,
                len(in_context) - 1,
            )
        ] = True
    text_ids = words.text[in_context]
    feature_ids = _Words(text_ids, words.features[:, in_context]).slots(vocab)
    is_start = np.diff(text_ids, prepend=-1) != 0
    weights, transitions = _fit_crf(
        feature_ids, is_start, tags[in_context], len(vocab), np.sum(~in_context)
    )

    marginals = forward_backward(
        weights[feature_ids].sum(axis=0), transitions, is_start
    ).marked
    doc_features = _document_features(
        marginals, text_ids, np.bincount(words.text, minlength=len(keep_mask))
    )
    calibration = _DEFAULT_CALIBRATION
    if len(vocab):
        calibration = fit_logistic(
            doc_features[keep_mask], is_toxic[keep_mask], _DEFAULT_CALIBRATION
        )
    return ToxicityModel(vocab, weights, transitions, calibration)


def _document_features(
    marginals: np.ndarray, text_ids: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build per-text features: an intercept, noisy-OR pooled marginals and log-scaled length."""
    surprisal = -np.log1p(-np.minimum(marginals, 0.999)) * (marginals > 0.01)
    pooled = np.bincount(text_ids, surprisal, minlength=len(word_counts))
    return np.column_stack(
        [np.ones(len(pooled)), np.log1p(pooled), np.log1p(word_counts / 100)]
    )


def _deduplicate_by_minhash(texts: pa.Array) -> tuple[_Words, np.ndarray]:
    """Deduplicate texts by the MinHash of their word trigrams.

    Without this, every word in a frequently repeated text would appear predictive. Returns the
    words of the retained texts and a mask identifying those texts.
    """
    keep_mask = np.zeros(len(texts), bool)
    seen = set()
    num_texts = 0
    # Preallocate for the maximum possible word count. Memory is only committed as it is written.
    capacity = texts.nbytes // 2 + len(texts)
    num_words = 0
    text_ids = np.empty(capacity, np.int32)
    features = np.empty((1 + len(STEM_LENGTHS), capacity), np.uint32)
    for chunk in text_slices(texts):
        words = _Words.of(Characters(chunk))
        hashes = words.features[0].astype(np.uint64)
        trigrams = (hashes * (np.roll(hashes, 1) | 1) + np.roll(hashes, 2)) * (
            hashes << 32 | 1
        )
        min_hashes = np.full(len(chunk), np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, words.text, trigrams)
        for text_id, signature in enumerate(min_hashes.tolist(), num_texts):
            keep_mask[text_id] = signature not in seen
            seen.add(signature)
        word_mask = keep_mask[num_texts + words.text]
        dest = slice(num_words, num_words + np.count_nonzero(word_mask))
        text_ids[dest], features[:, dest] = (
            num_texts + words.text[word_mask],
            words.features[:, word_mask],
        )
        num_texts = num_texts + len(chunk)
        num_words = dest.stop
    return _Words(text_ids[:num_words], features[:, :num_words]), keep_mask


def _infer_word_tags(words: _Words, is_toxic: np.ndarray) -> np.ndarray:
    """Tag words in toxic texts that have a feature more likely to be toxic than neutral.

    A second pass uses only the toxic texts with few high-confidence words, so that rarer kinds of
    abuse, such as abuse in a low-resource language, are also detected.
    """
    in_toxic = is_toxic[words.text]
    # Count each word once per text, and each stem once per distinct word in that text.
    is_first = np.zeros(len(in_toxic), bool)
    sizes = np.bincount(words.text)
    offsets = sizes_to_offsets(sizes)
    for text_slice in bounded_slices(sizes, _WORDS_PER_BATCH):
        word_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        keys = (
            words.features[0, word_slice]
            | words.text[word_slice].astype(np.int64) << 32
        )
        is_first[word_slice][np.unique(keys, return_index=True)[1]] = True
    scores = _log_odds(words, is_first & in_toxic, is_first & ~in_toxic)
    num_confident = np.bincount(
        words.text[scores > np.log(_ODDS_RATIO)], minlength=len(is_toxic)
    )
    second_pass_mask = is_first & in_toxic & (num_confident < 2)[words.text]
    scores += _log_odds(words, second_pass_mask, is_first & ~in_toxic)
    return in_toxic & (scores > 0)


def _log_odds(
    words: _Words, toxic_mask: np.ndarray, clean_mask: np.ndarray
) -> np.ndarray:
    """Return each word's maximum toxicity log odds across its features, floored at zero."""
    scores = np.zeros(len(words.text), np.float32)
    if not toxic_mask.any() or not clean_mask.any():
        return scores
    toxic_rate = toxic_mask.sum() / (toxic_mask.sum() + clean_mask.sum())
    penalty = np.log1p((_ODDS_RATIO - 1) * toxic_rate)
    for feature in words.features:
        vocab = pc.unique(feature[toxic_mask])
        feature_ids = (
            pc.index_in(feature, value_set=vocab).fill_null(len(vocab)).to_numpy()
        )
        num_toxic = np.bincount(feature_ids[toxic_mask], minlength=len(vocab) + 1)
        num_clean = np.bincount(feature_ids[clean_mask], minlength=len(vocab) + 1)
        prior = -np.log1p(len(vocab) / _EXPECTED_WORDS)
        log_odds = (
            prior + num_toxic * np.log(_ODDS_RATIO) - (num_toxic + num_clean) * penalty
        )
        np.maximum(scores, log_odds.astype(np.float32)[feature_ids], out=scores)
    return scores


def _fit_crf(
    feature_ids: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    num_untagged: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised likelihood of ``tags`` plus ``num_untagged`` untagged words."""
    counts = np.ones(len(tags) + _UNTAGGED_SEQUENCE_LENGTH)
    counts[len(tags) :] += num_untagged / _UNTAGGED_SEQUENCE_LENGTH
    feature_ids = np.pad(
        feature_ids,
        [(0, 0), (0, _UNTAGGED_SEQUENCE_LENGTH)],
        constant_values=num_features,
    )
    is_start = np.append(is_start, np.arange(_UNTAGGED_SEQUENCE_LENGTH) == 0)
    tags = np.pad(tags, (0, _UNTAGGED_SEQUENCE_LENGTH))
    pair_counts = np.bincount(
        2 * (np.roll(tags, 1) & ~is_start) + tags, counts, minlength=4
    )
    # Dividing by the square root of each parameter's frequency makes the problem well conditioned.
    feature_counts = np.bincount(feature_ids.ravel(), minlength=num_features + 1)[
        :num_features
    ]
    scale = 1 / np.sqrt(1 + np.concatenate([np.full(3, tags.sum()), feature_counts]))

    def unpack(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parameters = point * scale
        return np.append(parameters[3:], 0), np.append(0, parameters[:3]).reshape(2, 2)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(point)
        emissions = weights[feature_ids].sum(axis=0)
        beliefs = forward_backward(emissions, transitions, is_start)
        loss = (
            counts @ np.log(beliefs.scale)
            - tags @ emissions
            - pair_counts @ transitions.ravel()
        )
        pair_grad = (
            pair_marginals(beliefs, transitions) @ counts
        ).ravel() - pair_counts
        feature_grad = sum(
            np.bincount(row, beliefs.marked - tags, num_features + 1)
            for row in feature_ids
        )
        delta = (point - initial_point) * scale
        gradient = (
            np.concatenate([pair_grad[1:], feature_grad[:-1]]) + _REGULARIZATION * delta
        )
        return loss + _REGULARIZATION * (delta @ delta) / 2, gradient * scale

    initial_point = np.concatenate([[-8.0, 0.0, -8.0], np.zeros(num_features)]) / scale
    return unpack(minimize(objective, initial_point))
