"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Each passage is encoded, a gated
attention network weights the passages, and their weighted mean is scored (Ilse, Tomczak and
Welling, "Attention-based Deep Multiple Instance Learning", 2018). The model therefore learns which
parts of a document determine its label without passage-level supervision.

Passage features describe structure rather than vocabulary, so one model serves all languages.
"""

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    enumerate_items,
    duplicate_mask,
    sizes_to_offsets,
    sigmoid,
)
from tidemark.llm.samples import SampleLimit, labelled_sample
from tidemark.llm.tasks import Columns, map_text_slices, text_slices
from tidemark.llm.texts import Characters, categories, valid_utf8_text

THRESHOLD = 0.5
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=6_000, bytes=16 << 20)
PASSAGE_CHARACTERS = 256

_NUM_CHARACTER_CLASSES = 8
_WORD_LENGTH_LIMITS = (2, 4, 7, 11, 16)
_ENCODING_SIZE, _ATTENTION_SIZE = 24, 12
_STEPS = 600
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class _Network(NamedTuple):
    """The weights of each layer, with the bias in the last row."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray


class _ForwardPass:
    """A forward pass over concatenated bags, with activations retained for backpropagation."""

    def __init__(
        self, network: _Network, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self.network, self.passages = network, passages
        self.bag = enumerate_items(bag_sizes)[0]
        bag_starts = sizes_to_offsets(bag_sizes)[:-1]
        self.encoded = np.tanh(_affine(passages, network.encoder))
        self.content = np.tanh(_affine(self.encoded, network.content))
        self.gate = sigmoid(_affine(self.encoded, network.gate))
        attention_logits = _affine(self.content * self.gate, network.attention)
        weights = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[self.bag]
        )
        self.attention = weights / np.add.reduceat(weights, bag_starts)[self.bag]
        self.pooled = np.add.reduceat(self.attention * self.encoded, bag_starts)
        self.scores = sigmoid(_affine(self.pooled, network.output)).ravel()

    def gradient(self, labels: np.ndarray) -> _Network:
        """Return the gradient of the mean cross-entropy loss with respect to all weights."""
        network = self.network
        grad_logits = (self.scores - labels)[:, None] / len(labels)
        grad_pooled = (grad_logits @ network.output[:-1].T)[self.bag]
        centred_grad = (grad_pooled * (self.encoded - self.pooled[self.bag])).sum(
            axis=1, keepdims=True
        )
        grad_attention_logits = self.attention * centred_grad
        grad_gated = grad_attention_logits @ network.attention[:-1].T
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = self.attention * grad_pooled
        grad_encoded += (
            grad_content @ network.content[:-1].T + grad_gate @ network.gate[:-1].T
        )
        layers = [
            (self.passages, grad_encoded * (1 - self.encoded**2)),
            (self.encoded, grad_content),
            (self.encoded, grad_gate),
            (self.content * self.gate, grad_attention_logits),
            (self.pooled, grad_logits),
        ]
        return _Network(
            *(np.vstack([inputs.T @ grad, grad.sum(axis=0)]) for inputs, grad in layers)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ``network``, with the mean (``centre``) and scale (``spread``) to standardise input."""

    centre: np.ndarray
    spread: np.ndarray
    network: _Network

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's quality score and the attention weights of its passages."""
        passages, bag_sizes = _extract_passage_features(texts)
        result = _ForwardPass(
            self.network, (passages - self.centre) / self.spread, bag_sizes
        )
        return [result.scores, to_list_array(result.attention.ravel(), bag_sizes)]


def fit_quality(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> QualityModel:
    """Fit a model on a sample, capped by ``limit``, of documents with ``labels.quality`` 0 or 1.

    Null and unmatched labels are ignored. If no labels remain, every text scores 0.5.
    """
    texts, is_high_quality = labelled_sample(docs, labels, "quality", limit)
    feature_batches = map(
        _extract_passage_features, text_slices(texts if len(texts) else pa.array([""]))
    )
    passages, bag_sizes = map(np.concatenate, zip(*feature_batches))
    mean = passages.mean(axis=0)
    scale = passages.std(axis=0) + 0.05
    passages -= mean
    passages /= scale
    return QualityModel(mean, scale, _train(passages, bag_sizes, is_high_quality))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``passage_attention``, computed over the full ``text``.

    Each text is split into equal-length passages of at most ``PASSAGE_CHARACTERS``, whose attention
    weights sum to one. A null or empty text is treated as one empty passage.
    """
    output_schema = "quality_score double, passage_attention array<double>"
    return map_text_slices(docs, valid_utf8_text(), model.judge, output_schema)


def _train(passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray) -> _Network:
    """Train with Adam on mini-batches of bags, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(bag_sizes)
    network = _init_network(rng, passages.shape[1])
    network.output[:] = 0
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in network]
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
        bag_idx, position = enumerate_items(bag_sizes[bags])
        forward = _ForwardPass(
            network, passages[offsets[bags][bag_idx] + position], bag_sizes[bags]
        )
        for layer, grad, (exp_avg, exp_avg_sq) in zip(
            network, forward.gradient(labels[bags]), moments
        ):
            grad += _WEIGHT_DECAY * layer
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            layer -= _LEARNING_RATE * (1 - step / _STEPS) * update
    return network


def _init_network(rng: np.random.Generator, num_features: int) -> _Network:
    attention_shape = (_ENCODING_SIZE, _ATTENTION_SIZE)
    shapes = [(num_features, _ENCODING_SIZE), attention_shape, attention_shape]
    shapes += [(_ATTENTION_SIZE, 1), (_ENCODING_SIZE, 1)]
    return _Network(
        *(
            rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
            for fan_in, fan_out in shapes
        )
    )


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the number of passages in each text."""
    characters = Characters(texts)
    bag_sizes = -(-characters.sizes // PASSAGE_CHARACTERS)
    text_idx, position = enumerate_items(bag_sizes)
    passage_starts = (
        characters.offsets[text_idx]
        + position * characters.sizes[text_idx] // bag_sizes[text_idx]
    )
    lengths = np.diff(passage_starts, append=characters.offsets[-1])
    char_to_passage = np.repeat(np.arange(len(text_idx)), lengths)

    def sqrt_frequencies(
        passage_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * num_bins + bin_idx, minlength=len(text_idx) * num_bins
        ).reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    char_class = _character_class_table().take(characters.codes)
    starts, ends = characters.words
    word_to_passage = char_to_passage[starts]
    word_hash = characters.hashes(starts, ends).astype(np.uint64)
    word_position = enumerate_items(characters.word_counts)[1]
    lag1_hash, lag2_hash = (
        np.roll(word_hash, lag) * (word_position >= lag) for lag in (1, 2)
    )
    trigram_hash = (
        (lag2_hash * HASH_MULTIPLIER + lag1_hash) * HASH_MULTIPLIER + word_hash
    ) * HASH_MULTIPLIER
    features = [
        sqrt_frequencies(
            char_to_passage,
            np.roll(char_class, 1) * _NUM_CHARACTER_CLASSES + char_class,
            _NUM_CHARACTER_CLASSES**2,
        ),
        sqrt_frequencies(
            word_to_passage,
            np.digitize(ends - starts, _WORD_LENGTH_LIMITS),
            len(_WORD_LENGTH_LIMITS) + 1,
        ),
        sqrt_frequencies(word_to_passage, word_hash == lag1_hash, 2),
        sqrt_frequencies(
            word_to_passage,
            duplicate_mask(word_to_passage.astype(np.uint64) << 32 | word_hash),
            2,
        ),
        sqrt_frequencies(
            word_to_passage,
            duplicate_mask(trigram_hash + text_idx[word_to_passage].astype(np.uint64)),
            2,
        ),
        np.log(lengths / PASSAGE_CHARACTERS)[:, None],
    ]
    return np.hstack(features, dtype=np.float32), bag_sizes


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The classes are symbol/other, lowercase or uncased letter, uppercase letter, digit, space, line
    break, clause punctuation and sentence terminator.
    """
    category = categories()
    table = np.zeros(len(category), np.uint8)
    letters = np.flatnonzero((category == b"L") | (category == b"M"))
    table[letters] = [1 + chr(code).isupper() for code in letters.tolist()]
    table[category == b"N"] = 3
    table[category == b"Z"] = 4
    for char_class, chars in ((4, "\t"), (5, "\r\n"), (6, ",;:、，"), (7, ".?。")):
        table[[ord(char) for char in chars]] = char_class
    return table
