"""Tests for the toxicity, quality and language models: numerics, held-out accuracy, edge cases."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    prose,
    vocabulary,
    add_conflicting_columns,
)
from tidemark.llm import language, quality, queries, toxicity
from tidemark.llm.chains import forward_backward, pair_marginals
from tidemark.llm.samples import SampleLimit, labelled_sample
from tidemark.llm.tables import read_corpus_table

# Synthetic placeholders for real insults.
INSULTS = ["blorptak", "snivvelgrum", "zärkwit"]


def create_labels_df(spark, column: str, labels: list):
    return spark.createDataFrame(
        list(enumerate(labels)), f"doc_id bigint, {column} int"
    )


def insulting(chance: random.Random, num_words: int) -> str:
    words = [*prose(chance, num_words).split(), *chance.choices(INSULTS, k=3)]
    return " ".join(chance.sample(words, len(words)))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    sizes = [5, 1, 7]
    transitions = rng.normal(0, 2, (2, 2))
    emissions = rng.normal(0, 3, sum(sizes))
    posteriors = forward_backward(
        emissions, transitions, np.isin(np.arange(13), [0, 5, 6])
    )
    for start, size in zip([0, 5, 6], sizes):
        span = slice(start, start + size)
        tags = np.array(list(product((0, 1), repeat=size)))
        prev_tags = np.pad(tags[:, :-1], [(0, 0), (1, 0)])
        weights = np.exp(
            tags @ emissions[span] + transitions[prev_tags, tags].sum(axis=1)
        )
        assert posteriors.marked[span] == pytest.approx(weights @ tags / weights.sum())
        assert posteriors.scale[span].prod() == pytest.approx(weights.sum())
        exit_probs = weights @ (prev_tags * (1 - tags)) / weights.sum()
        assert pair_marginals(posteriors, transitions)[1, 0, span] == pytest.approx(
            exit_probs
        )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = quality._init_network(rng, 5)
    passages = rng.normal(size=(9, 5))
    sizes = np.array([4, 1, 4])
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        return -np.log(
            np.abs(quality._ForwardPass(network, passages, sizes).scores + labels - 1)
        ).mean()

    for layer, grad in zip(
        network, quality._ForwardPass(network, passages, sizes).gradient(labels)
    ):
        delta = rng.normal(0, 1e-7, layer.shape)
        base_loss = compute_loss()
        layer += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )
        layer -= delta


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.8),
        (queries.quality_scores, "quality", 1, 3, 0.98),
    ],
)
def test_held_out_f1_meets_threshold(
    spark, sample_dir, query, label, fold, folds, least_f1
):
    labels = dict(
        read_corpus_table(spark, sample_dir, "labels").select("doc_id", label).collect()
    )
    rows = query(spark, sample_dir).collect()
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out]
    ).T
    assert 2 * (predicted @ actual) / (predicted.sum() + actual.sum()) >= least_f1


def test_held_out_language_accuracy_meets_threshold(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    held_out = (
        queries.language_predictions(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [
        row.lang == row.lang_pred and not row.rejected for row in held_out.collect()
    ]
    assert np.mean(is_correct) > 0.98


def test_detects_toxic_spans_at_any_offset_and_scores_edge_cases_as_clean(spark):
    rng = random.Random(3)
    labels = [1, 0, 0, None] * 40
    texts = [
        (insulting if label else prose)(rng, rng.randint(5, 400)) for label in labels
    ]
    model = toxicity.fit_toxicity(
        documents(spark, texts), create_labels_df(spark, "toxic", labels)
    )

    quoted = "ünd “ZÄRKWIT”, so blorptak"
    long_text = prose(rng, 100_000) + " blorptak is" * 5
    rows = [(1, quoted), (1, quoted), (None, long_text), *enumerate(EDGE_CASE_TEXTS)]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "toxicity", "toxicity_spans"
    )
    first, duplicate, long_row, *edge_case_rows = toxicity.score_toxicity(
        docs, model
    ).collect()
    assert [quoted[start:end] for start, end in first.toxicity_spans] == [
        "ZÄRKWIT",
        "blorptak",
    ]
    assert first == duplicate and first.toxicity > 0.5
    assert (
        long_row.toxicity > 0.5
        and long_row.toxicity_spans[-1].end == len(long_text) - 3
    )
    assert all(row.toxicity < 0.1 and not row.toxicity_spans for row in edge_case_rows)


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    rng, phrase = random.Random(6), "blorptak face"
    rows = [(None, []), ("unannotated", None)]
    for _ in range(40):
        prefix = prose(rng, 9)
        rows.append((f"{prefix} {phrase} again", [(len(prefix) + 1, len(prefix) + 14)]))
        rows += [(f"{prose(rng, 9)} face {prose(rng, 9)}", []) for _ in range(2)]
    schema = "text string, toxic_spans array<struct<start: int, end: int>>"
    model = toxicity.fit_toxicity_to_spans(spark.createDataFrame(rows, schema))

    docs = documents(spark, [f"you {phrase} there", "your kind face there"])
    toxic_row, clean_row = toxicity.score_toxicity(docs, model).collect()
    assert (toxic_row.toxicity_spans, clean_row.toxicity_spans) == ([(4, 17)], [])
    assert clean_row.toxicity < toxicity.THRESHOLD < toxic_row.toxicity


def test_attention_focuses_on_low_quality_passage(spark):
    rng = random.Random(4)

    def make_spam(prefix_words: int, suffix_words: int) -> str:
        return prose(rng, prefix_words) + " $$$ BUY!!" * 30 + prose(rng, suffix_words)

    labels = [1, 0] * 80
    sizes = [(rng.randint(0, 300), rng.randint(30, 300)) for _ in labels]
    texts = [
        prose(rng, sum(size)) if is_good else make_spam(*size)
        for is_good, size in zip(labels, sizes)
    ]
    model = quality.fit_quality(
        documents(spark, texts), create_labels_df(spark, "quality", labels)
    )

    clean_text = prose(rng, 100_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, make_spam(500, 0)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows), "quality_score")
    clean_row, duplicate, spam_row, *edge_cases = quality.score_quality(
        docs, model
    ).collect()
    assert (
        clean_row == duplicate
        and clean_row.quality_score > 0.9
        and spam_row.quality_score < 0.1
    )
    assert sum(spam_row.passage_attention[-2:]) > 0.5
    assert all(
        0 <= row.quality_score <= 1 and row.passage_attention == [1]
        for row in edge_cases
    )


def test_identifies_multi_script_languages_and_rejects_unknown_languages(spark):
    rng = random.Random(5)
    alphabets = ["aeklmnst", "абвгдежз", "ioupqrwz", "αβγδεζηθ"]
    latin, cyrillic, other_latin, unknown = (
        vocabulary(1, letters=letters) for letters in alphabets
    )
    lang_vocabs = [
        ("xx", latin),
        ("xx", cyrillic),
        ("yy", other_latin),
        (None, unknown),
    ] * 15
    rows = [(prose(rng, 80, words), lang) for lang, words in lang_vocabs]
    rows += [(None, "zz"), ("1", "xx")]
    model = language.fit_languages(
        spark.createDataFrame(rows, "text string, lang string")
    )

    texts = [prose(rng, 30, words).upper() for words in (latin, cyrillic, unknown)]
    texts += [prose(rng, 100_000, other_latin)] * 2 + [None, "", "12 !? 🙂"]
    docs = add_conflicting_columns(documents(spark, texts), "lang", "lang_pred")
    results = language.identify_languages(docs, model).collect()
    assert results.pop(2).lang_rejected
    assert [row.lang_pred for row in results] == [
        "xx",
        "xx",
        "yy",
        "yy",
        "und",
        "und",
        "und",
    ]
    assert [row.lang_rejected for row in results] == [
        row.lang_score == 0 for row in results
    ]


def test_models_trained_on_empty_input_return_defaults(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some words", None])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    language_model = language.fit_languages(add_conflicting_columns(empty_df, "lang"))
    for score_fn, model, column, expected in (
        (
            toxicity.score_toxicity,
            toxicity.fit_toxicity(empty_df, labels),
            "toxicity",
            0.018,
        ),
        (
            quality.score_quality,
            quality.fit_quality(empty_df, labels),
            "quality_score",
            0.5,
        ),
        (language.identify_languages, language_model, "lang_pred", "und"),
    ):
        actual = [row[column] for row in score_fn(docs, model).collect()]
        assert actual == pytest.approx([expected] * 2, abs=0.001)
        assert score_fn(empty_df, model).collect() == []


def test_labelled_sample_respects_limits_and_returns_distinct_untruncated_texts(spark):
    texts = [f"text {i % 20:02}" for i in range(60)] + ["long" * 100]
    docs = documents(spark, texts)
    labels = create_labels_df(spark, "toxic", [0, 1] * 30 + [1])
    for limit, expected_size in (
        (SampleLimit(100, 150), 20),
        (SampleLimit(100, 70), 10),
    ):
        sample_texts, sample_labels = labelled_sample(docs, labels, "toxic", limit)
        assert len(set(sample_texts.to_pylist())) == len(sample_texts) == expected_size
        assert [
            int(text[-1]) % 2 for text in sample_texts.to_pylist()
        ] == sample_labels.tolist()
    assert len(labelled_sample(docs, labels, "toxic", SampleLimit(5, 10_000))[0]) == 5
