"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import prose, add_conflicting_columns
from tidemark.llm.tables import SCHEMAS, read_corpus_table
from tidemark.sources.scratch import materialize


def test_pipeline_encodes_filtered_deduplicated_sample(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    result = corpus_pipeline.run(spark, sample_dir)
    labelled = docs.select("doc_id", "text").join(labels, "doc_id", "left")
    rows = result.join(labelled, "doc_id").collect()
    assert 0.3 < len(rows) / docs.count() < 0.7
    assert len({row.text for row in rows}) == len(rows)
    assert all(
        row.decodes_exactly and len(row.packed_ids) == 4 * row.n_tokens for row in rows
    )
    assert sum(row.toxic or 0 for row in rows) < 0.2 * labels.where("toxic = 1").count()


def test_stages_handle_edge_cases_and_preserve_clean_documents(spark, sample_dir):
    rng = random.Random(1)
    shared, clean, prefix_a, prefix_b = (
        prose(rng, size) for size in (60, 50_000, 200, 200)
    )
    texts = {
        -1: clean,
        -2: clean.upper(),
        -3: f"{prefix_a}<{shared}",
        -4: f"{prefix_b}>{shared}",
    }
    texts |= {-5: shared, -6: None, -7: "", None: "no id"}
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[2:3], SCHEMAS["documents"])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(
            spark,
            add_conflicting_columns(docs, "toxicity", "kept_text", "drawn"),
            sample_dir,
        )
        assert result.dtypes == docs.dtypes
        docs = materialize(result)
        outputs[name] = docs.collect()

    assert len(outputs["toxicity"]) == 9
    assert sorted(row.doc_id or 0 for row in outputs["simhash_near_dedup"]) == [
        -7,
        -5,
        -4,
        -3,
        -2,
        0,
    ]
    assert {
        row.doc_id: (row.text, row.n_chars) for row in outputs["suffix_array_dedup"]
    } == {
        -2: (clean.upper(), None),
        -3: (f"{prefix_a}<", len(prefix_a) + 1),
        -4: (f"{prefix_b}>", len(prefix_b) + 1),
        -7: ("", None),
        None: ("no id", None),
    }
    assert set(outputs["source_mixing"]) <= set(outputs["suffix_array_dedup"])
    edge_case_docs = add_conflicting_columns(
        spark.createDataFrame(rows, docs.schema), "decoded", "n_tokens"
    )
    encoded = corpus_pipeline.encode_tokens(spark, edge_case_docs, sample_dir).collect()
    assert [row.decodes_exactly for row in encoded] == [True] * len(rows)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, stage):
    assert (
        stage(
            spark, spark.createDataFrame([], SCHEMAS["documents"]), sample_dir
        ).collect()
        == []
    )
