"""End-to-end tests for the CLI commands, covering Parquet I/O and model persistence."""

import random
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tidemark.llm import cli, language, quality, toxicity
from tidemark.llm.model_files import load_model


@pytest.fixture
def table(spark, tmp_path):
    """Return a function that writes rows as Parquet and returns the path."""

    def write_table(
        name: str, rows: list[tuple], schema: str = "doc_id bigint, text string"
    ) -> str:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and returns its sorted output rows."""

    def run_command(command: str, input_path: str, *options: str) -> list:
        output_path = str(tmp_path_factory.mktemp(command) / "output")
        cli.main([command, input_path, output_path, *options])
        return sorted(spark.read.parquet(output_path).collect())

    return run_command


@pytest.mark.parametrize("kind", cli.CLASSIFIERS)
def test_saved_model_matches_in_memory_model(
    spark, sample_dir, tmp_path, table, run, kind
):
    small_dir = Path(sample_dir).with_name("sf0.001")
    paths = [str(small_dir / f"{name}.parquet") for name in ("documents", "labels")]
    docs, labels = map(spark.read.parquet, paths)
    fit_fns = {
        "language": lambda docs, _: language.fit_languages(docs),
        "quality": quality.fit_quality,
        "toxicity": toxicity.fit_toxicity,
    }
    texts_path = table(
        "texts", list(enumerate(EDGE_CASE_TEXTS + [row.text for row in docs.collect()]))
    )
    _, score_fn = cli.CLASSIFIERS[kind]
    expected = score_fn(spark.read.parquet(texts_path), fit_fns[kind](docs, labels))

    model_path = str(tmp_path / "model.json")
    cli.main(["fit", paths[0], model_path, "--kind", kind, "--labels", paths[1]])
    actual = run("score", texts_path, "--kind", kind, "--model", model_path)
    assert actual == sorted(expected.collect())
    wrong_model_class = (
        quality.QualityModel if kind == "language" else language.LanguageModel
    )
    with pytest.raises(ValueError):
        load_model(spark, wrong_model_class, model_path)


def test_deduplicates_within_and_across_batches(tmp_path, table, run):
    rng = random.Random(1)
    index_path = str(tmp_path / "index")
    duplicate, unique = prose(rng, 80), prose(rng, 80)
    batch1 = table("first", [(1, duplicate), (2, duplicate), (3, unique)])
    batch2 = table("second", [(4, f"new:{unique}")])
    assert run("drop-copies", batch1) == [(1, duplicate), (3, unique)]
    rows = run("cut-new-repeats", batch1, "--index", index_path)
    assert rows == run("cut-repeats", batch1) and [row.kept_text for row in rows] == [
        "",
        "",
        unique,
    ]
    with pytest.raises(SystemExit):
        run("cut-new-repeats", batch2, "--index", index_path)
    [row] = run("cut-new-repeats", batch2, "--index", index_path, "--earlier", batch1)
    assert row.kept_text == "new:"


def test_mix_and_encode_commands(table, run):
    rows = [(doc_id, "a a", "en" if doc_id % 4 else "de") for doc_id in range(2000)]
    docs_path = table("docs", rows, "doc_id bigint, text string, lang string")
    sampled = [
        row.lang
        for row in run("mix", docs_path, "--targets", '{"lang": {"en": 1, "de": 1}}')
    ]
    assert sampled.count("de") == 500 and 440 < sampled.count("en") < 560
    assert {len(row.token_ids) for row in run("encode", docs_path)} == {2}


def test_search_and_group_vectors_commands(table, run):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    vectors_path = table("vectors", rows, "vec_id bigint, embedding array<double>")
    results = run(
        "search", vectors_path, "--queries", vectors_path, "--neighbours", "1"
    )
    assert [(row.query_id, row.vec_id) for row in results] == [(1, 2), (2, 1), (3, 2)]
    assert [row.component_id for row in run("group-vectors", vectors_path)] == [1, 1, 3]


def test_url_verdicts_match_training_labels(table, run):
    # These URLs are synthetic.
    rows = [("https://casino.example/a", True), ("https://library.example/a", False)]
    pages_path = table("pages", rows, "url string, blocked boolean")
    results = run("judge-urls", pages_path, "--labels", pages_path)
    assert [row.verdict for row in results] == ["block", "allow"]
