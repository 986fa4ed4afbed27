"""Tests that raking matches hand-computed examples and that samples meet their target shares."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tidemark.llm import mixing, queries


def totals(spark, rows):
    return spark.createDataFrame(rows, "source string, lang string, tokens bigint")


def test_independent_marginals_yield_product_of_targets(spark):
    cells = [("a", "en", 600), ("a", "de", 300), ("b", "en", 200), ("b", "de", 100)]
    targets = {"source": {"a": 1, "b": 1, "absent": 5}, "lang": {"en": 3, "de": 1}}
    mixture = mixing.fit_mixture(totals(spark, cells), targets, token_share=1 / 3)
    assert mixture.meets_targets
    assert mixture.probabilities == pytest.approx(
        {
            ("a", "en"): 150 / 600,
            ("a", "de"): 50 / 300,
            ("b", "en"): 0.75,
            ("b", "de"): 0.5,
        }
    )


def test_small_source_caps_sample_size_and_sources_without_targets_are_excluded(spark):
    cells = [("a", "en", 900), ("b", "en", 90), ("c", "en", 5), (None, "en", 5)]
    mixture = mixing.fit_mixture(
        totals(spark, cells), {"source": {"a": 1, "b": 1}}, 0.9
    )
    assert mixture.probabilities == pytest.approx(
        {("a",): 0.1, ("b",): 1.0, (None,): 0.0}
    )


def test_conflicting_targets_are_reported_and_first_dimension_takes_precedence(spark):
    targets = {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}
    mixture = mixing.fit_mixture(
        totals(spark, [("a", "en", 100), ("b", "de", 100)]), targets, 0.2
    )
    assert not mixture.meets_targets
    assert mixture.probabilities == pytest.approx({("a", "en"): 0.3, ("b", "de"): 0.1})


def test_sampled_token_shares_match_targets_in_all_dimensions(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "1 + id % 11 AS size",
        "if(id % 3 = 0, 'rare', 'hot') AS source",
        "CASE WHEN id % 6 = 0 OR id % 5 = 0 THEN 'de' WHEN id % 13 > 0 THEN 'en' END AS lang",
        "if(id % 7 < 2, 'law', 'art') AS topic",
    )
    targets = {
        "source": {"rare": 0.5, "hot": 0.5},
        "lang": {"de": 0.3, "en": 0.65, None: 0.05},
        "topic": {"law": 0.4, "art": 0.6},
    }
    totals_df = mixing.token_totals(docs, mixing.DIMENSIONS, F.col("size"))
    sample = mixing.sample_mixture(
        docs, mixing.fit_mixture(totals_df, targets, 0.5)
    ).where("drawn")
    for dimension, target_shares in targets.items():
        actual_shares = dict(
            sample.groupBy(dimension).agg(F.sum("size") / 600_000).collect()
        )
        assert actual_shares == pytest.approx(target_shares, abs=0.01)


def test_query_meets_token_share_and_rebalances_languages(spark, sample_dir):
    original, expected = Counter(), Counter()
    for row in queries.mixture_draws(spark, sample_dir).collect():
        original[row.lang] += row.n_tokens
        expected[row.lang] += row.n_tokens * row.probability
    assert expected.total() == pytest.approx(0.6 * original.total(), rel=1e-4)
    assert (
        expected["en"] / original["en"]
        < 0.6
        < expected["es"] / original["es"]
        < 0.6 * 1.301
    )


def test_assigns_probability_to_edge_case_and_duplicate_rows(spark):
    texts = documents(spark, [*EDGE_CASE_TEXTS, "Copyright " + "word " * 200_000])
    docs = texts.selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", "NULL AS lang", "'a' AS source"
    )
    docs = add_conflicting_columns(
        docs.union(docs), "cell", "chance", "probability", "topic", "tokens"
    )
    rows = mixing.balance_corpus(docs).collect()
    assert set(Counter(rows).values()) == {2} and len(rows) == 2 * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert all(0 < row.probability <= 1 and row.cell == "mine" for row in rows)
    assert {row.topic for row in rows} == {"general", "legal"}
    assert mixing.balance_corpus(docs.limit(0)).collect() == []
    zero_token_df = mixing.balance_corpus(docs.where("text = ''"))
    assert {row.probability for row in zero_token_df.collect()} == {0.6}


@pytest.mark.parametrize("many, single", [("source", "lang"), ("lang", "source")])
def test_high_cardinality_dimension_gets_one_target_per_value(spark, many, single):
    docs = spark.range(2997, numPartitions=2).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        f"if(id < 999, 'hot', concat('small', id % 999)) AS {many}",
        f"'only' AS {single}",
    )
    probabilities = dict(
        mixing.balance_corpus(docs).select(many, "probability").collect()
    )
    # The rare values' shares hit the 1.3x cap, leaving 2/15 of the sample for the hot key.
    assert probabilities.pop("hot") == pytest.approx(0.24)
    assert list(probabilities.values()) == pytest.approx([0.78] * 999)


def test_share_above_cap_is_redistributed_to_larger_sources(spark):
    sizes = {"a": 1, "b": 199, "c": 300, "d": 400, None: 100}
    totals_df = totals(spark, [(source, "en", size) for source, size in sizes.items()])
    shares = dict(mixing.tempered_targets(totals_df, exponent=0)["source"].collect())
    assert shares == pytest.approx(
        {"a": 0.0013, "b": 0.2587, "c": 0.32, "d": 0.32, None: 0.1}
    )


def test_distributed_raking_matches_in_memory_raking(
    spark, monkeypatch, many_partitions
):
    cells = [(f"s{n}", "en", 50 + n + n % 7) for n in range(300)]
    cells += [(f"s{n}", None, 50 + n) for n in range(300)]
    cells += [("hot", "en", 9000), ("hot", "de", 90), ("s1", "de", 2), (None, "en", 70)]
    totals_df = mixing.token_totals(
        totals(spark, [*cells, ("mute", "en", 0)]), ("source", "lang"), F.col("tokens")
    )
    targets = mixing.tempered_targets(totals_df, 0.7)
    in_memory = mixing.fit_mixture(totals_df, targets, 0.6)
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    distributed = mixing.fit_mixture(totals_df, targets, 0.6)
    assert in_memory.meets_targets and distributed.meets_targets
    assert distributed.cells.count() == totals_df.count()
    assert distributed.probabilities == pytest.approx(in_memory.probabilities, rel=1e-9)
