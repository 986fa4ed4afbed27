"""Tests for the URL filter, using synthetic URLs."""

from itertools import product

import pytest

from tests.llm.corpus import WORDS, add_conflicting_columns
from tidemark.llm.urls import Rule, fit_url_model, judge_urls

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "net"),
]


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1)


def make_labelled_urls(names: list[str]) -> list[tuple[str, bool]]:
    template_labels = {
        "{}-casino.example/a": True,
        "{}.example/cheap-pills": True,
        "{}.example/a": False,
    }
    template_labels["{}-casting.example/cheese"] = False
    return [
        (f"https://{template.format(name)}", template_labels[template])
        for template, name in product(template_labels, names)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(WORDS[:40]),
        (None, False),
        ("https://unlabelled.example/", None),
    ]
    return fit_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean").coalesce(1)
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    holdout_labels = dict(make_labelled_urls(WORDS[40:80]))
    rows = judge_urls(pages(spark, holdout_labels), model).collect()
    assert {row.url: row.verdict == "block" for row in rows} == holdout_labels


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://A.Example.NET/en/x?/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/a\nb": ("net", "/a\nb", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://Ä.net?next=http://b.net/": ("Ä.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judge_urls(pages(spark, expected), None, RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_rules_override_model_and_edge_cases_are_handled(spark, model):
    allowed_url = "https://big-casino.example.net/en/cheap-pills"
    urls = [
        allowed_url,
        allowed_url,
        "https://a.example/" + "é" * 100_000 + "/cheap-pills",
        None,
    ]
    pages_df = add_conflicting_columns(
        pages(spark, urls), "features", "grams", "odds", "prediction", "host"
    )
    rows = judge_urls(pages_df, model, RULES).collect()
    assert [row.verdict for row in rows] == ["allow", "allow", "block", "allow"]
    assert rows[0].block_probability > 0.5 and rows[0].features == "mine"
    assert judge_urls(pages(spark, []), model, RULES).collect() == []
    assert (
        fit_url_model(spark.createDataFrame([], "url string, blocked boolean")) is None
    )
