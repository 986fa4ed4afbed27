"""The corpus operators as commands. Each reads Parquet, and writes to a path that must be new."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidemark.llm import byte_pairs, language, mixing, quality, simhash, toxicity, urls
from tidemark.llm.model_files import load_model, save_model
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.projection_forest import cluster_embeddings
from tidemark.llm.suffixes.dedup import remove_new_repeats, remove_repeats
from tidemark.llm.suffixes.index import SuffixIndex
from tidemark.session import build_session

CLASSIFIERS = {
    "language": (language.LanguageModel, language.identify_languages),
    "quality": (quality.QualityModel, quality.score_quality),
    "toxicity": (toxicity.ToxicityModel, toxicity.score_toxicity),
}


def fit(rows: DataFrame, args: Namespace) -> None:
    """Fit a text classifier and save it. Without --labels, the documents hold their own."""
    spark = rows.sparkSession
    if args.kind == "language":
        model = language.fit_languages(rows)
    else:
        learn = quality.fit_quality if args.kind == "quality" else toxicity.fit_toxicity
        model = learn(rows, spark.read.parquet(args.labels) if args.labels else rows)
    save_model(spark, model, args.output)


def score(rows: DataFrame, args: Namespace) -> None:
    """Add the verdicts of a saved classifier to every document."""
    kind, judge = CLASSIFIERS[args.kind]
    judge(rows, load_model(rows.sparkSession, kind, args.model)).write.parquet(
        args.output
    )


def judge_urls(rows: DataFrame, args: Namespace) -> None:
    """Allow or block each url, as learned from a table of url and blocked."""
    model = urls.fit_url_model(rows.sparkSession.read.parquet(args.labels))
    urls.judge_urls(rows, model).write.parquet(args.output)


def drop_copies(rows: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near copies."""
    simhash.deduplicate_by_simhash(rows, max_distance=args.bits).write.parquet(
        args.output
    )


def cut_repeats(rows: DataFrame, args: Namespace) -> None:
    """Cut out the passages that repeat within a corpus."""
    remove_repeats(rows).write.parquet(args.output)


def cut_new_repeats(rows: DataFrame, args: Namespace) -> None:
    """Add a delivery to a kept index, and cut out what repeats in it or in earlier deliveries."""
    spark = rows.sparkSession
    with SuffixIndex(spark, root=args.index) as index:
        if index.level_sizes and not args.earlier:
            raise SystemExit(
                "The index holds earlier deliveries. Name them with --earlier."
            )
        earlier = spark.read.parquet(*args.earlier) if args.earlier else rows.limit(0)
        remove_new_repeats(rows, earlier, index).write.parquet(args.output)


def mix(rows: DataFrame, args: Namespace) -> None:
    """Draw a sample whose tokens have the given shares in each of some columns."""
    totals = mixing.token_totals(rows, list(args.targets), mixing.word_count())
    mixture = mixing.fit_mixture(totals, args.targets, args.share)
    if not mixture.meets_targets:
        raise SystemExit("These targets contradict each other on this corpus.")
    mixing.sample_mixture(rows, mixture).where("drawn").drop("drawn").write.parquet(
        args.output
    )


def encode(rows: DataFrame, args: Namespace) -> None:
    """Add the token ids of every document."""
    byte_pairs.encode(rows, byte_pairs.read_vocabulary(args.vocabulary)).write.parquet(
        args.output
    )


def search(rows: DataFrame, args: Namespace) -> None:
    """Find the nearest vectors of each query."""
    queries = rows.sparkSession.read.parquet(args.queries)
    nearest_neighbours(rows, queries, args.neighbours).write.parquet(args.output)


def group_vectors(rows: DataFrame, args: Namespace) -> None:
    """Group near-duplicate vectors, and mark one of each group as kept."""
    cluster_embeddings(rows, args.cosine).write.parquet(args.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    args.run(build_session("tidemark-corpus").read.parquet(args.input), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tidemark.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable[[DataFrame, Namespace], None], **options: dict) -> None:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        own.add_argument("input")
        own.add_argument("output")
        for option, settings in options.items():
            own.add_argument(f"--{option}", **settings)

    required = {"required": True}
    kind = required | {"choices": list(CLASSIFIERS)}
    shares = required | {
        "type": json.loads,
        "help": 'such as {"lang": {"en": 3, "de": 1}}',
    }
    command(fit, kind=kind, labels={})
    command(score, kind=kind, model=required)
    command(judge_urls, labels=required)
    command(drop_copies, bits={"type": int, "default": 4})
    command(cut_repeats)
    command(cut_new_repeats, index=required, earlier={"nargs": "+"})
    command(mix, targets=shares, share={"type": float, "default": 1.0})
    command(encode, vocabulary={})
    command(search, queries=required, neighbours={"type": int, "default": 20})
    command(group_vectors, cosine={"type": float, "default": 0.9})
    return parser
