"""Mixing a corpus to target shares of its tokens, by iterative proportional fitting.

Targets are given for each dimension alone, such as source, language and topic. Raking finds one
sampling probability per combination of them, such that all the targets are met at once (Deming and
Stephan, 1940). Documents are then drawn where they lie, by a hash, so a dominant source is no
burden and a rerun draws the same rows.

A dimension's targets are a table of ``value`` and ``share``, in which every value stands for itself,
or a mapping that names some values and pools all others, and null, under ``None``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tasks import unique_column_name
from tidemark.operators.joins import join_summary
from tidemark.sources.scratch import materialize, materialize_until

Targets = Mapping[str, DataFrame | Mapping[str | None, float]]

DIMENSIONS = ("source", "lang", "topic")
# Up to this many cells are raked in memory and broadcast. More are raked and joined as a table.
LOCAL_CELLS = 250_000

# Lower-case keywords that give a document its topic. The first topic with a match counts.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright"),
    "technical": ("api_key", "password", "token"),
    "correspondence": ("@",),
}

_TOLERANCE = 1e-6
# Below this share the tolerance shrinks in proportion, or it would swallow a rare value's target.
_SMALL_SHARE = 1e-3
_MAX_RAKING_ITERATIONS = 300
_BUDGET_SCALE_FACTORS = 0.9 ** np.arange(20)
_SAMPLING_BUCKETS = 1 << 53


@dataclass(frozen=True)
class Mixture:
    """The outcome of raking.

    Attributes:
        targets: the shares that were asked for.
        cells: each ``cell`` that has documents, and the ``chance`` that one of them is drawn.
        meets_targets: false if the targets contradict each other on this corpus. The first
            dimension then has the last word.
    """

    targets: Targets
    cells: DataFrame
    meets_targets: bool

    @property
    def probabilities(self) -> dict[tuple[str | None, ...], float]:
        """The chances of all cells, collected for inspection."""
        return {tuple(cell): chance for cell, chance in self.cells.collect()}


def word_count() -> Column:
    """Estimate the tokens of ``text`` by its words; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")


def keyword_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Give ``text`` a coarse topic, for corpora that come without one; the rest is ``general``."""

    def topic_of(text: Column) -> Column:
        matches = (
            F.when(reduce(or_, map(text.contains, words)), topic)
            for topic, words in keywords.items()
        )
        return F.coalesce(*matches, F.lit("general"))

    return F.transform(F.array(F.lower("text")), topic_of)[0]


def token_totals(
    rows: DataFrame, dimensions: Sequence[str], tokens: Column
) -> DataFrame:
    """Sum ``tokens`` by the ``dimensions`` in one pass, and keep the sums for the next steps."""
    values = [F.col(name).cast("string").alias(name) for name in dimensions]
    return materialize(rows.groupBy(*values).agg(F.sum(tokens).alias("tokens")))


def tempered_targets(
    totals: DataFrame, exponent: float, max_growth: float = 1.3
) -> Targets:
    """Flatten each dimension's shares by a power: 1 keeps them, and 0 would make them equal.

    No share grows by more than ``max_growth``, so that a rare value can't force a small sample.
    Every value gets its own target, and null keeps its present share.
    """
    dimensions = totals.drop("tokens").columns
    size = F.col("tokens")
    values = F.array(*dimensions).cast("array<string>")
    sums = totals.where(size > 0).select(
        F.posexplode(values).alias("axis", "value"), size
    )
    sums = materialize(sums.groupBy("axis", "value").agg(F.sum(size).alias("tokens")))
    everything = totals.agg(F.sum(size)).first()[0] or 1
    is_named = F.col("value").isNotNull()
    weight = size**exponent
    ceiling = max_growth * size

    # What the values at their ceiling can't take raises the rate, until no further one reaches it.
    rates, free_counts = [0.0] * len(dimensions), None
    while True:
        offered = F.lit(rates)[F.col("axis")] * weight
        is_free = offered < ceiling
        left = F.sum(size - F.when(is_free, 0).otherwise(ceiling))
        rate = F.try_divide(left, F.sum(F.when(is_free, weight)))
        found = (
            sums.where(is_named)
            .groupBy("axis")
            .agg(F.count_if(is_free), rate)
            .collect()
        )
        counts = {axis: count for axis, count, _ in found}
        if counts == free_counts:
            break
        free_counts = counts
        for axis, _, raised in found:
            rates[axis] = max(rates[axis], raised or 0.0)

    share = F.when(is_named, F.least(ceiling, offered)).otherwise(size) / everything
    return {
        dimension: sums.where(F.col("axis") == axis).select(
            "value", share.alias("share")
        )
        for axis, dimension in enumerate(dimensions)
    }


def fit_mixture(totals: DataFrame, targets: Targets, token_share: float) -> Mixture:
    """Rake to ``targets``, for a sample of ``token_share`` of all tokens.

    No document is repeated, so the sample is smaller if the targets can't be met at that size.
    Target weights are scaled to add up to one over the values that have tokens, and a pool without
    a target is left out. A corpus without any tokens is drawn evenly.
    """
    cells = materialize(_cells_with_shares(totals, targets))
    count, everything = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not everything:
        evenly = cells.select("cell", F.lit(float(token_share)).alias("chance"))
        return Mixture(targets, evenly, meets_targets=True)

    budget = token_share * everything
    scales = [1.0] * len(targets)
    members = cells.select("*", F.posexplode("cell").alias("axis", "value"))
    margins = members.where(F.col("tokens") > 0).groupBy("axis", "value")
    share = F.first(F.col("shares")[F.col("axis")])
    margins = margins.agg(F.sum("tokens").alias("tokens"), share.alias("share"))
    limits = margins.where(F.col("share") > 0).groupBy("axis")
    for axis, scale, room in limits.agg(
        F.sum("share"), F.min(F.expr("tokens / share"))
    ).collect():
        budget, scales[axis] = min(budget, room * scale), scale

    scaled = F.zip_with("shares", F.lit(scales), lambda share, scale: share / scale)
    cells = cells.withColumn("shares", scaled)
    if count <= LOCAL_CELLS:
        return Mixture(targets, *_fit_in_memory(cells, len(targets), budget))
    return Mixture(targets, *_fit_distributed(cells, len(targets), budget, everything))


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's ``probability``, and whether it is ``drawn``.

    The draw depends on ``doc_id``, or on ``text`` if that is null, so repeated rows share their
    fate. A row of a cell that the mixture hasn't seen is not drawn.
    """
    cell = unique_column_name(docs, "cell")
    chance = unique_column_name(docs, "chance")
    draw = F.pmod(
        F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))),
        F.lit(_SAMPLING_BUCKETS),
    )
    return (
        docs.withColumn(cell, _cell_key(mixture.targets))
        .join(mixture.cells.toDF(cell, chance), cell, "left")
        .withColumn("probability", F.coalesce(chance, F.lit(0.0)))
        .withColumn("drawn", draw < F.col("probability") * _SAMPLING_BUCKETS)
        .drop(cell, chance)
    )


def balance_corpus(
    docs: DataFrame, exponent: float = 0.7, token_share: float = 0.6
) -> DataFrame:
    """Draw a sample in which large sources, languages and topics give way to small ones.

    Adds ``topic`` and the columns of :func:`draw_mixture`. An empty table stays empty.
    """
    docs = docs.withColumn("topic", keyword_topic())
    totals = token_totals(docs, DIMENSIONS, word_count())
    return sample_mixture(
        docs, fit_mixture(totals, tempered_targets(totals, exponent), token_share)
    )


def _cell_key(targets: Targets) -> Column:
    values = []
    for dimension, shares in targets.items():
        value = F.col(dimension).cast("string")
        if not isinstance(shares, DataFrame):
            value = F.when(
                value.isin([name for name in shares if name is not None]), value
            )
        values.append(value)
    return F.array(*values).cast("array<string>")


def _cells_with_shares(totals: DataFrame, targets: Targets) -> DataFrame:
    """Return each ``cell``, its ``tokens``, and the target ``shares`` of its values."""
    tokens = F.coalesce(F.sum("tokens"), F.lit(0)).cast("double")
    cells = totals.groupBy(_cell_key(targets).alias("cell")).agg(tokens.alias("tokens"))
    cells = cells.withColumn("shares", F.array().cast("array<double>"))
    for axis, shares in enumerate(targets.values()):
        if not isinstance(shares, DataFrame):
            rows = [(value, float(share)) for value, share in shares.items()]
            shares = totals.sparkSession.createDataFrame(
                rows, "value string, share double"
            )
        found = F.array_append(
            "shares", F.coalesce(F.col("share").cast("double"), F.lit(0.0))
        )
        is_own = F.col("cell")[axis].eqNullSafe(F.col("value"))
        cells = cells.join(shares.select("value", "share"), is_own, "left")
        cells = cells.select("cell", "tokens", found.alias("shares"))
    return cells


def _fit_in_memory(
    cells: DataFrame, axes: int, budget: float
) -> tuple[DataFrame, bool]:
    table = cells.coalesce(1).sortWithinPartitions("cell").toArrow()
    tokens, margins = table["tokens"].to_numpy(), []
    for axis in range(axes):
        values = pc.list_element(table["cell"], axis).combine_chunks()
        member = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        wanted = np.zeros(member.max() + 1)
        wanted[member] = pc.list_element(table["shares"], axis).to_numpy()
        margins.append((member, wanted * (np.bincount(member, tokens) > 0)))
    for cut in [*_BUDGET_SCALE_FACTORS, 1.0]:
        chances, met = _rake(tokens, margins, cut * budget)
        if met:
            break
    fitted = pa.table({"cell": table["cell"], "chance": chances})
    return F.broadcast(cells.sparkSession.createDataFrame(fitted)), met


def _fit_distributed(
    cells: DataFrame, axes: int, budget: float, everything: float
) -> tuple[DataFrame, bool]:
    def is_met(raked: DataFrame) -> bool:
        return raked.agg(F.max("error")).first()[0] < _TOLERANCE

    for cut in [*_BUDGET_SCALE_FACTORS.tolist(), 1.0]:
        start = cells.withColumn("weight", F.lit(cut * budget / everything))
        sweep = partial(_run_raking_iteration, axes=axes, budget=cut * budget)
        raked, met = materialize_until(start, sweep, is_met, _MAX_RAKING_ITERATIONS)
        if met:
            break
    return raked.select("cell", F.least("weight", F.lit(1.0)).alias("chance")), met


def _run_raking_iteration(cells: DataFrame, axes: int, budget: float) -> DataFrame:
    """Make one sweep of :func:`_rake`, with an aggregate and a join for each margin."""
    cells = cells.withColumn("error", F.lit(0.0))
    for axis in reversed(range(axes)):
        reached = F.sum(F.col("tokens") * F.least("weight", F.lit(1.0))) / budget
        wanted = F.when(F.sum("tokens") > 0, F.first(F.col("shares")[axis])).otherwise(
            0.0
        )
        leeway = F.when(
            wanted > 0, F.least(wanted / _SMALL_SHARE, F.lit(1.0))
        ).otherwise(1.0)
        factor = F.when(reached > 0, wanted / reached).otherwise(1.0)
        gap = F.abs(reached - wanted) / leeway
        members = cells.withColumn("value", F.array(F.col("cell")[axis]))
        margin = members.groupBy("value").agg(factor.alias("factor"), gap.alias("gap"))
        changes = {
            "weight": F.least(F.col("weight") * F.col("factor"), F.lit(1 / _TOLERANCE)),
            "error": F.greatest("error", "gap"),
        }
        scaled = (
            join_summary(members, margin, ["value"])
            .withColumns(changes)
            .select(cells.columns)
        )
        cells = materialize(scaled) if axis else scaled
    return cells


def _rake(
    tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], budget: float
) -> tuple[np.ndarray, bool]:
    """Scale the cells to each margin in turn. A weight above one is a probability of one."""
    weights = np.full(len(tokens), budget / tokens.sum())
    for _ in range(_MAX_RAKING_ITERATIONS):
        error = 0.0
        for member, wanted in reversed(margins):
            reached = np.bincount(member, tokens * np.minimum(weights, 1)) / budget
            leeway = np.where(wanted > 0, np.minimum(wanted / _SMALL_SHARE, 1), 1)
            error = max(error, (np.abs(reached - wanted) / leeway).max())
            factor = np.divide(
                wanted, reached, out=np.ones(len(wanted)), where=reached > 0
            )
            weights = np.minimum(weights * factor[member], 1 / _TOLERANCE)
        if error < _TOLERANCE:
            break
    return np.minimum(weights, 1), bool(error < _TOLERANCE)
