"""Parallel greedy (next-fit) bin packing of ordered items into chunks of limited size.

Each chunk boundary depends on all preceding items, but the only state a block of items needs is
the fill level of the open chunk. Each block is therefore first packed for every possible starting
fill level, producing a small transition table. A sequential scan of these tables gives each block's
actual starting state, after which the blocks are numbered independently.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

POSITIONS_PER_BLOCK = 100_000

_ORDER = ["position", "part"]


def with_chunk_number(
    df: DataFrame, capacity: int, positions_per_block: int = POSITIONS_PER_BLOCK
) -> DataFrame:
    """Add a 1-based ``chunk_no``, packing items by ``width`` in ``(position, part)`` order.

    A chunk is closed, even if empty, when the next item would take it over ``capacity``. Items are
    never split, so an oversized item overflows its chunk. Positions should be dense.
    """
    blocks_df = df.withColumn("block", F.floor(F.col("position") / positions_per_block))
    start_states_df = _compute_block_start_states(
        _compute_block_transitions(
            blocks_df.select("block", *_ORDER, "width"), capacity
        )
    )

    def assign_chunk_numbers(
        block_pdf: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values(_ORDER)
        chunk_no = state_pdf.loc[0, "chunk_no"]
        fill = state_pdf.loc[0, "fill"]
        chunk_numbers = []
        for width in block_pdf["width"]:
            if fill + width > capacity:
                chunk_no, fill = chunk_no + 1, 0
            fill += width
            chunk_numbers.append(chunk_no)
        return block_pdf.drop(columns="block").assign(chunk_no=chunk_numbers)

    schema = StructType([*df.schema, StructField("chunk_no", LongType())])
    cogrouped = blocks_df.groupBy("block").cogroup(start_states_df.groupBy("block"))
    return cogrouped.applyInPandas(assign_chunk_numbers, schema)


def _compute_block_transitions(blocks_df: DataFrame, capacity: int) -> DataFrame:
    """Compute the closed chunk count and final fill level per block and starting fill level."""
    overflow_fill = capacity + 1

    def build_transition_table(block_pdf: pd.DataFrame) -> pd.DataFrame:
        fill = np.arange(overflow_fill + 1)
        closed_counts = np.zeros_like(fill)
        for width in block_pdf.sort_values(_ORDER)["width"]:
            exceeds_capacity = fill + width > capacity
            closed_counts += exceeds_capacity
            fill = np.minimum(
                np.where(exceeds_capacity, 0, fill) + width, overflow_fill
            )
        return pd.DataFrame(
            {
                "block": [block_pdf["block"].iloc[0]],
                "closed": [closed_counts],
                "fill": [fill],
            }
        )

    schema = "block bigint, closed array<int>, fill array<int>"
    return blocks_df.groupBy("block").applyInPandas(build_transition_table, schema)


def _compute_block_start_states(transitions_df: DataFrame) -> DataFrame:
    """Derive each block's starting state by streaming one transition row per block, in order."""

    def scan_transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk_no, fill = 1, 0
        for batch in batches:
            start_states = []
            for row in batch.itertuples():
                start_states.append((row.block, chunk_no, fill))
                chunk_no = chunk_no + int(row.closed[fill])
                fill = int(row.fill[fill])
            yield pd.DataFrame(start_states, columns=["block", "chunk_no", "fill"])

    sorted_df = transitions_df.repartition(1).sortWithinPartitions("block")
    return sorted_df.mapInPandas(
        scan_transitions, "block bigint, chunk_no bigint, fill bigint"
    )
