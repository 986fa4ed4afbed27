"""Validity checks: out-of-range values, unit errors and conflicting values for the same key."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.order_statistics import exact_median
from tidemark.settings import RAO_PER_TAO
from tidemark.sources.scratch import materialize

# Flows are rounded to 0.01, so inflow minus outflow may differ from the net by just over 0.01.
NET_FLOW_TOLERANCE = 0.015

AMOUNT_COLUMNS = ("tao_reserve", "alpha_reserve", "market_cap_tao")
WRONG_UNIT_RATIO = 1e-6


class Check(NamedTuple):
    """A check's reported value and failure condition. Null values never fail."""

    value: Column
    fails: Column


def find_range_violations(
    pools: DataFrame, flows: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per record and failed check: an out-of-range value or a net flow mismatch."""
    price = F.col("alpha_price_tao")
    inflow = F.col("inflow_tao")
    outflow = F.col("outflow_tao")
    mismatch = F.col("net_flow_tao") - (inflow - outflow)
    pool_checks = {
        "price_not_positive": Check(price, price <= 0),
        "root_prop_range": _range_check("root_prop", 0, 1),
        "fear_greed_range": _range_check("fear_greed", 0, 100),
    }
    flow_checks = {
        "inflow_negative": Check(inflow, inflow < 0),
        "outflow_negative": Check(outflow, outflow < 0),
        "net_mismatch": Check(mismatch, F.abs(mismatch) > NET_FLOW_TOLERANCE),
    }
    attribute_checks = {"emission_share_range": _range_check("emission_share", 0, 1)}
    return (
        _find_violations(pools, "pool_snapshots", pool_checks)
        .union(_find_violations(flows, "flow_records", flow_checks))
        .union(_find_violations(attributes, "subnet_snapshots", attribute_checks))
        .distinct()
    )


def find_key_conflicts(
    pools: DataFrame, flows: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Find and classify duplicate (subnet, timestamp) keys in each table.

    The ``kind`` is ``redelivered`` for copies of one record, ``refetched`` for records that match
    on the table's main measure, and otherwise ``conflict``. Most keys are unique, so a row count
    identifies the duplicate keys first, and the distinct counts run only on those.
    """
    key = ["table_name", "netuid", "key_time"]
    records = (
        _select_keyed_measure(pools, "pool_snapshots", "snapshot_at", "alpha_price_tao")
        .union(_select_keyed_measure(flows, "flow_records", "flow_at", "net_flow_tao"))
        .union(
            _select_keyed_measure(
                attributes, "subnet_snapshots", "fetched_at", "emission_share"
            )
        )
    )
    duplicate_keys = materialize(
        records.groupBy(*key).count().where(F.col("count") > 1)
    )
    kind = (
        F.when(F.col("record_ids") == 1, "redelivered")
        .when(F.col("distinct_values") == 1, "refetched")
        .otherwise("conflict")
    )
    # Rows with the same record_id share a value, so summing per-value counts can't double count.
    return (
        materialize(records.join(duplicate_keys, key, "left_semi"))
        .groupBy(*key, "value")
        .agg(F.count("*").alias("rows"), F.count_distinct("record_id").alias("records"))
        .groupBy(*key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("records").alias("record_ids"),
            F.count("*").alias("distinct_values"),
        )
        .withColumn("kind", kind)
    )


def find_misscaled_amounts(pools: DataFrame) -> DataFrame:
    """Find amounts that arrived in whole units but were scaled as if they were rao.

    Positive amounts below a millionth of their subnet's median are flagged. The exact median needs
    a sort, so it is computed only for subnets with a min/max ratio at or below that threshold.
    """
    id_columns = ["record_id", "netuid", "snapshot_at"]
    key = ["netuid", "column_name"]
    value = F.col("value")
    min_max_ratios = [
        F.try_divide(F.min(F.when(F.col(name) > 0, F.col(name))), F.max(name))
        for name in AMOUNT_COLUMNS
    ]
    lowest_ratios = pools.groupBy("netuid").agg(F.least(*min_max_ratios).alias("span"))
    candidate_subnets = materialize(
        lowest_ratios.where(F.col("span") <= WRONG_UNIT_RATIO)
    )
    snapshots = pools.select(*id_columns, *AMOUNT_COLUMNS).distinct()
    amounts = (
        materialize(snapshots.join(candidate_subnets, "netuid", "left_semi"))
        .unpivot(id_columns, list(AMOUNT_COLUMNS), "column_name", "value")
        .where(value > 0)
    )
    return (
        amounts.join(
            materialize(exact_median(amounts, "value", key, "typical_value")), key
        )
        .where(value < F.col("typical_value") * WRONG_UNIT_RATIO)
        .select(
            "record_id", "column_name", "netuid", "snapshot_at", value, "typical_value"
        )
        .withColumn("corrected_value", value * RAO_PER_TAO)
    )


def _range_check(column: str, low: float, high: float) -> Check:
    return Check(F.col(column), ~F.col(column).between(low, high))


def _find_violations(
    records: DataFrame, table_name: str, checks: Mapping[str, Check]
) -> DataFrame:
    failures = [
        F.when(
            check.fails,
            F.struct(F.lit(name).alias("check_name"), check.value.alias("value")),
        )
        for name, check in checks.items()
    ]
    return (
        records.where(
            reduce(lambda left, right: left | right, (c.fails for c in checks.values()))
        )
        .select("record_id", "netuid", F.inline(F.array_compact(F.array(*failures))))
        .select(
            F.lit(table_name).alias("table_name"),
            "record_id",
            "check_name",
            "netuid",
            "value",
        )
    )


def _select_keyed_measure(
    records: DataFrame, table_name: str, time_column: str, measure: str
) -> DataFrame:
    return records.select(
        F.lit(table_name).alias("table_name"),
        "netuid",
        F.col(time_column).alias("key_time"),
        "record_id",
        F.col(measure).alias("value"),
    )
